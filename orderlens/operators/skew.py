"""Joining a large table to a lookup on a key that some rows share very often."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, salts: int = SALTS) -> DataFrame:
    """Inner join on ``key`` that deals the rows of one key over ``salts`` tasks.

    Rows are dealt by a hash of ``spread_by``, and each lookup row, one per
    key, is repeated for every salt. Spark's size estimate leaves out the
    repetition, so the join is merged: a broadcast would bring many times the
    estimated size to the driver.
    """
    repeated = lookup.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))).hint("merge")
    return (rows.withColumn("__salt", F.pmod(F.hash(spread_by), F.lit(salts)))
            .join(repeated, [key, "__salt"]).drop("__salt"))
