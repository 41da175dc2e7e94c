"""Keeping the latest version of each keyed row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``version_col``.

    Rows that tie on key and version are assumed identical, so which one is
    kept does not matter. Planned as one shuffle on the key with a
    WindowGroupLimit that drops superseded versions before the exchange.
    Columns the caller does not use are pruned from the scan.
    """
    window = Window.partitionBy(*keys).orderBy(F.col(version_col).desc_nulls_last())
    return (df.withColumn("__version_rank", F.row_number().over(window))
              .where(F.col("__version_rank") == 1)
              .drop("__version_rank"))
