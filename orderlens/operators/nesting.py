"""Nested data: attaching child rows as arrays, and flattening them again.

Arrays are only ever built per order or per customer, where one key's array
is small; facts are never nested under a hot dimension row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest(parent: DataFrame, child: DataFrame, key: str, fields: Sequence[str],
         as_col: str, sort_by: Sequence[str] | None = None) -> DataFrame:
    """Give each parent row the array of its matching child rows.

    The child is grouped by ``key`` into arrays of ``struct(fields)`` before the
    join, so the join is one-to-one. Arrays are sorted by ``sort_by`` (the
    struct's leading fields) and an unmatched parent gets an empty array,
    never NULL. Keys compare with SQL equality, so a NULL key matches nothing.
    """
    order = list(sort_by or [])
    ordered_fields = order + [f for f in fields if f not in order]
    packed = (child.where(F.col(key).isNotNull())
                   .groupBy(key)
                   .agg(F.sort_array(F.collect_list(F.struct(*ordered_fields))).alias(as_col)))
    if ordered_fields != list(fields):
        packed = packed.withColumn(
            as_col, F.transform(as_col, lambda e: F.struct(*[e[f].alias(f) for f in fields])))
    empty = F.array().cast(packed.schema[as_col].dataType)
    return (parent.join(packed, key, "left")
                  .withColumn(as_col, F.coalesce(F.col(as_col), empty)))


def unwind(df: DataFrame, array_col: str, keep_empty: bool = False) -> DataFrame:
    """One row per array element, the element's fields as columns.

    With ``keep_empty`` a row whose array is empty or NULL stays, with NULL
    element fields; otherwise it is dropped.
    """
    explode = F.explode_outer if keep_empty else F.explode
    element_type = df.schema[array_col].dataType.elementType
    others = [c for c in df.columns if c != array_col]
    exploded = df.select(*others, explode(array_col).alias("__element"))
    return exploded.select(*others, *[F.col("__element")[f.name].alias(f.name)
                                      for f in element_type.fields])


def array_sum(array_col: str, value) -> Column:
    """Per-row sum of ``value(element)`` over an array, skipping NULL values.

    An empty array sums to 0 and so does an array of only NULL values.
    ``value`` maps an element column to a decimal column.
    """
    values = F.transform(array_col, value)
    non_null = F.filter(values, lambda v: v.isNotNull())
    zero = F.lit(0).cast("decimal(38,2)")
    return F.aggregate(non_null, zero, lambda acc, v: (acc + v).cast("decimal(38,2)"))


def first_element(array_col: str) -> Column:
    """The array's element at index 0, NULL for an empty or NULL array.

    ``get`` returns NULL out of range, where ``arr[0]`` under ANSI mode raises.
    """
    return F.get(F.col(array_col), 0)
