"""Top-k, per-group top-k and gap-free global ranks.

``top_k`` ends in Spark's TakeOrderedAndProject: each task keeps its best k
rows and only those reach the final merge. ``top_k_per_group`` is a
``row_number`` window with a limit, which Spark plans with a partial
WindowGroupLimit before the shuffle, so a huge group sends at most k rows per
map task. ``global_rank`` numbers every row 1..n without funnelling the rows
through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import shared_folder

# Bits Spark's monotonically_increasing_id keeps for the row position inside
# a partition; the partition index sits above them.
_ROW_BITS = 33


def top_k(df: DataFrame, order: Sequence[Column], k: int = 1) -> DataFrame:
    """The first k rows in the given total order."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by a total order."""
    window = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(window))
              .where(F.col(rank_col) <= k))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = position 1..n of each row in a total order.

    The rows are range-partitioned and sorted by ``order`` and written once to
    the checkpoint folder, so the positions read back are stable. A row's rank
    is its position inside its partition plus the row count of all earlier
    partitions; that offset table has one row per partition and is broadcast.
    ``order`` must be a total order (end it with a unique key) for the ranks
    to be deterministic.
    """
    shared_folder(df.sparkSession)
    pos = "__pos"
    ordered = df.orderBy(*order).withColumn(pos, F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col(pos), _ROW_BITS)
    counts = ordered.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__rows"))
    offsets = counts.select(
        "__part",
        (F.sum("__rows").over(Window.orderBy("__part")) - F.col("__rows")).alias("__offset"),
    )
    row_in_part = F.col(pos).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (ordered.withColumn("__part", part)
            .join(F.broadcast(offsets), "__part")
            .withColumn(rank_col, (F.col("__offset") + row_in_part + 1).cast("int"))
            .drop(pos, "__part", "__offset"))
