"""Alerts for orders whose lines have not come within some days.

Order headers and lines arrive in batches or as streams, in any split and order,
and more than once. All that has to be known about an order is when it was first
written and when its first line came, both of which only ever move to an earlier
time. So a batch adds what it says about its own orders, reading takes the
earliest of everything, and a row that comes late corrects or withdraws an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from orderlens.sources.batch_store import BatchStore
from orderlens.sources.schemas import ORDER_HEADERS

ORDER_ID = StructField("orderID", LongType())
WRITTEN = StructType([ORDER_ID, StructField("written_at", TimestampType()), StructField("customerID", StringType()),
                      StructField("last_seen", TimestampType())])
HEADER = StructType([ORDER_HEADERS[name] for name in ("orderID", "customerID", "updatedAt")])
ARRIVED = StructType([ORDER_ID, StructField("arrived_at", TimestampType())])


def _written(versions: DataFrame) -> DataFrame:
    first = F.min(F.struct("written_at", "customerID"))
    return (versions.groupBy("orderID").agg(first.alias("first"), F.max("last_seen").alias("last_seen"))
            .select("orderID", "first.written_at", "first.customerID", "last_seen"))


def _first_arrivals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("orderID").agg(F.min("arrived_at").alias("arrived_at"))


class MissingLines:
    """What is known of orders and their first lines under ``root``, extended by ``apply``.

    It can stand in for an order store in ``start_order_stream``, with ``HEADER`` and ``ARRIVED`` as the types to read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = BatchStore(spark, root)

    def apply(self, batch: int, headers: DataFrame | None, lines: DataFrame | None) -> bool:
        """Add header rows (orderID, customerID, updatedAt) and line rows (orderID, arrived_at).

        Returns False, changing nothing, if ``batch`` is already committed.
        """
        if self.store.is_committed(batch):
            return False
        attempt = self.store.begin(batch)
        none = self.spark.createDataFrame
        attempt.write("written", none([], WRITTEN) if headers is None else _written(
            headers.select("orderID", F.col("updatedAt").alias("written_at"), "customerID", F.col("updatedAt").alias("last_seen"))))
        attempt.write("arrived", none([], ARRIVED) if lines is None else _first_arrivals(lines))
        attempt.commit()
        while parts := self.store.due_for_merge():
            merge = self.store.begin_merge(parts)
            merge.write("written", _written(self.store.read("written", WRITTEN, parts)))
            merge.write("arrived", _first_arrivals(self.store.read("arrived", ARRIVED, parts)))
            merge.commit()
        return True

    def alerts(self, days: int = 7) -> DataFrame:
        """Orders without a line within ``days`` days of being written, once these days are over.

        The latest time in any header row counts as the present.
        """
        orders = _written(self.store.read("written", WRITTEN))
        now = orders.agg(F.max("last_seen")).scalar()
        until = F.col("written_at") + F.make_dt_interval(F.lit(days))
        return (orders.where(until < now).join(_first_arrivals(self.store.read("arrived", ARRIVED)), "orderID", "left")
                .where(F.col("arrived_at").isNull() | (F.col("arrived_at") > until)).select("orderID", "customerID", "written_at"))
