"""Keeping every version of every order with the period in which it was valid.

Order header rows arrive in batches, in any split and order. A batch finds the
orders for which it brings an unknown version, and writes the whole history of
these orders anew: a version that arrives late takes its place between its
neighbours, whose periods and numbers change with it. Histories written earlier
stay in the store and are passed over, because each carries the number of the
commit that wrote it. So every batch writes only the orders it changes,
and reads only stored orders within the range of its own order IDs.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType, TimestampType

from orderlens.sources.batch_store import BatchStore, Commit
from orderlens.sources.schemas import ORDER_HEADERS
from orderlens.sources.tables import conform

PERIOD = [StructField("version", IntegerType()), StructField("valid_from", TimestampType()),
          StructField("valid_to", TimestampType()), StructField("is_current", BooleanType())]
HEADER = [field for field in ORDER_HEADERS.fields if field.name not in ("orderID", "updatedAt")]
HISTORY = StructType([ORDER_HEADERS["orderID"], *PERIOD, *HEADER])
WRITTEN_BY = StructField("written_by", LongType())


def with_periods(versions: DataFrame) -> DataFrame:
    """Order header rows, one per version, numbered by time and with the period each was valid."""
    by_time = Window.partitionBy("orderID").orderBy("updatedAt")
    valid_to = F.lead("updatedAt").over(by_time)
    return versions.select("orderID", F.row_number().over(by_time).alias("version"), F.col("updatedAt").alias("valid_from"),
                           valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"), *[f.name for f in HEADER])


class OrderHistory:
    """The stored history under ``root``, extended by ``apply`` one batch at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = BatchStore(spark, root)

    def apply(self, batch: int, headers: DataFrame) -> bool:
        """Add a batch of raw order header rows.

        Rows that share orderID and updatedAt are the same version. Returns
        False, changing nothing, if ``batch`` is already committed.
        """
        if self.store.is_committed(batch):
            return False
        arrived = conform(headers, ORDER_HEADERS).dropDuplicates(["orderID", "updatedAt"])
        lowest, highest = headers.agg(F.min("orderID"), F.max("orderID")).first()
        known = (self._latest(orders=F.col("orderID").between(lowest, highest))
                 .join(arrived.select("orderID").distinct(), "orderID", "left_semi")
                 .withColumnRenamed("valid_from", "updatedAt").select(ORDER_HEADERS.fieldNames()))
        attempt = self.store.begin(batch)
        fresh = attempt.write("arrived", arrived.join(known, ["orderID", "updatedAt"], "left_anti"))
        changed = known.join(fresh.select("orderID").distinct(), "orderID", "left_semi").unionByName(fresh)
        attempt.write("history", with_periods(changed).withColumn("written_by", F.lit(self.store.batches_applied()).cast("long")))
        attempt.commit()
        while parts := self.store.due_for_merge():
            merge = self.store.begin_merge(parts)
            merge.write("history", self._latest(parts))
            merge.commit()
        return True

    def _latest(self, commits: Sequence[Commit] | None = None, orders: Column | None = None) -> DataFrame:
        """The histories written last of all orders in the given commits, or of those that ``orders`` holds for."""
        rows = self.store.read("history", StructType([*HISTORY.fields, WRITTEN_BY]), commits)
        if orders is not None:
            rows = rows.where(orders)
        latest = F.max("written_by").over(Window.partitionBy("orderID"))
        return rows.withColumn("latest", latest).where("written_by = latest").drop("latest")

    def history(self) -> DataFrame:
        """Every version of every order with its period."""
        return self._latest().drop("written_by")

    def as_of(self, moment: datetime.datetime) -> DataFrame:
        """The orders as they stood at ``moment``: one row for each order that existed then."""
        return self.history().where((F.col("valid_from") <= F.lit(moment))
                                    & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))


ORDER_HISTORY_SQL = """
SELECT orderID, row_number() OVER versions::INTEGER AS version, updatedAt AS valid_from,
       lead(updatedAt) OVER versions AS valid_to, lead(updatedAt) OVER versions IS NULL AS is_current,
       customerID, employeeID, orderDate, requiredDate, shippedDate, shipVia, freight, shipName, shipAddress,
       shipCity, shipRegion, shipPostalCode, shipCountry
FROM (SELECT DISTINCT ON (orderID, updatedAt) * FROM order_headers)
WINDOW versions AS (PARTITION BY orderID ORDER BY updatedAt)"""
