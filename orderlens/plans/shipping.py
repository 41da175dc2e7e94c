"""Shipping reports: lateness, freight, monthly volumes and fulfilment times.

All read only current order headers. Shippers are a fixed-size lookup table
and are joined after the per-shipper aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import GROSS_SUM
from orderlens.plans.facts import CURRENT_ORDERS_SQL, current_orders, with_ctes
from orderlens.sources.tables import Tables, report


def _per_shipper(t: Tables, *aggs) -> DataFrame:
    return (current_orders(t).where(F.col("shipVia").isNotNull())
            .groupBy(F.col("shipVia").alias("shipperID")).agg(*aggs))


@report
def late_shipments_by_shipper(t: Tables) -> DataFrame:
    """Per shipper: shipped current orders, late ones and the late share."""
    shipped = F.col("shippedDate").isNotNull()
    late = shipped & F.col("requiredDate").isNotNull() & (F.col("shippedDate") > F.col("requiredDate"))
    counts = _per_shipper(t, F.count(F.when(shipped, True)).alias("shipped"),
                          F.count(F.when(late, True)).alias("late"))
    rows = (t.lookup("shippers").select("shipperID", "companyName")
            .join(counts, "shipperID", "left")
            .select("shipperID", "companyName",
                    F.coalesce("shipped", F.lit(0)).cast("bigint").alias("shipped_orders"),
                    F.coalesce("late", F.lit(0)).cast("bigint").alias("late_orders")))
    share = F.when(F.col("shipped_orders") > 0,
                   F.col("late_orders").cast("double") / F.col("shipped_orders"))
    return rows.withColumn("late_share", share)


LATE_SHIPMENTS_BY_SHIPPER_SQL = with_ctes(CURRENT_ORDERS_SQL, body="""
SELECT s.shipperID, s.companyName,
       count(o.shippedDate)::BIGINT AS shipped_orders,
       count(*) FILTER (WHERE o.shippedDate > o.requiredDate)::BIGINT AS late_orders,
       CASE WHEN count(o.shippedDate) > 0
            THEN (count(*) FILTER (WHERE o.shippedDate > o.requiredDate))::DOUBLE / count(o.shippedDate)
       END AS late_share
FROM shippers s LEFT JOIN current_orders o ON o.shipVia = s.shipperID
GROUP BY s.shipperID, s.companyName""")


@report
def freight_by_shipper(t: Tables) -> DataFrame:
    """Per shipper: current orders, total and mean freight."""
    sums = _per_shipper(t, F.count(F.lit(1)).alias("order_count"),
                        F.sum("freight").alias("total_freight"),
                        F.count("freight").alias("priced"))
    return (t.lookup("shippers").select("shipperID", "companyName")
            .join(sums, "shipperID", "left")
            .select("shipperID", "companyName",
                    F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
                    F.col("total_freight").cast(GROSS_SUM).alias("total_freight"),
                    (F.col("total_freight").cast("double") / F.col("priced")).alias("avg_freight")))


FREIGHT_BY_SHIPPER_SQL = with_ctes(CURRENT_ORDERS_SQL, body="""
SELECT s.shipperID, s.companyName, count(o.orderID)::BIGINT AS order_count,
       sum(o.freight)::DECIMAL(38,2) AS total_freight,
       sum(o.freight)::DOUBLE / count(o.freight) AS avg_freight
FROM shippers s LEFT JOIN current_orders o ON o.shipVia = s.shipperID
GROUP BY s.shipperID, s.companyName""")


@report
def shipper_monthly_orders(t: Tables) -> DataFrame:
    """Current orders and freight per shipper and calendar month of each year."""
    dated = current_orders(t).where(F.col("shipVia").isNotNull() & F.col("orderDate").isNotNull())
    per_month = (dated.groupBy(F.col("shipVia").alias("shipperID"),
                               F.year("orderDate").alias("year"),
                               F.month("orderDate").alias("month"))
                 .agg(F.count(F.lit(1)).alias("total_orders"),
                      F.sum("freight").cast(GROSS_SUM).alias("total_freight")))
    return (per_month.join(t.lookup("shippers").select("shipperID", "companyName"), "shipperID")
            .select("shipperID", "companyName", "year", "month", "total_orders", "total_freight"))


SHIPPER_MONTHLY_ORDERS_SQL = with_ctes(CURRENT_ORDERS_SQL, body="""
SELECT s.shipperID, s.companyName, year(o.orderDate)::INTEGER AS year,
       month(o.orderDate)::INTEGER AS month, count(*)::BIGINT AS total_orders,
       sum(o.freight)::DECIMAL(38,2) AS total_freight
FROM current_orders o JOIN shippers s ON o.shipVia = s.shipperID
WHERE o.orderDate IS NOT NULL
GROUP BY 1, 2, 3, 4""")


@report
def order_fulfillment_times(t: Tables) -> DataFrame:
    """Per year and month of order: orders, shipped orders, mean and max days to ship."""
    days = F.datediff("shippedDate", "orderDate")
    dated = current_orders(t).where(F.col("orderDate").isNotNull()).withColumn("days", days)
    return (dated.groupBy(F.year("orderDate").alias("year"), F.month("orderDate").alias("month"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.count("days").alias("shipped_count"),
                 F.avg("days").cast("double").alias("avg_days"),
                 F.max("days").cast("int").alias("max_days")))


ORDER_FULFILLMENT_TIMES_SQL = with_ctes(CURRENT_ORDERS_SQL, body="""
SELECT year(orderDate)::INTEGER AS year, month(orderDate)::INTEGER AS month,
       count(*)::BIGINT AS order_count, count(shippedDate)::BIGINT AS shipped_count,
       avg(shippedDate - orderDate)::DOUBLE AS avg_days,
       max(shippedDate - orderDate)::INTEGER AS max_days
FROM current_orders WHERE orderDate IS NOT NULL
GROUP BY 1, 2""")


@report
def shipper_on_time_rate_by_month(t: Tables) -> DataFrame:
    """Per shipper and calendar month of shipping: shipped orders and the on-time share.

    Counts current orders with a shipping date and a known shipper. An order is
    on time when it has a required date and left on or before it.
    """
    shipped = current_orders(t).where(F.col("shippedDate").isNotNull() & F.col("shipVia").isNotNull())
    on_time = F.col("requiredDate").isNotNull() & (F.col("shippedDate") <= F.col("requiredDate"))
    counts = (shipped.groupBy(F.col("shipVia").alias("shipperID"),
                              F.year("shippedDate").alias("year"),
                              F.month("shippedDate").alias("month"))
              .agg(F.count(F.lit(1)).alias("shipped_orders"),
                   F.count(F.when(on_time, True)).alias("on_time_orders")))
    return (counts.join(t.lookup("shippers").select("shipperID", "companyName"), "shipperID")
            .select("shipperID", "companyName", "year", "month", "shipped_orders", "on_time_orders",
                    (F.col("on_time_orders") / F.col("shipped_orders")).alias("on_time_rate")))


SHIPPER_ON_TIME_RATE_BY_MONTH_SQL = with_ctes(CURRENT_ORDERS_SQL, body="""
SELECT s.shipperID, s.companyName, year(o.shippedDate)::INTEGER AS year,
       month(o.shippedDate)::INTEGER AS month, count(*)::BIGINT AS shipped_orders,
       count(*) FILTER (WHERE o.shippedDate <= o.requiredDate)::BIGINT AS on_time_orders,
       (count(*) FILTER (WHERE o.shippedDate <= o.requiredDate))::DOUBLE / count(*) AS on_time_rate
FROM current_orders o JOIN shippers s ON o.shipVia = s.shipperID
WHERE o.shippedDate IS NOT NULL
GROUP BY s.shipperID, s.companyName, year(o.shippedDate), month(o.shippedDate)""")
