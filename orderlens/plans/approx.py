"""Approximate analytics: distinct customers, line-value quantiles, frequent
products. Sketch-based aggregates merge per task before the shuffle, so their
cost and memory stay fixed per group whatever its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.skew import spread_join
from orderlens.plans.facts import current_orders, valued_lines
from orderlens.sources.tables import Tables, report

# HyperLogLog++ relative standard deviation: 1% keeps estimates well within
# 5% of the exact count.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


@report
def approx_distinct_customers_by_month(t: Tables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ordering customers per calendar month of each year."""
    dated = current_orders(t).where(F.col("orderDate").isNotNull())
    return (dated.groupBy(F.year("orderDate").alias("year"), F.month("orderDate").alias("month"))
            .agg(F.approx_count_distinct("customerID", rsd).cast("double")
                 .alias("distinct_customers")))


@report
def approx_line_value_quantiles(t: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of gross line value per category."""
    products = t.products.where(F.col("categoryID").isNotNull()).select("productID", "categoryID")
    valued = (valued_lines(t).where(F.col("gross").isNotNull())
              .select("orderID", "productID", F.col("gross").cast("double").alias("gross")))
    valued = spread_join(valued, products, "productID", spread_by="orderID")
    q = F.percentile_approx("gross", [0.5, 0.9], accuracy)
    return (valued.groupBy("categoryID")
            .agg(F.count(F.lit(1)).alias("line_count"), q.alias("q"))
            .select("categoryID", "line_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


@report
def approx_top_products(t: Tables, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all distinct order lines.

    Counts per product are exact (a partial aggregate per task collapses the
    hottest product before the shuffle), which is within any tolerance an
    estimate would need. The total is a scalar subquery over those per-product
    counts, so Spark reuses their shuffle instead of deduplicating the lines twice.
    """
    counts = (valued_lines(t).select("productID")
              .groupBy("productID").agg(F.count(F.lit(1)).alias("line_count")))
    total = counts.agg(F.sum("line_count")).scalar()
    return (counts.withColumn("share", F.col("line_count") / total)
            .where(F.col("share") >= min_share)
            .select("productID", "line_count", F.col("share").cast("double").alias("share")))


APPROX_TOP_PRODUCTS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_details)
SELECT productID, count(*)::BIGINT AS line_count,
       count(*)::DOUBLE / (SELECT count(*) FROM lines) AS share
FROM lines GROUP BY productID
HAVING count(*)::DOUBLE / (SELECT count(*) FROM lines) >= 0.01"""
