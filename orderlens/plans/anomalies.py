"""Months in which a region sold far more or less than its trend and season suggest.

Trend and season are medians, so the very months that are looked for hardly
change them. All of this works on one row per region and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import NET_SUM
from orderlens.plans.facts import current_orders, order_totals
from orderlens.plans.reports import employee_regions
from orderlens.session import shared_folder
from orderlens.sources.tables import Tables, report

REACH = 6  # months to either side that make up the trend
USUAL = 4.0  # standard deviations within which a month is ordinary
LEAST = 0.35  # and at least this far from what is expected, as a logarithm (about 42 % more or 30 % less)
DEVIATIONS = 1.4826  # standard deviations in the median deviation of normally distributed values


def region_months(t: Tables) -> DataFrame:
    """Net sales of each region and month, 0 where there are none, up to the last month with a line anywhere."""
    dated = current_orders(t).where("orderDate IS NOT NULL").select("orderID", "employeeID", F.trunc("orderDate", "month").alias("month"))
    sold = dated.join(order_totals(t), "orderID").groupBy("employeeID", "month").agg(F.sum("net").alias("net"))
    regions = employee_regions(t, existing_only=False).select("employeeID", "regionID", "salesRegion").distinct()
    months = sold.join(regions, "employeeID").groupBy("regionID", "salesRegion", "month").agg(F.sum("net").alias("net")).checkpoint()
    last = months.agg(F.max("month").alias("last"))
    every = (months.groupBy("regionID", "salesRegion").agg(F.min("month").alias("first")).join(F.broadcast(last))  # one row
             .select("regionID", "salesRegion", F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("month")))
    return (every.join(months.select("regionID", "month", "net"), ["regionID", "month"], "left")
            .select("regionID", "salesRegion", "month", F.coalesce("net", F.lit(0)).cast(NET_SUM).alias("total_sales")))


def _trend(series: DataFrame, value: Column) -> DataFrame:
    """The median of ``value`` over the months around each month."""
    around = series.select("regionID", value.alias("value"), F.explode(F.sequence(F.lit(-REACH), F.lit(REACH))).alias("away"), "month")
    return around.groupBy("regionID", F.add_months("month", F.col("away")).alias("month")).agg(F.median("value").alias("trend"))


@report
def region_sales_anomalies(t: Tables) -> DataFrame:
    """Every region and month with its net sales, what was to be expected, and whether it is an anomaly.

    Sales are compared as logarithms, since both season and chance work in
    proportion to them. Months without sales don't enter trend and season and
    are anomalies if anything was to be expected.
    """
    shared_folder(t.spark)
    sales = region_months(t).withColumn("log", F.when(F.col("total_sales") > 0, F.ln(F.col("total_sales").cast("double")))).checkpoint()
    of_year = F.month("month").alias("of_year")
    season = (sales.join(_trend(sales, F.col("log")), ["regionID", "month"]).groupBy("regionID", of_year)
              .agg(F.median(F.col("log") - F.col("trend")).alias("season")))
    seasonal = sales.withColumn("of_year", F.month("month")).join(season, ["regionID", "of_year"])
    expected = (seasonal.join(_trend(seasonal, F.col("log") - F.col("season")), ["regionID", "month"])
                .withColumn("expected", F.col("trend") + F.coalesce("season", F.lit(0.0))).checkpoint())
    away = F.abs(F.col("log") - F.col("expected"))
    usual = expected.groupBy("regionID").agg((DEVIATIONS * F.median(away)).alias("deviation"))
    strong = F.coalesce(away > F.greatest(USUAL * F.col("deviation"), F.lit(LEAST)), F.col("expected").isNotNull())
    return (expected.join(usual, "regionID")
            .select("regionID", "salesRegion", "month", "total_sales",
                    F.coalesce(F.exp("expected"), F.lit(0.0)).alias("expected_sales"), strong.alias("is_anomaly")))
