"""Forecasts computed with Spark aggregates.

* ``monthly_sales_forecast``: per region, a least-squares linear trend over
  the monthly net sales plus an additive calendar-month seasonal term, fitted
  from sums per region (no per-group Python). Every region is projected from
  the last month of all data, and a month without sales counts as zero.
* ``product_demand_forecast``: per active product, the mean monthly units of
  the last twelve months, times how much the coming calendar month usually
  lies above or below the twelve months before it. That factor comes from all
  products together, since single products have too little history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.plans.facts import current_orders, valued_lines
from orderlens.plans.sales import region_monthly_sales
from orderlens.session import shared_folder
from orderlens.sources.tables import Tables, report


def _month_index(year, month):
    return year * 12 + (month - 1)


@report
def monthly_sales_forecast(t: Tables, horizon: int = 3, until: date | None = None) -> DataFrame:
    """Net sales forecast per sales region for the next ``horizon`` months.

    Returns salesRegion, year, month, forecast_sales and the fitted
    trend_per_month. Forecasts below 0 are reported as 0. With ``until``, later
    months are ignored and forecast instead.
    """
    shared_folder(t.spark)
    # One row per region and month: aggregated once over the facts and
    # checkpointed, since both the trend fit and the seasonal terms read it.
    sold = (region_monthly_sales(t)
            .select("salesRegion", _month_index(F.col("year"), F.col("month")).alias("x"),
                    F.coalesce("total_sales", F.lit(0)).cast("double").alias("y"))
            .where(F.lit(True) if until is None else F.col("x") <= _month_index(until.year, until.month))
            .checkpoint())
    last = current_orders(t).agg(F.max("orderDate").alias("day")).select(_month_index(F.year("day"), F.month("day")))
    last_x = last.scalar() if until is None else F.least(last.scalar(), F.lit(_month_index(until.year, until.month)))
    months = sold.groupBy("salesRegion").agg(F.explode(F.sequence(F.min("x"), last_x)).alias("x"))
    series = (months.join(sold, ["salesRegion", "x"], "left")
              .select("salesRegion", (F.col("x") % 12 + 1).cast("int").alias("month"), "x",
                      F.coalesce("y", F.lit(0.0)).alias("y"))
              .checkpoint())
    fit = (series.groupBy("salesRegion")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
                F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
                F.max("x").alias("last_x")))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom) \
             .otherwise(F.lit(0.0))
    fit = (fit.withColumn("b", slope)
              .withColumn("a", (F.col("sy") - F.col("b") * F.col("sx")) / F.col("n")))
    seasonal = (series.join(fit.select("salesRegion", "a", "b"), "salesRegion")
                .groupBy("salesRegion", "month")
                .agg(F.avg(F.col("y") - (F.col("a") + F.col("b") * F.col("x"))).alias("season")))
    future = (fit.select("salesRegion", "a", "b",
                         F.explode(F.sequence(F.col("last_x") + 1, F.col("last_x") + horizon)).alias("x"))
              .withColumn("year", F.floor(F.col("x") / 12).cast("int"))
              .withColumn("month", (F.col("x") % 12 + 1).cast("int")))
    projected = future.join(seasonal, ["salesRegion", "month"], "left")
    value = F.col("a") + F.col("b") * F.col("x") + F.coalesce(F.col("season"), F.lit(0.0))
    return projected.select("salesRegion", "year", "month",
                            F.greatest(value, F.lit(0.0)).alias("forecast_sales"),
                            F.col("b").alias("trend_per_month"))


def next_month_factor(totals: DataFrame) -> DataFrame:
    """How the month after the last one compares with the mean of the twelve before it.

    ``totals`` has x and units, one row per month. The answer, in one row, is
    the mean over earlier years with twelve months of history; 1 without any.
    """
    year_before = Window.orderBy("x").rangeBetween(-12, -1)
    everything = Window.partitionBy()
    compared = (totals.withColumn("base", F.sum("units").over(year_before) / 12)
                .withColumn("first_x", F.min("x").over(everything)).withColumn("last_x", F.max("x").over(everything)))
    same_month = ((F.col("last_x") + 1 - F.col("x")) % 12 == 0) & (F.col("x") - 12 >= F.col("first_x"))
    return compared.agg(F.coalesce(F.avg(F.when(same_month & (F.col("base") > 0), F.col("units") / F.col("base"))),
                                   F.lit(1.0)).alias("factor"))


@report
def product_demand_forecast(t: Tables, safety: float = 0.2, until: date | None = None) -> DataFrame:
    """Units each active product is expected to sell in the month after the last one with orders.

    ``suggested_reorder_level`` adds a ``safety`` margin and rounds up. Active
    means not discontinued (a NULL flag counts as active). With ``until``,
    later months are ignored.
    """
    shared_folder(t.spark)
    # Units per product and month over all current dated orders, aggregated
    # once and checkpointed: every later step reads only these.
    headers = (current_orders(t).where(F.col("orderDate").isNotNull())
               .select("orderID", _month_index(F.year("orderDate"), F.month("orderDate")).alias("x"))
               .where(F.lit(True) if until is None else F.col("x") <= _month_index(until.year, until.month)))
    monthly = (valued_lines(t).select("orderID", "productID", "quantity").join(headers, "orderID")
               .groupBy("productID", "x").agg(F.sum("quantity").alias("units")).checkpoint())
    last_x = monthly.agg(F.max("x")).scalar()
    factor = next_month_factor(monthly.groupBy("x").agg(F.sum("units").alias("units"))).scalar()
    per_product = monthly.where(F.col("x") > last_x - 12).groupBy("productID").agg(
        (F.sum("units") / 12).alias("mean_units"), F.sum(F.when(F.col("x") == last_x, F.col("units"))).alias("last_month_units"))
    active = t.products.where(~F.col("discontinued").eqNullSafe(True)).select(
        "productID", "productName", "unitsInStock", "reorderLevel")
    return (active.join(per_product, "productID", "left")
            .select("productID", "productName", "unitsInStock", "reorderLevel",
                    F.coalesce("last_month_units", F.lit(0)).cast("bigint").alias("last_month_units"),
                    (F.coalesce("mean_units", F.lit(0.0)) * factor).alias("forecast_units"))
            .withColumn("suggested_reorder_level",
                        F.ceil(F.col("forecast_units") * (1 + safety)).cast("int")))
