"""Reports read from an ``OrderStore`` kept up to date batch by batch or by a stream.

Each function gives the same rows as the report computed from scratch over all
rows the store has taken in; the dimension tables (customers, shippers) are
read in full when the report is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import GROSS_SUM
from orderlens.jobs.order_store import OrderStore
from orderlens.sources.tables import Tables


def monthly_sales(store: OrderStore) -> DataFrame:
    """Per (year, month) of current order dates: order count, gross and net sales."""
    return (store.rollup("monthly_sales").where(F.col("order_count") > 0)
            .select("year", "month", "order_count", "total_gross", "total_sales"))


def customer_sales(store: OrderStore, t: Tables) -> DataFrame:
    """Every customer with the gross sales of its current orders' lines, 0 if none."""
    totals = store.rollup("customer_sales")
    return (t.customers.select("customerID", "companyName")
            .join(totals, "customerID", "left")
            .select("customerID", "companyName",
                    F.coalesce("total_sales", F.lit(0).cast(GROSS_SUM)).alias("total_sales")))


def shipper_counts(store: OrderStore, t: Tables) -> DataFrame:
    """Every shipper with the number of current orders it carries, 0 if none."""
    counts = store.rollup("shipper_orders")
    return (t.lookup("shippers").select("shipperID", "companyName")
            .join(counts, "shipperID", "left")
            .select("shipperID", "companyName",
                    F.coalesce("total_orders", F.lit(0).cast("bigint")).alias("total_orders")))


def daily_product_sales(store: OrderStore) -> DataFrame:
    """Units and net sales per (order date, product) over current orders' lines.

    A sum over only NULL values is NULL, as in a batch sum.
    """
    return (store.rollup("daily_product_sales").where(F.col("line_count") > 0)
            .select("orderDate", "productID",
                    F.when(F.col("units_known") > 0, F.col("units")).alias("units"),
                    F.when(F.col("sales_known") > 0, F.col("total_sales")).alias("total_sales")))


def late_shipment_alerts(store: OrderStore) -> DataFrame:
    """Orders whose current version shipped after the required date, with days late."""
    return store.late_alerts()


def current_orders(store: OrderStore) -> DataFrame:
    """The latest version of every order taken in."""
    return store.current_orders()


def clean_lines(store: OrderStore) -> DataFrame:
    """Every distinct order line taken in, once."""
    return store.distinct_lines()


def quarantined_lines(store: OrderStore) -> DataFrame:
    """Lines whose order header has still not arrived."""
    return store.quarantined_lines()
