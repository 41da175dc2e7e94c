"""Loading raw order headers and lines into curated tables.

The job reads both raw tables with their declared column types and fails if a
stored column cannot be read as its type. It keeps each order's current
version, attaches the order's customer, employee and date to its distinct
lines with their gross and net values, and sets aside lines whose order has
no header. Three tables are published together, all or none:

* ``current_orders``: one row per order, its latest version;
* ``lines``: the curated lines;
* ``quarantine``: distinct lines without an order header.

Rerunning on the same input leaves them as they are; after a change of the
input, new ones are published beside them. Current orders are written first and
read back. Distinct lines meet them in one left join, whose written result is
split into curated lines and orphans.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.measures import gross, net
from orderlens.jobs.cleaning import output_folder
from orderlens.plans.facts import CURRENT_ORDERS_SQL, LINES_SQL, current_orders, lines, with_ctes
from orderlens.session import shared_folder
from orderlens.sources.folders import exists, publish
from orderlens.sources.tables import Tables

CURATED_COLUMNS = ["orderID", "productID", "customerID", "employeeID", "orderDate",
                   "unitPrice", "quantity", "discount", "gross", "net"]


def ingest_order_batch(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Publish current orders, curated lines and quarantined lines; return the curated lines."""
    target = output_folder(spark, "ingest_order_batch", folder, output, ["order_details", "order_headers"])
    t = Tables(spark, folder, strict=True)
    raw_lines = t.order_details.columns
    orders = current_orders(t)
    if not exists(spark, target):
        shared_folder(spark)
        orders = orders.checkpoint()
        known = orders.select("orderID", "customerID", "employeeID", "orderDate", F.lit(True).alias("known"))
        matched = lines(t).join(known, "orderID", "left").checkpoint()
        curated = (matched.where("known").withColumn("gross", gross()).withColumn("net", net())
                   .select(*CURATED_COLUMNS))
        publish({"current_orders": orders, "lines": curated,
                 "quarantine": matched.where("known IS NULL").select(*raw_lines)}, target)
    return spark.read.parquet(posixpath.join(target, "lines")).select(*CURATED_COLUMNS)


INGEST_ORDER_BATCH_SQL = with_ctes(CURRENT_ORDERS_SQL, LINES_SQL, body="""
SELECT l.orderID, l.productID, o.customerID, o.employeeID, o.orderDate,
       l.unitPrice, l.quantity, l.discount, l.gross, l.net
FROM valued_lines l JOIN current_orders o ON o.orderID = l.orderID""")
