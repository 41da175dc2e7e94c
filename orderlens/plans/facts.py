"""The fact derivations every sales query shares.

* Current orders: ``order_headers`` holds one row per version of an order;
  the version with the latest ``updatedAt`` is current.
* Lines: ``order_details`` with exact repeated rows counted once.
* Order totals: lines summed per order, the pre-aggregation that lets every
  order-level report join one row per order instead of one row per line.

Lines are hash-partitioned on ``orderID`` once; deduplication, the per-order
sums and the join to current orders (themselves partitioned on ``orderID`` by
their version window) then reuse that partitioning without another shuffle.
Large tables are dealt over more tasks, the same number for lines and headers,
so that the memory of a task does not grow with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import gross, net
from orderlens.operators.versions import latest_per_key
from orderlens.sources.tables import Tables, derived

# Reference SQL fragments (DuckDB) for the same derivations, used by the
# queries' own SQL statements.
CURRENT_ORDERS_SQL = """current_orders AS (
  SELECT * FROM order_headers
  QUALIFY row_number() OVER (PARTITION BY orderID ORDER BY updatedAt DESC) = 1
)"""

LINES_SQL = """lines AS (
  SELECT DISTINCT orderID, productID, unitPrice, quantity, discount FROM order_details
),
valued_lines AS (
  SELECT *, quantity * unitPrice AS gross,
         quantity * unitPrice * (1 - discount) AS net
  FROM lines
)"""

ORDER_TOTALS_SQL = """order_totals AS (
  SELECT orderID, sum(gross) AS gross, sum(net) AS net, sum(quantity) AS quantity
  FROM valued_lines GROUP BY orderID
)"""


def with_ctes(*ctes: str, body: str) -> str:
    """Join CTE fragments and a final statement into one SQL text."""
    return "WITH " + ",\n".join(ctes) + "\n" + body


def _order_tasks(t: Tables) -> list[int]:
    return t.grouping_tasks("order_headers", "order_details")


@derived
def current_orders(t: Tables) -> DataFrame:
    """The current version of every order, all header columns."""
    tasks = _order_tasks(t)
    headers = t.order_headers.repartition(*tasks, "orderID") if tasks else t.order_headers
    return latest_per_key(headers, ["orderID"], "updatedAt")


def lines(t: Tables) -> DataFrame:
    """Distinct order lines, partitioned by orderID.

    An orderID is never NULL. Saying so here gives every use of the lines the
    same plan, so that Spark shuffles them once where a query needs them twice.
    """
    return t.order_details.where(F.col("orderID").isNotNull()).repartition(*_order_tasks(t), "orderID").distinct()


def valued_lines(t: Tables) -> DataFrame:
    """Distinct lines with their gross and net values."""
    return lines(t).withColumn("gross", gross()).withColumn("net", net())


@derived
def order_totals(t: Tables) -> DataFrame:
    """Per orderID present in the lines: gross, net, quantity, line count and lines with a gross value.

    A sum is NULL when every value in it is NULL. Orders need no header.
    """
    return (valued_lines(t).groupBy("orderID")
            .agg(F.sum("gross").alias("gross"),
                 F.sum("net").alias("net"),
                 F.sum("quantity").alias("quantity"),
                 F.count(F.lit(1)).alias("line_count"),
                 F.count("gross").alias("valued_count")))


def current_order_totals(t: Tables, *header_cols: str) -> DataFrame:
    """Current orders that have lines, with the chosen header columns and totals."""
    headers = current_orders(t).select("orderID", *header_cols)
    return headers.join(order_totals(t), "orderID")


@derived
def product_totals(t: Tables) -> DataFrame:
    """Per productID in the lines: summed quantity, gross and net (NULL if none)."""
    return (valued_lines(t).groupBy("productID")
            .agg(F.sum("quantity").alias("quantity"),
                 F.sum("gross").alias("gross"),
                 F.sum("net").alias("net"),
                 F.count(F.lit(1)).alias("line_count")))
