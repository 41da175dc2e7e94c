"""Following products and customers through time: the price before each line,
stock handed out in order of date, and periods of steady buying.

What happened before a line is taken from its own day and from one row for each
earlier day. So a product that is on a large share of all lines is spread over
its days, and no task has to sort all of its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.plans.facts import CURRENT_ORDERS_SQL, LINES_SQL, current_orders, lines, with_ctes
from orderlens.sources.tables import Tables, report

EARLIER = (Window.unboundedPreceding, -1)


def with_earlier(rows: DataFrame, key: str, day: str, order: str, of_day: Column, on_day: Column, before_day: Column) -> DataFrame:
    """Rows with what the earlier rows of the same ``key`` add up to, on the same day and before it.

    ``on_day`` is an aggregate over rows and becomes the column of that name.
    ``of_day`` sums up a whole day as ``closing``, and ``before_day``, an
    aggregate of ``closing``, becomes the column ``before_day``.
    """
    same_day = Window.partitionBy(key, day).orderBy(order).rowsBetween(*EARLIER)
    days = rows.groupBy(key, day).agg(of_day.alias("closing"))
    earlier_days = Window.partitionBy(key).orderBy(day).rowsBetween(*EARLIER)
    return (rows.withColumn("on_day", on_day.over(same_day))
            .join(days.select(key, day, before_day.over(earlier_days).alias("before_day")), [key, day]))


@report
def price_in_effect(t: Tables) -> DataFrame:
    """Every dated order line with the price charged for the same product on the line before it.

    Lines follow each other by order date, then order number. A line without a
    price is passed over.
    """
    dated = current_orders(t).where("orderDate IS NOT NULL").select("orderID", "orderDate")
    sold = lines(t).select("orderID", "productID", "unitPrice").join(dated, "orderID")
    charged = F.when(F.col("unitPrice").isNotNull(), F.struct("unitPrice", "orderDate"))
    last_of_day = F.max_by(charged, F.when(F.col("unitPrice").isNotNull(), F.col("orderID")))
    found = with_earlier(sold, "productID", "orderDate", "orderID", last_of_day, F.last(charged, True), F.last("closing", True))
    return (found.withColumn("previous", F.coalesce("on_day", "before_day"))
            .select("orderID", "productID", "orderDate", "unitPrice", F.col("previous.unitPrice").alias("previous_price"),
                    F.col("previous.orderDate").alias("previous_date"),
                    (F.col("unitPrice") - F.col("previous.unitPrice")).alias("price_change")))


PRICE_IN_EFFECT_SQL = with_ctes(CURRENT_ORDERS_SQL, LINES_SQL, body="""
SELECT l.orderID, l.productID, o.orderDate, l.unitPrice,
       last_value(l.unitPrice IGNORE NULLS) OVER earlier AS previous_price,
       last_value(CASE WHEN l.unitPrice IS NOT NULL THEN o.orderDate END IGNORE NULLS) OVER earlier AS previous_date,
       (l.unitPrice - last_value(l.unitPrice IGNORE NULLS) OVER earlier)::DECIMAL(13,2) AS price_change
FROM lines l JOIN current_orders o ON o.orderID = l.orderID WHERE o.orderDate IS NOT NULL
WINDOW earlier AS (PARTITION BY l.productID ORDER BY o.orderDate, l.orderID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""")


@report
def stock_allocation(t: Tables) -> DataFrame:
    """Stock on hand handed out to the lines of orders that wait to be shipped, oldest order first.

    A line gets what earlier lines left of its product, up to its quantity.
    Unknown and negative stock counts as none. Undated orders come last.
    """
    waiting = current_orders(t).where("shippedDate IS NULL").select("orderID", "orderDate")
    wanted = (lines(t).where("quantity > 0").select("orderID", "productID", "quantity").join(waiting, "orderID")
              .withColumn("day", F.coalesce("orderDate", F.lit("9999-12-31").cast("date"))))
    found = with_earlier(wanted, "productID", "day", "orderID", F.sum("quantity"), F.sum("quantity"), F.sum("closing"))
    stock = t.products.select("productID", F.greatest("unitsInStock", F.lit(0)).alias("stock"))
    left = F.coalesce("stock", F.lit(0)) - F.coalesce("on_day", F.lit(0)) - F.coalesce("before_day", F.lit(0))
    allocated = F.greatest(F.least(left, F.col("quantity")), F.lit(0)).cast("int")
    short = F.col("quantity") - F.col("allocated")
    return (found.join(stock, "productID", "left").withColumn("allocated", allocated)
            .select("orderID", "productID", "orderDate", "quantity", "allocated", short.alias("short_quantity"),
                    (F.max(short).over(Window.partitionBy("orderID")) == 0).alias("order_complete")))


STOCK_ALLOCATION_SQL = with_ctes(CURRENT_ORDERS_SQL, LINES_SQL, """wanted AS (
  SELECT l.orderID, l.productID, o.orderDate, l.quantity, greatest(coalesce(p.unitsInStock, 0), 0) AS stock,
         sum(l.quantity) OVER (PARTITION BY l.productID ORDER BY o.orderDate NULLS LAST, l.orderID) - l.quantity AS earlier
  FROM lines l JOIN current_orders o ON o.orderID = l.orderID LEFT JOIN products p ON p.productID = l.productID
  WHERE o.shippedDate IS NULL AND l.quantity > 0
), handed_out AS (
  SELECT *, greatest(least(stock - earlier, quantity), 0)::INTEGER AS allocated FROM wanted
)""", body="""
SELECT orderID, productID, orderDate, quantity, allocated, (quantity - allocated)::INTEGER AS short_quantity,
       bool_and(quantity = allocated) OVER (PARTITION BY orderID) AS order_complete
FROM handed_out""")


@report
def customer_buying_periods(t: Tables, longest_gap: int = 90) -> DataFrame:
    """Each customer's orders in periods without a break of more than ``longest_gap`` days.

    Orders are counted per customer and day first, so the busiest customer has
    one row a day at most when its days are put in order.
    """
    days = (current_orders(t).where("orderDate IS NOT NULL")
            .groupBy("customerID", "orderDate").agg(F.count(F.lit(1)).alias("orders")))
    in_order = Window.partitionBy("customerID").orderBy("orderDate")
    gap = F.datediff("orderDate", F.lag("orderDate").over(in_order))
    begins = F.coalesce(F.col("gap") > longest_gap, F.lit(True))
    return (days.withColumn("gap", gap).withColumn("period", F.count_if(begins).over(in_order).cast("int"))
            .groupBy("customerID", "period")
            .agg(F.min("orderDate").alias("first_order"), F.max("orderDate").alias("last_order"),
                 F.sum("orders").alias("order_count"), F.max(F.when(begins, F.col("gap"))).alias("break_days")))


CUSTOMER_BUYING_PERIODS_SQL = with_ctes(CURRENT_ORDERS_SQL, """gaps AS (
  SELECT customerID, orderID, orderDate, orderDate - lag(orderDate) OVER dated AS gap
  FROM current_orders WHERE orderDate IS NOT NULL WINDOW dated AS (PARTITION BY customerID ORDER BY orderDate, orderID)
), periods AS (
  SELECT *, sum((coalesce(gap, 999) > 90)::INTEGER) OVER (PARTITION BY customerID ORDER BY orderDate, orderID) AS period FROM gaps
)""", body="""
SELECT customerID, period::INTEGER AS period, min(orderDate) AS first_order, max(orderDate) AS last_order,
       count(*)::BIGINT AS order_count, max(CASE WHEN gap > 90 THEN gap END)::INTEGER AS break_days
FROM periods GROUP BY customerID, period""")
