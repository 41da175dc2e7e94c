"""Patterns over time and across orders: a sales cube for pivot tables, the
backlog of open orders, how long customers keep ordering, and products that
are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import NET_SUM
from orderlens.operators.skew import spread_join
from orderlens.plans.facts import CURRENT_ORDERS_SQL, LINES_SQL, current_orders, valued_lines, with_ctes
from orderlens.sources.tables import Tables, report


@report
def sales_cube(t: Tables) -> DataFrame:
    """Net sales by year, product category and destination country, with every subtotal.

    A column that is totalled is NULL and its flag true. A missing year,
    category or country is NULL too, with a false flag. Lines are summed per
    full combination first, so the eight ways to total see few rows.
    """
    headers = current_orders(t).select("orderID", F.year("orderDate").alias("year"), "shipCountry")
    per_product = (valued_lines(t).join(headers, "orderID").groupBy("year", "shipCountry", "productID")
                   .agg(F.count(F.lit(1)).alias("lines"), F.sum("net").alias("net")))
    finest = (per_product.join(t.products.select("productID", "categoryID"), "productID", "left")
              .groupBy("year", "categoryID", "shipCountry")
              .agg(F.sum("lines").alias("lines"), F.sum("net").alias("net")))
    return (finest.cube("year", "categoryID", "shipCountry")
            .agg(*[(F.grouping(c) == 1).alias(flag) for c, flag in (
                       ("year", "all_years"), ("categoryID", "all_categories"), ("shipCountry", "all_countries"))],
                 F.sum("lines").alias("line_count"),
                 F.coalesce(F.sum("net"), F.lit(0)).cast(NET_SUM).alias("total_sales"))
            .where("line_count > 0"))


SALES_CUBE_SQL = with_ctes(CURRENT_ORDERS_SQL, LINES_SQL, body="""
SELECT year(o.orderDate)::INTEGER AS year, p.categoryID, o.shipCountry,
       grouping(year(o.orderDate)) = 1 AS all_years, grouping(p.categoryID) = 1 AS all_categories,
       grouping(o.shipCountry) = 1 AS all_countries, count(*)::BIGINT AS line_count,
       coalesce(sum(l.net), 0)::DECIMAL(38,4) AS total_sales
FROM valued_lines l JOIN current_orders o ON o.orderID = l.orderID
LEFT JOIN products p ON p.productID = l.productID
GROUP BY CUBE (year(o.orderDate), p.categoryID, o.shipCountry)
HAVING count(*) > 0""")


@report
def open_order_backlog(t: Tables) -> DataFrame:
    """Per calendar day: new orders, orders waiting to be shipped, and how many of them are overdue.

    Each order adds one to a count on the day it enters and takes one away on
    the day it leaves. Only these daily changes, one row per day, are added up.
    """
    orders = current_orders(t).where("orderDate IS NOT NULL").select("orderDate", "requiredDate", "shippedDate")
    waiting = F.col("shippedDate").isNull() | (F.col("shippedDate") > F.col("orderDate"))
    overdue_from = F.greatest(F.date_add("requiredDate", 1), "orderDate")
    overdue = waiting & F.col("requiredDate").isNotNull() & (
        F.col("shippedDate").isNull() | (F.col("shippedDate") > overdue_from))

    def change(day, *counts):
        return F.struct(day.alias("day"), *[F.lit(n).alias(name) for name, n in zip(("new", "open", "overdue"), counts)])

    changes = F.array(change(F.col("orderDate"), 1, 0, 0),
                      F.when(waiting, change(F.col("orderDate"), 0, 1, 0)),
                      F.when(waiting, change(F.col("shippedDate"), 0, -1, 0)),
                      F.when(overdue, change(overdue_from, 0, 0, 1)),
                      F.when(overdue, change(F.col("shippedDate"), 0, 0, -1)))
    daily = (orders.select(F.inline(F.filter(changes, lambda c: c["day"].isNotNull()))).groupBy("day")
             .agg(F.sum("new").alias("new"), F.sum("open").alias("open"), F.sum("overdue").alias("overdue")))
    span = orders.agg(F.min("orderDate").alias("first"), F.max("orderDate").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day")  # over one row per day
    return days.join(daily, "day", "left").select(
        "day", F.coalesce("new", F.lit(0)).cast("bigint").alias("new_orders"),
        F.coalesce(F.sum("open").over(so_far), F.lit(0)).cast("bigint").alias("open_orders"),
        F.coalesce(F.sum("overdue").over(so_far), F.lit(0)).cast("bigint").alias("overdue_orders"))


OPEN_ORDER_BACKLOG_SQL = with_ctes(CURRENT_ORDERS_SQL, """dated AS (
  SELECT orderDate, requiredDate, shippedDate FROM current_orders WHERE orderDate IS NOT NULL
), days AS (
  SELECT unnest(generate_series(min(orderDate), max(orderDate), INTERVAL 1 DAY))::DATE AS day FROM dated
)""", body="""
SELECT d.day, count(*) FILTER (WHERE o.orderDate = d.day)::BIGINT AS new_orders,
       count(*) FILTER (WHERE o.shippedDate IS NULL OR o.shippedDate > d.day)::BIGINT AS open_orders,
       count(*) FILTER (WHERE (o.shippedDate IS NULL OR o.shippedDate > d.day)
                        AND o.requiredDate < d.day)::BIGINT AS overdue_orders
FROM days d LEFT JOIN dated o ON o.orderDate <= d.day GROUP BY d.day""")


@report
def customer_cohort_retention(t: Tables) -> DataFrame:
    """Of the customers who first ordered in a month, how many ordered so many months later.

    Orders are reduced to one row per customer and month before customers are
    looked at as a whole, so the busiest customer has at most one row a month.
    """
    months = (current_orders(t).where("orderDate IS NOT NULL")
              .select("customerID", F.trunc("orderDate", "month").alias("month")).distinct())
    cohorts = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customerID")))
    active = (cohorts.groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_size", size)
            .select("cohort_month", "months_since", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


CUSTOMER_COHORT_RETENTION_SQL = with_ctes(CURRENT_ORDERS_SQL, """months AS (
  SELECT DISTINCT customerID, date_trunc('month', orderDate)::DATE AS month
  FROM current_orders WHERE orderDate IS NOT NULL
), firsts AS (SELECT customerID, min(month) AS cohort_month FROM months GROUP BY customerID),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)""", body="""
SELECT f.cohort_month, datediff('month', f.cohort_month, m.month)::INTEGER AS months_since,
       any_value(s.cohort_size)::BIGINT AS cohort_size, count(*)::BIGINT AS active_customers,
       count(*)::DOUBLE / any_value(s.cohort_size) AS retention
FROM months m JOIN firsts f ON f.customerID = m.customerID JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2""")


@report
def products_bought_together(t: Tables) -> DataFrame:
    """Pairs of products that at least one order contains, with shares and lift.

    Pairs are formed within an order only, which has few products.
    """
    baskets = t.order_details.select("orderID", "productID").distinct()
    pairs = (baskets.withColumnRenamed("productID", "productID_a")
             .join(baskets.withColumnRenamed("productID", "productID_b"), "orderID")
             .where("productID_a < productID_b")
             .groupBy("productID_a", "productID_b").agg(F.count(F.lit(1)).alias("orders_together")))
    orders = baskets.groupBy("productID").agg(F.count(F.lit(1)).alias("orders"))
    total = t.order_details.select("orderID").distinct().agg(F.count(F.lit(1))).scalar()
    with_a = spread_join(pairs, orders.toDF("productID_a", "orders_a"), "productID_a", spread_by="productID_b")
    with_b = spread_join(with_a, orders.toDF("productID_b", "orders_b"), "productID_b", spread_by="productID_a")
    together = F.col("orders_together").cast("double")
    return with_b.select("productID_a", "productID_b", "orders_together",
                         (together / F.col("orders_a")).alias("share_of_a"),
                         (together / F.col("orders_b")).alias("share_of_b"),
                         (together * total / F.col("orders_a") / F.col("orders_b")).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT orderID, productID FROM order_details),
orders AS (SELECT productID, count(*) AS n FROM baskets GROUP BY productID)
SELECT a.productID AS productID_a, b.productID AS productID_b, count(*)::BIGINT AS orders_together,
       count(*)::DOUBLE / any_value(x.n) AS share_of_a, count(*)::DOUBLE / any_value(y.n) AS share_of_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT orderID) FROM order_details)
         / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM baskets a JOIN baskets b ON a.orderID = b.orderID AND a.productID < b.productID
JOIN orders x ON x.productID = a.productID JOIN orders y ON y.productID = b.productID
GROUP BY 1, 2"""
