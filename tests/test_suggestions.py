"""Queries whose result has no single right value, on cases with known answers."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from golden import golden_tables
from orderlens.plans.anomalies import region_sales_anomalies
from orderlens.plans.facts import current_orders, lines
from orderlens.plans.recommendations import product_recommendations, related_products
from orderlens.sources.tables import Tables


def with_tables(t, **changed):
    names = ["order_headers", "order_details", "customers", "products", "employee_territories", "territories", "regions"]
    return Tables.from_frames(t.spark, {name: t.table(name) for name in names} | changed)


def changed_letter(rng, text):
    """The text with one letter changed, added or dropped."""
    at, letter = rng.randrange(len(text)), rng.choice("abcdefgh")
    return text[:at] + rng.choice([letter + text[at + 1:], letter + text[at:], text[at + 1:]])


def test_recommends_what_customers_buy_later(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    orders = current_orders(t).select("orderID", "customerID", "orderDate")
    since = orders.agg(F.percentile(F.unix_date("orderDate"), 0.9)).scalar()
    newest = orders.where(F.unix_date("orderDate") > since)
    before = with_tables(t, order_headers=t.order_headers.join(newest, "orderID", "left_anti"))
    found = product_recommendations(before).cache()
    had = lines(t).join(current_orders(before), "orderID").select("customerID", "productID")
    later = lines(t).join(newest, "orderID").select("customerID", "productID").distinct()
    active = t.products.where("discontinued IS NOT TRUE").select("productID")
    customers = had.select("customerID").distinct()
    place = F.row_number().over(Window.partitionBy("customerID").orderBy(F.desc("lines"), "productID"))
    usual = (customers.join(active).join(had.groupBy("productID").count().toDF("productID", "lines"), "productID", "left")
             .join(had, ["customerID", "productID"], "left_anti").withColumn("place", place).where("place <= 10"))
    assert found.count() == found.select("customerID", "productID").distinct().count() == usual.count()
    assert found.join(had, ["customerID", "productID"]).count() == 0
    hits, usual_hits = (rows.join(later, ["customerID", "productID"]).count() for rows in (found, usual))
    assert hits >= 0.8 * usual_hits > 0


def test_recommends_products_that_belong_together(spark):
    """Every customer buys one of ten pairs of products, half of them only its first product."""
    golden, rows = golden_tables(spark), []
    for order in range(400):
        pair = order % 10 * 2
        rows += [(order, pair)] + [(order, pair + 1)] * (order // 10 % 2)
    details = spark.createDataFrame(rows, "orderID long, productID long")
    headers = details.select("orderID", F.col("orderID").cast("string").alias("customerID")).distinct()
    t = with_tables(golden, order_details=details, order_headers=headers, products=spark.range(20).toDF("productID"))
    assert {(row["productID"], row["other"]) for row in related_products(t).collect()} == {(p, p ^ 1) for p in range(20)}
    first = {int(row["customerID"]): row["productID"] for row in product_recommendations(t, n=1).collect()}
    assert all(first[order] == order % 10 * 2 + 1 for order in range(400) if order // 10 % 2 == 0)


@pytest.fixture(scope="module")
def sales(spark, data_dir):
    return Tables(spark, f"{data_dir}/sf0.1")


def altered(t, when, quantity):
    """The tables with other quantities on the lines of some orders."""
    hit = t.order_headers.where(when).select("orderID", F.lit(True).alias("hit")).distinct()
    changed = t.order_details.join(hit, "orderID", "left").withColumn("quantity", F.when(F.col("hit"), quantity).otherwise(F.col("quantity")))
    return with_tables(t, order_details=changed.drop("hit"))


def share_marked(found, when):
    return found.where(when).agg(F.avg(F.col("is_anomaly").cast("int"))).first()[0]


def test_ordinary_months_are_no_anomalies(sales):
    assert share_marked(region_sales_anomalies(sales), "true") <= 0.05
    december = altered(sales, "month(orderDate) = 12", F.col("quantity") * 3)
    assert share_marked(region_sales_anomalies(december), "month(month) = 12") <= 0.1


@pytest.mark.parametrize("factor", [0, 3])
def test_changed_month_is_an_anomaly(sales, factor):
    changed = altered(sales, "trunc(orderDate, 'month') = '2021-12-01'", F.col("quantity") * factor)
    assert share_marked(region_sales_anomalies(changed), "month = '2021-12-01'") == 1
