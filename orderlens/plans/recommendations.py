"""Recommending products to customers who have not bought them yet.

A product is as likely as its share of all orders, and more so if it is often
bought together with something the customer has. Only pairs of products that
meet clearly more often than chance would have it count, a fixed number for each
product. Scores are computed for these and for as many of the best-selling products
as a customer needs to have ten new ones, never for all customers and products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.ranking import global_rank, top_k_per_group
from orderlens.operators.skew import spread_join
from orderlens.plans.facts import current_orders, lines
from orderlens.plans.patterns import products_bought_together
from orderlens.session import shared_folder
from orderlens.sources.tables import Tables, report

NEIGHBOURS = 50
CLEARLY = 4.0  # standard deviations by which a pair must be more frequent than by chance
PRIOR = 5.0  # orders by which a pair's frequency is drawn towards chance


def related_products(t: Tables) -> DataFrame:
    """For each product (productID) the ``other`` ones that orders with it hold more often, and how many times as often."""
    pairs = products_bought_together(t).withColumn("by_chance", F.col("orders_together") / F.col("lift"))
    clear = pairs.where((F.col("orders_together") - F.col("by_chance")) > CLEARLY * F.sqrt(F.col("by_chance") + 1))
    times = ((F.col("orders_together") + PRIOR) / (F.col("by_chance") + PRIOR)).alias("times")
    both = clear.select(F.inline(F.array(F.struct(F.col("productID_a").alias("productID"), F.col("productID_b").alias("other"), times),
                                         F.struct(F.col("productID_b").alias("productID"), F.col("productID_a").alias("other"), times))))
    return top_k_per_group(both, ["productID"], [F.desc("times"), F.col("other")], NEIGHBOURS, "place").drop("place")


@report
def product_recommendations(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` products that each customer with a bought product is most likely to buy next.

    Never one that the customer has bought or that is discontinued. A customer
    gets fewer if there are not as many left.
    """
    shared_folder(t.spark)
    bought = (lines(t).select("orderID", "productID").join(current_orders(t).select("orderID", "customerID"), "orderID")
              .groupBy("customerID", "productID").agg(F.count(F.lit(1)).alias("lines")).checkpoint())
    sold = bought.groupBy("productID").agg(F.sum("lines").alias("lines"))
    total = F.greatest(F.sum("lines").over(Window.partitionBy()), F.lit(1))
    active = (t.products.where("discontinued IS NOT TRUE").select("productID").join(sold, "productID", "left")
              .select("productID", F.coalesce("lines", F.lit(0)).alias("lines")))
    ranked = global_rank(active, [F.desc("lines"), F.col("productID")], "place").checkpoint()
    ranked = ranked.select("productID", "place", (F.col("lines") / total).alias("share"))

    had = spread_join(bought.select("customerID", "productID"), ranked.select("productID", "place"), "productID",
                      spread_by="customerID").select("customerID", "place")
    in_order = Window.partitionBy("customerID").orderBy("place")
    passed = (had.withColumn("new_before", F.col("place") - F.row_number().over(in_order)).where(F.col("new_before") < n)
              .groupBy("customerID").agg(F.count(F.lit(1)).alias("passed")))  # bought ones among those looked at
    best_sellers = (bought.select("customerID").distinct().join(passed, "customerID", "left")
                    .select("customerID", F.explode(F.sequence(F.lit(1), (F.coalesce("passed", F.lit(0)) + n).cast("int"))).alias("place"))
                    .join(had, ["customerID", "place"], "left_anti"))
    popular = (spread_join(best_sellers, ranked, "place", spread_by="customerID")
               .select("customerID", "productID", "place", F.col("share").alias("score")))

    related = (bought.select("customerID", "productID").join(related_products(t), "productID")
               .groupBy("customerID", F.col("other").alias("productID")).agg(F.max("times").alias("times")))
    suggested = (related.join(ranked, "productID").join(had, ["customerID", "place"], "left_anti")
                 .select("customerID", "productID", "place", (F.col("share") * F.col("times")).alias("score")))
    scored = popular.unionByName(suggested).groupBy("customerID", "productID", "place").agg(F.max("score").alias("score"))
    return (top_k_per_group(scored, ["customerID"], [F.desc("score"), F.col("place")], n)
            .select("customerID", "rank", "productID", "score"))
