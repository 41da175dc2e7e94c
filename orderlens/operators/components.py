"""Connected components of a graph given as links, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.skew import spread_join
from orderlens.session import shared_folder


def _joined_to_least(links: DataFrame) -> DataFrame:
    """Rows (node, other) with the node's least neighbour or itself as ``least``.

    The links of a node are dealt over several tasks, as one node may have a
    large share of them.
    """
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return spread_join(links, least.withColumn("least", F.least("node", "least")), "node", spread_by="other")


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node that can be reached from it.

    ``links`` has the columns a and b. Returns node and component. Each round
    ties every node's larger neighbours, then its smaller ones, to its least
    neighbour, until all components are stars. Neighbours are never gathered in
    one row, so a node may have any number of links. The state of each round is
    checkpointed in the shared folder.
    """
    shared_folder(links.sparkSession)
    stars = (links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
             .where("node <> other").distinct().checkpoint())
    before = None
    while True:
        state = tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())
        if state == before:
            return stars.withColumnRenamed("other", "component").unionByName(
                stars.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        before = state
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (_joined_to_least(both).where("other > node").select(F.col("other").alias("node"), "least")
                  .where("node <> least").distinct())
        smaller = _joined_to_least(larger.withColumnRenamed("least", "other"))
        stars = (smaller.select(F.col("other").alias("node"), F.col("least").alias("other"))
                 .unionByName(smaller.select("node", F.col("least").alias("other")))
                 .where("node <> other").distinct().checkpoint())
