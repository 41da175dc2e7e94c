"""Following parent pointers through a hierarchy of any depth.

Each round joins what is known at a distance with itself, which doubles the
distance, so the number of Spark jobs grows with the logarithm of the depth.
Every round ends with ``checkpoint()`` into the shared folder. Node keys must
be unique. A parent that is NULL or names no node ends a chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import shared_folder


def parent_links(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """(node, parent) for every node whose parent exists, checkpointed."""
    shared_folder(nodes.sparkSession)
    links = nodes.select(F.col(node).alias("node"), F.col(parent).alias("parent")).where("node IS NOT NULL")
    known = links.select(F.col("node").alias("parent"))
    return links.join(known, "parent", "left_semi").select("node", "parent").checkpoint()


def _twice(jumps: DataFrame) -> DataFrame:
    """Jumps (node, parent) of double the length; chains that end before are left out."""
    onwards = jumps.select(F.col("node").alias("parent"), F.col("parent").alias("further"))
    return jumps.join(onwards, "parent").select("node", F.col("further").alias("parent"))


def ancestors(links: DataFrame) -> DataFrame:
    """(node, ancestor, level) for every ancestor, level 1 being the parent.

    In a cycle the chain stops before a node would repeat, so no node is its
    own ancestor and each pair appears once.
    """
    found = links.where("node <> parent").select("node", F.col("parent").alias("ancestor"), F.lit(1).alias("level"))
    jumps, length, pairs = links, 1, found.count()
    while True:
        above = (found.unionByName(links.select("node", F.col("node").alias("ancestor"), F.lit(0).alias("level")))
                 .unionByName(links.join(links.select(F.col("node").alias("parent")), "parent", "left_anti")
                              .select(F.col("parent").alias("node"), F.col("parent").alias("ancestor"),
                                      F.lit(0).alias("level")).distinct()))
        further = (jumps.join(above.withColumnRenamed("node", "parent"), "parent")
                   .select("node", "ancestor", (F.col("level") + length).alias("level")))
        found = (found.unionByName(further).where("node <> ancestor")
                 .groupBy("node", "ancestor").agg(F.min("level").alias("level")).checkpoint())
        before, pairs = pairs, found.count()
        if pairs == before:
            return found
        jumps, length = _twice(jumps).checkpoint(), 2 * length


def depths(links: DataFrame) -> DataFrame:
    """(node, top, depth, in_cycle) for every node with a parent.

    ``top`` is where the chain ends and ``depth`` the steps to it. Both are
    NULL if the chain runs into a cycle. As long as a chain of finite length is
    open, each round closes another one, so a round that closes none leaves
    cycles only.
    """
    ends = links.join(links.select(F.col("node").alias("parent")), "parent", "left_anti").select("parent").distinct()
    walked = (links.select("node", F.col("parent").alias("top"), F.lit(1).cast("long").alias("depth"))
              .unionByName(ends.select(F.col("parent").alias("node"), F.col("parent").alias("top"),
                                       F.lit(0).cast("long").alias("depth")))).checkpoint()
    length, still_open = 1, links.count()
    while True:
        onwards = walked.select(F.col("node").alias("top"), F.col("top").alias("further"), F.col("depth").alias("more"))
        walked = (walked.join(onwards, "top")
                  .select("node", F.col("further").alias("top"), (F.col("depth") + F.col("more")).alias("depth"))
                  .checkpoint())
        length, before = 2 * length, still_open
        still_open = walked.where(F.col("depth") == length).count()
        if still_open in (0, before):
            in_cycle = F.col("depth") == length if still_open else F.lit(False)
            return walked.where("depth > 0").select(
                "node", F.when(~in_cycle, F.col("top")).alias("top"), F.when(~in_cycle, F.col("depth")).alias("depth"),
                in_cycle.alias("in_cycle"))


def cycle_groups(links: DataFrame, cyclic: DataFrame) -> DataFrame:
    """(node, group) for every node on a cycle; the smallest node names the cycle.

    ``cyclic`` holds the nodes whose chains run into a cycle. A jump as long as
    their number always lands on a cycle, and reaches all of its nodes on the way.
    """
    jumps = links.join(cyclic, "node", "left_semi").withColumn("least", F.least("node", "parent"))
    length, number = 1, cyclic.count()
    while length < number:
        onwards = jumps.select(F.col("node").alias("parent"), F.col("parent").alias("further"), F.col("least").alias("other"))
        jumps = (jumps.join(onwards, "parent")
                 .select("node", F.col("further").alias("parent"), F.least("least", "other").alias("least")).checkpoint())
        length *= 2
    landed = jumps.select(F.col("parent").alias("node")).distinct()
    return jumps.join(landed, "node", "left_semi").select("node", F.col("least").alias("group"))


def subtree_sums(links: DataFrame, values: DataFrame, measures: list[str]) -> DataFrame:
    """Sums of ``measures`` over every node and all nodes below it.

    ``values`` has node and the measures, for every node. All nodes of a cycle
    are below each other, so a cycle is summed as one node and its nodes share
    the result. No pairs of nodes are built.
    """
    groups = cycle_groups(links, depths(links).where("in_cycle").select("node")).checkpoint()
    member = groups.withColumnRenamed("node", "member")

    def grouped(rows: DataFrame, column: str) -> DataFrame:
        return (rows.join(member, F.col(column) == F.col("member"), "left")
                .withColumn(column, F.coalesce("group", column)).drop("member", "group"))

    jumps = grouped(links.join(groups, "node", "left_anti"), "parent").checkpoint()
    sums = grouped(values, "node").groupBy("node").agg(*[F.sum(m).alias(m) for m in measures]).checkpoint()
    while not jumps.isEmpty():
        below = jumps.join(sums, "node").groupBy(F.col("parent").alias("node")).agg(*[F.sum(m).alias(f"{m}_below") for m in measures])
        sums = (sums.join(below, "node", "left")
                .select("node", *[(F.col(m) + F.coalesce(f"{m}_below", F.lit(0))).cast(sums.schema[m].dataType).alias(m)
                                  for m in measures]).checkpoint())
        jumps = _twice(jumps).checkpoint()
    return (values.select("node").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
            .join(sums.withColumnRenamed("node", "group"), "group").drop("group"))
