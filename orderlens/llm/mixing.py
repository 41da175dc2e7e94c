"""Mix text sources to target weights by weighted fair queueing.

Each source offers its documents in a shuffled order, again and again up to a
limit of repeats. An offered copy carries a virtual finish time: the words its
source has offered so far, divided by the source's target. The mix takes copies
in order of finish time, over all sources together, until the word budget is
used up, so every source advances in proportion to its target.

Running totals never pass through one task: rows are summed per slot of the
sort key, the few slot sums are accumulated, and only rows within one slot are
sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import read_table, slim_copy

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Add ``target`` to rows of (source, source_size).

    Sources in code point order, NULL last, take the ``weights`` in turn and
    share the total size in that proportion. A target stops at ``max_repeats``
    times its source's size; the excess goes to the others by weight. Sorted by
    the share at which they fill up, a source is full exactly if its limit
    lies below the level that the sources from it onwards would reach.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("place"))
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = (F.col("place") - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))
    level = ((F.sum("source_size").over(everything) - F.sum("limit").over(by_limit) + F.col("limit"))
             / F.sum("weight").over(onwards))
    return (sizes.withColumn("place", F.row_number().over(ordered))
            .withColumn("weight", weight.cast("double"))
            .withColumn("limit", (F.col("source_size") * max_repeats).cast("double"))
            .withColumn("level", level)
            .withColumn("open", F.col("limit") > F.col("level") * F.col("weight"))
            .withColumn("common", F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"),
                                                                       "place", "level"))).over(everything))
            .select("source", "source_size",
                    F.when(F.col("open"), F.col("common.level") * F.col("weight"))
                    .otherwise(F.col("limit")).alias("target")))


def mix_plan(sized: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Decide how far into its shuffled documents the mix takes each source.

    ``sized`` has the columns source, size and turn (a 64-bit hash that gives
    the shuffled order; equal turns are taken together). Returns one row per
    source: source, source_size, target, ``rounds`` (copies of every document)
    and ``last_turn`` (documents up to it get one copy more).
    """
    slot = F.shiftright("turn", 52)
    sums = slim_copy(sized.groupBy("source", slot.alias("slot")).agg(F.sum("size").alias("slot_size")))
    targets = source_targets(sums.groupBy("source").agg(F.sum("slot_size").alias("source_size")),
                             weights, max_repeats)
    in_source = Window.partitionBy("source").orderBy("slot")
    starts = (sums.withColumn("before", F.sum("slot_size").over(in_source) - F.col("slot_size"))
              .withColumnRenamed("source", "of")
              .join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("of", "slot_size"))
    rows = sized.select(F.col("source").alias("of"), slot.alias("at"), "turn", "size").where("size > 0")
    in_slot = Window.partitionBy("source", "slot").orderBy("turn")
    offered = (rows.join(starts, F.col("of").eqNullSafe(F.col("source")) & (F.col("at") == F.col("slot")))
               .withColumn("used", F.col("before") + F.sum("size").over(in_slot))
               .select("source", "source_size", "target", "turn", "size",
                       F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("round"), "used")
               .withColumn("finish", (F.col("round") * F.col("source_size") + F.col("used")) / F.col("target"))
               .withColumn("stretch", F.floor(F.col("finish") / (1 + F.col("finish")) * 4096)))
    offered = slim_copy(offered.select("source", "turn", "round", "size", "finish", "stretch"))
    end = _last_finish(offered, sized)
    taken = (offered.where(F.col("finish") <= F.lit(end)).groupBy(F.col("source").alias("of"))
             .agg(F.max(F.struct("round", "turn")).alias("last")))
    return (targets.join(taken, F.col("of").eqNullSafe(F.col("source")), "left")
            .select("source", "source_size", "target",
                    F.coalesce(F.col("last.round"), F.lit(0)).alias("rounds"),
                    F.col("last.turn").alias("last_turn")))


def _last_finish(offered: DataFrame, sized: DataFrame) -> float:
    """The latest finish time up to which all offered copies fit the total size."""
    budget = sized.agg(F.sum("size")).first()[0] or 0
    stretches = (offered.groupBy("stretch").agg(F.sum("size").alias("words"))
                 .withColumn("total", F.sum("words").over(Window.orderBy("stretch"))))
    full = stretches.where(F.col("total") > budget).orderBy("stretch").first()
    if full is None:
        return float("inf")
    inside = (offered.where(F.col("stretch") == full["stretch"]).groupBy("finish").agg(F.sum("size").alias("words"))
              .withColumn("total", full["total"] - full["words"] + F.sum("words").over(Window.orderBy("finish"))))
    within = inside.where(F.col("total") <= budget).agg(F.max("finish")).first()[0]
    return within if within is not None else full["stretch"] / (4096 - full["stretch"])


BROADCAST_SOURCES = 100_000


def copies_taken(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target and ``copies`` to rows that have source and turn.

    The plan has one short row per source. It is broadcast if there are 100,000
    sources at most, so that long texts stay where they are.
    """
    plan = slim_copy(plan.withColumnRenamed("source", "of"))
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    extra = F.when(F.col("turn") <= F.col("last_turn"), 1).otherwise(0)
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumn("copies", F.when(F.col("last_turn").isNull(), 0).otherwise(F.col("rounds") + extra))
            .drop("of", "rounds", "last_turn"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """The mixed corpus in order: the columns of ``documents``, one row per copy taken.

    Copies are sorted by finish time over all sources, so that sources alternate
    in proportion to their targets and copies of a document lie far apart. Within
    a source that time is taken from the place in its shuffled order, which its
    words used so far follow closely.

    Needs doc_id, text and source. NULL is a source of its own. Documents
    without words add nothing to any target and are left out. Rows with equal
    doc_id are taken together, as many times as each other. Any other columns
    are passed through, whatever their names.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    keyed = documents.select(own.alias("document"), F.col("source"), word_count(F.col("text")).alias("size"),
                             F.xxhash64("doc_id").alias("turn"))
    plan = mix_plan(slim_copy(keyed.select("source", "size", "turn")), weights, max_repeats)
    place = F.col("turn") / 2.0**64 + 0.5  # 0 to 1, as turns are hashes
    finish = (F.col("round") + place) * F.col("source_size") / F.col("target")
    return (copies_taken(keyed, plan).where("size > 0 AND copies > 0")
            .withColumn("round", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
            .orderBy(finish, "turn").select("document.*"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a 5:2:1 mix of all sources takes.

    One row per document: doc_id, size (words), source_size, target (of its
    source) and taken (words in the mix, repeats counted). The mix is as large
    as all documents together and repeats none more than three times.
    """
    sized = slim_copy(read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id").alias("turn")))
    return copies_taken(sized, mix_plan(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
