"""Find near-duplicate texts by MinHash with sequential Bayesian verification.

Each distinct set of shingles gets a MinHash signature, cut into bands. Sets
that agree on a band are sorted by the rest of their signatures, which puts the
most similar ones side by side, and each is compared with the next few. The
comparison goes through the signature in batches and stops as soon as the
posterior probability of a sufficient similarity falls below ``MISS``. What
survives is verified on the complete shingle sets.

Work per band is a sort over all executors, so a group of any number of near
copies is spread over tasks, and the links found grow with its size, not with
its square. Where more sets agree on a band than are compared as neighbours, and
the links found leave them in several components, all of them are compared
across the components, in blocks of a bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.shingles import mixed, shingle_sets, signatures
from orderlens.llm.storage import read_table, slim_copy, stored
from orderlens.llm.words import in_pieces
from orderlens.operators.components import connected_components
from orderlens.operators.skew import spread_join

SIMILARITY = 85  # per cent, unless another one is asked for
BANDS, ROWS = 25, 5  # a pair at 85 % shares no band with probability 4e-7, one at 80 % with 5e-5
BATCH = 25  # signature values compared at a time
MISS = 1e-6  # chance of a sufficient similarity below which a pair is dropped
NEIGHBOURS = 8
BLOCK_BYTES = 4 << 20  # of the signatures and shingles that are compared in one block
BYTES = 2  # of each signature value
PIECE_BYTES = 4 << 20
BROADCAST_IDS = 2_000_000

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, signature binary"


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches, PIECE_BYTES):
        values, starts = shingle_sets(batch.column("text"))
        rows = signatures(values, starts, BANDS * ROWS).astype(">u2")
        sums = [np.diff(np.append(np.uint64(0), np.cumsum(column))[starts]).view(np.int64)
                for column in (values, mixed(values + np.uint64(1)))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(starts)), *map(pa.array, sums),
             pa.array([row.tobytes() for row in rows], pa.binary())],
            ["doc_id", "n_shingles", "set_a", "set_b", "signature"])


def least_matches(compared: int, similarity: float, miss: float) -> int:
    """Fewest matches in ``compared`` values that leave a chance of ``miss`` of being similar enough.

    With a uniform prior, the chance that the similarity is at least t after m
    matches of n equals that of at most m successes in n + 1 trials at t.
    """
    chance = 0.0
    for m in range(compared + 1):
        chance += math.comb(compared + 1, m) * similarity**m * (1 - similarity)**(compared + 1 - m)
        if chance >= miss:
            return m
    return compared


def _needed_matches(similarity: int) -> dict[int, int]:
    return {n: least_matches(n, similarity / 100, MISS) for n in range(BATCH, BANDS * ROWS + 1, BATCH)}


def _compare_neighbours(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    size = BANDS * ROWS
    needed = _needed_matches(similarity)
    ids, bands, rows = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros((0, size), ">u2")
    for batch in batches:
        seen = len(ids)
        values = np.frombuffer(b"".join(batch.column("turned").to_pylist()), ">u2").reshape(-1, size)
        ids = np.append(ids, batch.column("doc_id").to_numpy(zero_copy_only=False))
        bands, rows = np.append(bands, batch.column("band").to_numpy()), np.concatenate([rows, values])
        found = []
        for step in range(1, min(NEIGHBOURS, len(ids) - 1) + 1):
            right = np.arange(max(seen, step), len(ids))
            left = right - step
            alike = (bands[left] == bands[right]) & (rows[left, :ROWS] == rows[right, :ROWS]).all(axis=1)
            left, right = left[alike], right[alike]
            matches = np.zeros(len(left), np.int64)
            for start in range(0, size, BATCH):
                part = slice(start, start + BATCH)
                matches += (rows[left, part] == rows[right, part]).sum(axis=1)
                alive = matches >= needed[start + BATCH]
                left, right, matches = left[alive], right[alive], matches[alive]
            found.append(np.stack([ids[left], ids[right]]))
        pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=0)), pa.array(pairs.max(axis=0))], ["a", "b"])
        ids, bands, rows = ids[-NEIGHBOURS:], bands[-NEIGHBOURS:], rows[-NEIGHBOURS:]


def _in_bands(sketches: DataFrame, *columns: str) -> DataFrame:
    """Each set once per band, with a key that sets share if they agree on the band."""
    keys = [F.xxhash64(F.lit(b), F.substring("signature", 1 + b * ROWS * BYTES, ROWS * BYTES)) for b in range(BANDS)]
    return sketches.select("doc_id", *columns, F.posexplode(F.array(*keys)).alias("band", "key"))


def _crowded(sets: Column) -> Column:
    """Whether so many sets agree on a band that comparing neighbours leaves pairs out."""
    return sets > NEIGHBOURS + 1


def candidate_pairs(sketches: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Distinct pairs (a, b) of doc_id whose signatures leave them likely to be similar."""
    in_bands = _in_bands(sketches)
    shared = (in_bands.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1")
              .select("key", _crowded(F.col("sets")).alias("crowded")))
    places = (spread_join(in_bands, shared, "key", spread_by="doc_id").groupBy("doc_id")
              .agg(F.collect_list(F.struct("band", "crowded")).alias("places")))
    turned = F.substring(F.concat("signature", "signature"), F.col("band") * (ROWS * BYTES) + 1,
                         F.lit(BANDS * ROWS * BYTES))  # the signature from its band onwards, then the rest
    rows = (sketches.join(places, "doc_id").select("doc_id", "signature", F.inline("places"))
            .select("doc_id", "band", "crowded", turned.alias("turned")))
    # Only a crowded band is cut between tasks, so that in all others each set meets each.
    return (rows.repartitionByRange("band", F.substring("turned", 1, ROWS * BYTES), F.when(F.col("crowded"), F.col("turned")))
            .sortWithinPartitions("band", "turned").select("doc_id", "band", "turned")
            .mapInArrow(lambda batches: _compare_neighbours(batches, similarity), "a long, b long").distinct())


def _by_id(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``documents`` joined to distinct doc_ids; up to two million are broadcast, so that long texts stay where they are."""
    ids = slim_copy(ids)
    return documents.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", how)


def _write_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches, PIECE_BYTES):
        values, starts = shingle_sets(batch.column("text"))
        sets = [values[a:b].tobytes() for a, b in zip(starts, starts[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def _overlap(a: np.ndarray, b: np.ndarray, similarity: int) -> bool:
    """Whether two shingle sets have ``similarity`` per cent of their union in common."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= similarity * (len(a) + len(b) - both)


def _verify(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches, PIECE_BYTES):
        similar = [_overlap(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), similarity)
                   for a, b in zip(batch.column("of_a").to_pylist(), batch.column("of_b").to_pylist())]
        yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))


def verified_links(pairs: DataFrame, documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The pairs whose complete shingle sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(_by_id(documents.select("doc_id", "text"), wanted, "left_semi")
                  .mapInArrow(_write_sets, "doc_id long, shingles binary"), "shingle-sets")
    return (pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
            .mapInArrow(lambda batches: _verify(batches, similarity), "a long, b long"))


def _blocks(sketches: DataFrame, groups: DataFrame) -> DataFrame:
    """Sets to compare with each other: doc_id, component, band and the block's key, row and part.

    In a crowded band, the sets outside its largest component are cut into rows
    and all its sets into parts; each row meets each part in one block.
    """
    size = F.col("n_shingles") * 8 + BANDS * ROWS * BYTES
    in_bands = _in_bands(sketches, size.alias("bytes"))
    crowded = in_bands.groupBy("key").agg(F.count("*").alias("sets")).where(_crowded(F.col("sets"))).select("key")
    members = slim_copy(spread_join(in_bands, crowded, "key", spread_by="doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                        .withColumn("component", F.coalesce("component", "doc_id")))
    cuts = (members.groupBy("key", "component").agg(F.sum("bytes").alias("bytes"))
            .groupBy("key").agg(F.count("*").alias("components"), F.max_by("component", "bytes").alias("largest"),
                                F.ceil((F.sum("bytes") - F.max("bytes")) / BLOCK_BYTES).alias("rows"),
                                F.ceil(F.sum("bytes") / BLOCK_BYTES).alias("parts"))
            .where("components > 1"))
    place = F.xxhash64("doc_id")
    as_part = F.transform(F.sequence(F.lit(0), F.col("rows") - 1),
                          lambda row: F.struct(row.alias("row"), F.pmod(place, "parts").alias("part")))
    as_row = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                         lambda part: F.struct(F.pmod(place, "rows").alias("row"), part.alias("part")))
    blocks = F.when(F.col("component") == F.col("largest"), as_part).otherwise(F.array_union(as_part, as_row))
    return spread_join(members, cuts, "key", spread_by="doc_id").select("doc_id", "component", "band", "key", F.inline(blocks))


def _compare_block(block: pa.Table, similarity: int) -> pa.Table:
    """Links between the components of a block, as few as connect all that are similar."""
    needed = _needed_matches(similarity)
    components = block.column("component").to_numpy()
    names, of, sizes = np.unique(components, return_inverse=True, return_counts=True)
    order = np.argsort(of == sizes.argmax(), kind="stable")  # the largest component is last
    group, band = of[order], block.column("band")[0].as_py()
    rows = np.frombuffer(b"".join(block.column("signature").to_pylist()), ">u2").astype(np.uint16)
    rows = rows.reshape(-1, BANDS * ROWS)[order]
    shingles = block.column("shingles")
    links = []
    for a in range(len(order) - sizes.max()):
        others = a + 1 + np.flatnonzero(group[a + 1:] != group[a])
        matches = np.zeros(len(others), np.int64)
        for start in range(0, BANDS * ROWS, BATCH):
            matches += (rows[others, start:start + BATCH] == rows[a, start:start + BATCH]).sum(axis=1)
            alive = matches >= needed[start + BATCH]
            others, matches = others[alive], matches[alive]
        earlier = (rows[others, :band * ROWS] == rows[a, :band * ROWS]).reshape(len(others), band, ROWS)
        others = others[~earlier.all(axis=2).any(axis=1)]  # the rest meet in an earlier band
        own = np.frombuffer(shingles[order[a]].as_py(), np.uint64) if len(others) else None
        for b in others:
            if group[a] != group[b] and _overlap(own, np.frombuffer(shingles[order[b]].as_py(), np.uint64), similarity):
                links.append((components[order[a]], components[order[b]]))
                group[group == group[b]] = group[a]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def joined_components(sketches: DataFrame, groups: DataFrame, documents: DataFrame,
                      similarity: int = SIMILARITY) -> DataFrame:
    """Components (node) that similar sets connect, with the smallest component they belong to.

    ``groups`` are the components found among neighbours. Every pair of sets
    that agree on a band and are still apart is compared.
    """
    blocks = slim_copy(_blocks(sketches, groups))
    wanted = blocks.select("doc_id").distinct()
    sets = (_by_id(documents.select("doc_id", "text"), wanted, "left_semi")
            .mapInArrow(_write_sets, "doc_id long, shingles binary")
            .join(sketches.select("doc_id", "signature"), "doc_id"))
    return connected_components(blocks.join(sets, "doc_id").groupBy("key", "row", "part").applyInArrow(
        lambda block: _compare_block(block, similarity), "a long, b long"))


def near_duplicate_groups(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Each document's group of near duplicates: doc_id, n_shingles, component_id and kept.

    Needs doc_id, which identifies a row, and text. Two documents are linked if
    their sets of lower-case five-word shingles overlap by ``similarity`` per cent
    of their union; a group is all that can be reached over links, and its smallest doc_id
    names it and is kept. Documents without words, NULL texts included, are
    groups of their own.
    """
    sketches = stored(documents.select("doc_id", "text").mapInArrow(_sketch, SKETCH_SCHEMA), "sketches")
    same_set = ["set_a", "set_b"]
    sets = slim_copy(sketches.where("n_shingles > 0").groupBy(*same_set)
                     .agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"),
                          F.first("n_shingles").alias("n_shingles")))
    distinct = sets.select(F.col("first_id").alias("doc_id"), "signature", "n_shingles")
    pairs = slim_copy(candidate_pairs(distinct, similarity))
    groups = connected_components(verified_links(pairs, documents, similarity))
    joined = joined_components(distinct, groups, documents, similarity).toDF("found", "joined")
    named = (sets.select(*same_set, "first_id").join(groups, F.col("first_id") == F.col("node"), "left")
             .withColumn("found", F.coalesce("component", "first_id")).join(joined, "found", "left")
             .select(*same_set, F.coalesce("joined", "found").alias("component_id")))
    return (sketches.drop("signature").join(named, same_set, "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                        .otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", kept(F.col("component_id")).alias("kept")))


def kept(component_id: Column) -> Column:
    return F.col("doc_id").eqNullSafe(component_id)


def drop_near_duplicates(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``documents`` with one document of each group of near duplicates."""
    dropped = near_duplicate_groups(documents, similarity).where("NOT kept").select("doc_id")
    return _by_id(documents, dropped, "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, one row per document.

    See ``near_duplicate_groups`` for the columns and the rules.
    """
    return near_duplicate_groups(read_table(spark, folder, "documents"))
