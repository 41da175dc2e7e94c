"""Exact top-k search by inner product with multi-resolution segment statistics.

Cut two vectors into equal segments and keep each segment's mean and deviation.
These give a lower bound of the vectors' distance or, which is the same, an
upper bound of their inner product. It is computed coarse to fine, from one
segment to sixteen, and pairs that can't reach a query's k-th best score drop
out at each level. Exact scores are computed for the survivors only.

Vectors and queries travel as blocks of bounded size. Every block of queries
meets every block of vectors once, and each meeting yields at most k rows a
query, from which the k best are taken in the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import read_table

SEGMENTS = (1, 4, 16)
BLOCK_BYTES = 2 << 20


def whole_numbers(vector: Column, factor: int) -> Column:
    """Each component times ``factor``, rounded down; NULL unless all are finite numbers."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, vector) as blocks of vectors with equal length: ids and matrix in bytes, and the length."""
    for batch in batches:
        lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths[lengths > 0]).tolist():
            own = batch.filter(pa.array(lengths == length))
            rows = max(1, BLOCK_BYTES // (8 * length))
            for start in range(0, own.num_rows, rows):
                part = own.slice(start, rows)
                yield pa.RecordBatch.from_pydict({
                    "ids": [part.column("id").to_numpy(zero_copy_only=False).tobytes()],
                    "vectors": [part.column("vector").flatten().to_numpy(zero_copy_only=False).tobytes()],
                    "length": pa.array([length], pa.int32())})


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Rows whose inner products are upper bounds of those of the vectors.

    Each segment contributes its mean and its deviation, both times the root of
    its length.
    """
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    return np.stack([of * np.sqrt(part.shape[1]) for part in parts
                     for of in (part.mean(axis=1), part.std(axis=1))], axis=1)


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and scores of its k best vectors; of equal scores, the smaller ids."""
    levels = [(segment_statistics(queries, n), segment_statistics(vectors, n)) for n in SEGMENTS]
    longest = np.sqrt(np.square(vectors, dtype=float).sum(axis=1).max())
    for i, query in enumerate(queries):
        rounding = 1e-9 * longest * np.sqrt(np.square(query, dtype=float).sum())
        alive, needed = np.flatnonzero(ids != query_ids[i]), -np.inf
        for of_queries, of_vectors in levels:
            if len(alive) <= k:
                break
            bounds = of_vectors[alive] @ of_queries[i]
            likely = alive[np.argpartition(-bounds, k - 1)[:k]]
            needed = max(needed, (vectors[likely] @ query).min())
            alive = alive[bounds >= needed - rounding]
        scores = vectors[alive] @ query
        best = np.lexsort((ids[alive], -scores))[:k]
        yield ids[alive][best], scores[best]


def _search_blocks(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["length"] != row["query_length"]:
                    continue
                query_ids, ids = (np.frombuffer(row[name], np.int64) for name in ("query_ids", "ids"))
                queries, vectors = (np.frombuffer(row[name], np.int64).reshape(-1, row["length"])
                                    for name in ("queries", "vectors"))
                found = list(best_in_block(query_ids, queries, ids, vectors, k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, [len(best) for best, _ in found])),
                     *(pa.array(np.concatenate(part)) for part in zip(*found))], ["query_id", "id", "score"])
    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k highest inner products of each query with all other vectors.

    ``vectors`` has id and vector (whole numbers, or NULL to take no part);
    ``is_query`` is an expression of id. Returns query_id, rank (from 1), id and
    score, ties by the smaller id. Rows with the query's id are left out, and so
    are vectors of another length. Scores must fit 64 bits.
    """
    usable = vectors.where(F.col("vector").isNotNull() & F.col("id").isNotNull())
    queries = usable.where(is_query)
    length = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    query_blocks = queries.count() * 8 * length // BLOCK_BYTES + 1
    blocks = "ids binary, vectors binary, length int"
    asked = queries.repartition(query_blocks).mapInArrow(_to_blocks, blocks).toDF("query_ids", "queries", "query_length")
    met = usable.mapInArrow(_to_blocks, blocks).crossJoin(asked)  # of blocks, so that every query meets every vector
    hits = met.mapInArrow(_search_blocks(k), "query_id long, id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings most similar to every hundredth one.

    One row per hit: query_id, rank, vec_id and score, the inner product of the
    vectors times 1024 and rounded down.
    """
    vectors = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), whole_numbers(F.col("embedding"), 1024).alias("vector"))
    return nearest_vectors(vectors, F.col("id") % 100 == 0).withColumnRenamed("id", "vec_id")
