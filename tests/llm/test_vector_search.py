import numpy as np
from pyspark.sql import functions as F

from orderlens.llm import vector_search
from orderlens.llm.vector_search import nearest_vectors, similar_embeddings, whole_numbers


def expected(ids, vectors, queries, k):
    rows = []
    for i in queries:
        scores = vectors @ vectors[list(ids).index(i)]
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
        rows += [(i, rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(best, 1)]
    return rows


def test_same_as_brute_force_with_ties(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (300, 12))
    vectors[50:150] = vectors[0]
    frame = spark.createDataFrame([(i, vector.tolist()) for i, vector in enumerate(vectors)]
                                  + [(1000, None), (1001, [1, 2]), (1002, [])], "id long, vector array<long>")
    found = nearest_vectors(frame.repartition(5), F.col("id") % 20 == 0, k=7)
    assert sorted(map(tuple, found.collect())) == expected(np.arange(300), vectors, range(0, 300, 20), 7)
    assert nearest_vectors(frame.limit(0), F.col("id") >= 0).count() == 0


def test_components_that_take_no_part(spark):
    frame = spark.createDataFrame([([1.0, -0.0001],), ([1.0, None],), ([float("nan")],), ([float("inf")],), (None,)],
                                  "x array<float>")
    assert [row[0] for row in frame.select(whole_numbers(F.col("x"), 1024)).collect()] == [[1024, -1], None, None, None, None]


def test_whole_table(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = [row for row in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if row["embedding"]]
    ids = np.array([row["vec_id"] for row in rows])
    vectors = np.floor(np.array([row["embedding"] for row in rows], float) * 1024).astype(int)
    found = sorted(map(tuple, similar_embeddings(spark, folder).collect()))
    assert found == expected(ids, vectors, [i for i in sorted(ids) if i % 100 == 0], 10)
