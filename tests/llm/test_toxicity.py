import random

import pyarrow as pa
from pyspark.sql import functions as F

from orderlens.llm.toxicity import drop_toxic, learn_toxicity, score_toxicity, text_features


def test_finds_toxic_texts_that_were_not_learnt(spark, rows_of):
    rng = random.Random(5)  # made-up words; the "insults" are invented too
    words = [f"{a}{b}" for a in ("mar", "sol", "tin", "ves") for b in ("a", "en", "ion", "ost", "ul")]
    insults = ["grobnik", "grobnal", "zarfly"]
    rows, labels = [], []
    for i in range(1500):
        toxic = i % 8 == 0
        text = rng.choices(words, k=rng.randrange(5, 60))
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(insults).upper() + "!"
        rows.append((i, " ".join(text)))
        if i % 2 == 0 or i % 5 == 0:
            labels.append((i, int(toxic)))
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    documents = rows_of(rows + [(5000, None), (5001, "")])
    model = learn_toxicity(documents, labels, F.col("doc_id") % 3 != 0)
    scores = {row["doc_id"]: row["score"] for row in
              score_toxicity(documents, model).select("document.doc_id", "score").collect()}
    assert all((scores[i] >= 0.5) == (i % 8 == 0) for i in range(1500))
    assert scores[5000] == scores[5001] < 0.5
    kept = drop_toxic(documents, labels)
    assert kept.columns == documents.columns and kept.count() == 1502 - 188


def test_without_labels_nothing_is_toxic(spark, odd_rows):
    labels = spark.createDataFrame([(1, None), (None, 1), (5, 0)], "doc_id long, toxic int")
    assert drop_toxic(odd_rows, labels).count() == odd_rows.count()
    assert drop_toxic(odd_rows.limit(0), labels.limit(0)).count() == 0


def test_features_count_different_words():
    owners, features = text_features(pa.array(["grobnik grobnal", "grobnik grobnik", None, "!!"]))
    assert set(owners.tolist()) == {0, 1}
    # two words and four beginnings, of which "grob" and "grobn" are shared and so count twice
    assert (owners == 0).sum() == 2 + 2 + 2 + 2 and (owners == 1).sum() == 4
