import hashlib
import random

from pyspark.sql import functions as F

from orderlens.llm.fingerprints import compare_edited, containment, likeness, merged, sketch_texts


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_text(rng, size):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(size))


def test_estimates_are_near_the_true_shares(spark):
    rng = random.Random(2)
    rows, true = [], []
    for i in range(40):
        part = made_up_text(rng, 2000)
        whole = f"{part[:len(part) // 2]} {made_up_text(rng, rng.choice([500, 20_000]))}"
        a, b = shingles(part), shingles(whole)
        rows.append((i, part, whole))
        true.append((len(a & b) / len(a | b), len(a & b) / len(a)))
    found = sketch_texts(spark.createDataFrame(rows, "id long, part string, whole string"), ("part", "whole"))
    part, whole = F.col("part"), F.col("whole")
    found = found.select("row.id", likeness(part, whole).alias("like"), containment(part, whole).alias("inside"),
                         containment(part, merged(part, whole)).alias("sure"), F.size(part).alias("size")).collect()
    for row in found:
        assert abs(row["like"] - true[row["id"]][0]) < 0.12 and abs(row["inside"] - true[row["id"]][1]) < 0.15
        assert row["sure"] == 1 and 150 < row["size"] < 350


def test_merged_sketch_is_that_of_both_texts(spark):
    texts = [("a b c", "a b c d e f g"), ("one two three four five six", "x"), ("", "p q r s t u"), ("", "")]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(texts)], "id long, a string, b string")
    for row in sketch_texts(rows, ("a", "b")).withColumn("both", merged(F.col("a"), F.col("b"))).collect():
        every = sorted({*row["a"], *row["b"]})
        assert row["both"] == [value for value in every if value < (1 << 63) // 8 or value == every[0]]


def test_compared_with_edited_copies(spark):
    rng = random.Random(6)
    long, other = made_up_text(rng, 4000), made_up_text(rng, 4000)
    rows = [(1, long, long[:len(long) * 3 // 4] + other[:len(long) // 4], other), (2, "Some words", "some  WORDS", "some"),
            (3, None, None, ""), (4, "", "", "é"), (5, long, long, long)]
    found = {row["doc_id"]: row for row in
             compare_edited(spark.createDataFrame(rows, "doc_id long, text string, edited string, next string")).collect()}
    assert 0.5 < found[1]["near_edited"] < 0.7 and found[1]["near_next"] == 0
    assert (found[2]["near_edited"], found[2]["near_next"]) == (1, 0)
    assert (found[3]["near_edited"], found[3]["near_next"], found[3]["fingerprint"]) == (1, 1, "")
    assert (found[4]["near_edited"], found[4]["near_next"]) == (1, 0)
    assert found[1]["fingerprint"] == found[5]["fingerprint"] == found[5]["edited_fingerprint"] != found[1]["edited_fingerprint"]
    assert found[1]["edited_sha256"] == hashlib.sha256(rows[0][2].encode()).hexdigest() and found[1]["n_chars"] == len(long)


def test_odd_rows(odd_rows):
    assert sketch_texts(odd_rows).count() == odd_rows.count()
    assert sketch_texts(odd_rows.limit(0)).count() == 0
