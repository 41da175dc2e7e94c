"""Score texts for toxicity, learnt from confirmed toxic texts and unlabelled ones.

Unlabelled text holds toxic text too, in a share known as the class prior. The
risk of calling unlabelled text toxic is therefore corrected by what confirmed
toxic texts contribute to it, and the corrected part is kept from falling below
zero, which would mean overfitting (non-negative positive-unlabelled learning).

The features of a text are its words and their first letters, which catch
inflected forms. Only features that are far more frequent in toxic texts enter
the model, so a long text does not gather noise from its neutral words.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from orderlens.llm.storage import read_table, stored
from orderlens.llm.words import in_pieces, split_words

NOT_LETTERS = re.compile(r"[\W\d_]+")
PREFIXES = (4, 5, 6)
SURPRISE = 14.0  # a feature this far from chance (as -log of the probability) is kept
MAX_FEATURES = 4096
LAST_FEATURE = (1 << 32) - 1


def word_features(word: str) -> list[int]:
    """Hashes of the lower-case letters of a word and of its longer beginnings."""
    letters = NOT_LETTERS.sub("", word.lower())
    if not letters:
        return []
    return [zlib.crc32(letters.encode()), *(zlib.crc32(f"{letters[:n]}*".encode())
                                            for n in PREFIXES if len(letters) > n)]


def text_features(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs sorted by text; with ``known``, positions in that sorted array.

    A feature counts once more if two different words of the text have it, and
    again for three: inflected forms of one insult are rarely alone.
    """
    owners, numbers, vocabulary = split_words(texts)
    found = [word_features(word) for word in vocabulary]
    counts = np.fromiter(map(len, found), np.int64, len(found))
    features = np.fromiter((f for one in found for f in one), np.int64, counts.sum())
    if known is not None:
        wanted = np.isin(features, known & LAST_FEATURE)
        counts = np.bincount(np.repeat(np.arange(len(found)), counts)[wanted], minlength=len(found))
        features = features[wanted]
    telling = counts[numbers] > 0
    owners, numbers = np.divmod(np.unique(owners[telling].astype(np.int64) * len(found) + numbers[telling]),
                                max(1, len(found)))
    repeats, first = counts[numbers], np.cumsum(counts) - counts
    at = np.repeat(first[numbers] - np.cumsum(repeats) + repeats, repeats) + np.arange(repeats.sum())
    pairs, words = np.unique((np.repeat(owners, repeats) << 32) + features[at], return_counts=True)
    owners = np.concatenate([pairs[words >= n] >> 32 for n in (1, 2, 3)])
    features = np.concatenate([(pairs[words >= n] & LAST_FEATURE) + (n - 1 << 32) for n in (1, 2, 3)])
    if known is not None:
        hit = np.isin(features, known)
        owners, features = owners[hit], np.searchsorted(known, features[hit])
    order = np.argsort(owners, kind="stable")
    return owners[order], features[order]


def fit_positive_unlabelled(owners: np.ndarray, features: np.ndarray, positive: np.ndarray, prior: float,
                            n_features: int, steps: int = 400, rate: float = 0.1,
                            decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic model with the non-negative corrected risk.

    ``owners`` and ``features`` say which text has which feature; ``positive``
    marks the confirmed texts, all others are unlabelled.
    """
    weights, moments = np.zeros(n_features + 1), np.zeros((2, n_features + 1))
    weights[-1] = math.log(prior / (1 - prior))
    share = np.where(positive, 1 / max(1, positive.sum()), 1 / max(1, (~positive).sum()))
    for step in range(1, steps + 1):
        toxic = 1 / (1 + np.exp(-_scores(owners, features, weights, len(positive))))
        clean_risk = -np.log(np.maximum(1 - toxic, 1e-12)) * share
        as_clean = clean_risk[~positive].sum() - prior * clean_risk[positive].sum()
        of_unlabelled = np.where(positive, -prior * toxic, toxic) * share
        slope = np.where(positive, prior * (toxic - 1) * share, 0) + of_unlabelled if as_clean >= 0 else -of_unlabelled
        gradient = np.append(np.bincount(features, slope[owners], n_features), slope.sum())
        gradient[:-1] += decay * weights[:-1]
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.001 * (gradient**2 - moments[1])
        weights -= rate * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def _scores(owners: np.ndarray, features: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    return np.bincount(owners, weights[features], texts) + weights[-1]


def _features_of(batches: Iterator[pa.RecordBatch], known: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches):
        owners, features = text_features(batch.column("text"), known)
        offsets = np.searchsorted(owners, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("confirmed"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(features, pa.int64()))],
            ["confirmed", "features"])


def learn_toxicity(documents: DataFrame, labels: DataFrame, usable: Column,
                   max_examples: int = 10_000) -> tuple[np.ndarray, np.ndarray, float]:
    """Known feature hashes, their weights and the intercept.

    Learns from rows of ``documents`` (doc_id, text) for which ``usable``, an
    expression of doc_id, holds: at most ``max_examples`` with the label
    ``toxic`` = 1 and as many of all documents as unlabelled text, both picked
    by a hash of the doc_id. The class prior is the share of 1 among the usable
    labels. Without toxic examples every text scores 0.
    """
    given = labels.where(usable & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows, toxic = given.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic:
        return np.zeros(0, np.int64), np.zeros(0), -math.inf
    prior = min(toxic / rows, 0.99)
    order = F.xxhash64("doc_id")
    texts = documents.where(usable).select("doc_id", "text")
    confirmed = given.where("toxic = 1").orderBy(order, "doc_id").limit(max_examples).select("doc_id")
    total = texts.count()
    share = min(1.0, max_examples / total)
    picked = texts.where((F.shiftrightunsigned(order, 11) / F.lit(float(1 << 53))) < F.lit(share))
    examples = (texts.join(F.broadcast(confirmed), "doc_id", "left_semi").select("text", F.lit(True).alias("confirmed"))
                .unionByName(picked.select("text", F.lit(False).alias("confirmed"))))
    examples = stored(examples.distinct(), "toxicity-examples")  # copies of a text are no further evidence
    confirmed_rows, all_rows = examples.agg(F.count_if("confirmed"), F.count("*")).first()
    known = _telling_features(examples, confirmed_rows, all_rows - confirmed_rows, prior)
    if not len(known):
        return known, np.zeros(0), math.log(prior / (1 - prior))
    kept = examples.mapInArrow(lambda batches: _features_of(batches, known), FEATURES_SCHEMA).toPandas()
    owners = np.repeat(np.arange(len(kept)), kept["features"].map(len))
    features = np.concatenate(kept["features"].to_list()).astype(np.int64)
    weights, intercept = fit_positive_unlabelled(owners, features, kept["confirmed"].to_numpy(bool), prior, len(known))
    return known, weights, intercept


FEATURES_SCHEMA = "confirmed boolean, features array<long>"


def _telling_features(examples: DataFrame, confirmed: int, unlabelled: int, prior: float) -> np.ndarray:
    """Features whose texts are mostly toxic by the class prior, and hardly so by chance."""
    seen = F.col("toxic")
    expected = (F.col("other") + 1) * F.lit(confirmed / max(1, unlabelled))
    surprise = seen * F.log(seen / expected) - seen + expected
    telling = (examples.mapInArrow(_features_of, FEATURES_SCHEMA)
               .select("confirmed", F.explode("features").alias("feature"))
               .groupBy("feature")
               .agg(F.count_if("confirmed").alias("toxic"), F.count_if(~F.col("confirmed")).alias("other"))
               .where((seen * prior > 0.5 * expected) & (surprise > SURPRISE))
               .orderBy(surprise.desc(), "feature").limit(MAX_FEATURES).select("feature").collect())
    return np.array(sorted(row["feature"] for row in telling), np.int64)


def score_toxicity(documents: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """The columns of ``documents`` as the struct ``document``, and ``score`` from 0 to 1.

    Needs text. NULL and empty texts get the score of a text without any known feature.
    """
    known, weights, intercept = model
    weights = np.append(weights, intercept)
    columns = documents.columns
    text_at = columns.index("text")
    whole = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("document"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            owners, features = text_features(batch.column(0).field(text_at), known)
            scores = 1 / (1 + np.exp(-_scores(owners, features, weights, batch.num_rows)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["document", "score"])

    return whole.mapInArrow(score, StructType([*whole.schema, StructField("score", DoubleType())]))


def held_out(doc_id: Column) -> Column:
    """Every fifth document by its checksum; labels of these are never learnt."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``documents`` without those that score ``threshold`` or more."""
    model = learn_toxicity(documents, labels, ~held_out(F.col("doc_id")))
    return score_toxicity(documents, model).where(F.col("score") < threshold).select("document.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them.

    One row per document: doc_id, held_out, score (0 to 1, higher is more
    likely toxic) and predicted (1 from a score of 0.5).
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = learn_toxicity(documents, read_table(spark, folder, "labels"), ~held_out(F.col("doc_id")))
    return score_toxicity(documents, model).select(
        "document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
