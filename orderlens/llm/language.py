"""Identify the language of texts with character language models.

Each language has an interpolated Kneser-Ney model of the letters in its words:
an n-gram's discounted count is topped up from the next shorter one, where a
character counts by how many different characters it follows. A model is kept
as sorted arrays of hashes with their log-probabilities. A text belongs to the
language with the lowest cross-entropy per character. It is marked as not
accepted if even that is higher than for nearly all texts of the language.

All n-grams of all languages count, however many there are. Spark counts them
and cuts the models into parts of bounded size, each for an interval of the
characters that stand before the one to be predicted. Texts pass through the
parts one after another; models of a few languages are a single part.

Every word is scored on its own, so a batch scores each distinct word once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.shingles import STEP, mixed
from orderlens.llm.storage import read_table, slim_copy, stored
from orderlens.llm.words import in_pieces, split_words

ORDER = 4
DISCOUNT = 0.75
PART_GRAMS = 1_000_000  # of the longest n-grams in one part of the models, which takes about 50 MB
ACCEPTED_SHARE = 0.995  # of a language's texts
EVIDENCE = 20  # characters whose likelihood gives the score
UNDETERMINED = "und"


def letters_of(vocabulary: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of each word's letters in lower case, and the word each belongs to.

    Words are written one after another with spaces before, so that no n-gram
    reaches into the word before, and one space after.
    """
    letters = ["".join(filter(str.isalpha, word)).lower() for word in vocabulary]
    before = " " * (ORDER - 1)
    joined = "".join([f"{before}{word} " for word in letters if word])
    lengths = np.array([len(word) + ORDER if word else 0 for word in letters], np.int64)
    return np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32), np.repeat(np.arange(len(letters)), lengths)


def scored_places(codes: np.ndarray) -> np.ndarray:
    """Places of the letters and of the space after each word."""
    place = np.flatnonzero(codes != 32)
    ends = place[np.append(np.diff(place) > 1, True)] + 1 if len(place) else place
    return np.sort(np.concatenate([place, ends]))


def hashes(codes: np.ndarray) -> list[np.ndarray]:
    """Hashes of the 1 to ORDER characters that end at each place."""
    found, value = [], np.zeros(len(codes), np.uint64)
    for back in range(ORDER):
        char = np.zeros(len(codes), np.uint64)
        char[back:] = codes[:len(codes) - back]
        value = value + (char + np.uint64(1)) * np.uint64(pow(int(STEP), back, 1 << 64))
        found.append(mixed(value))
    return found


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the longest n-grams per language in each batch."""
    for batch in in_pieces(batches):
        languages = batch.column("lang").dictionary_encode()
        owners, numbers, vocabulary = split_words(batch.column("text"))
        codes, words = letters_of(vocabulary)
        places = scored_places(codes)
        _, first, gram_of = np.unique(hashes(codes)[-1][places], return_index=True, return_inverse=True)
        ends = places[first]
        windows = np.stack([codes[ends - back] for back in range(ORDER - 1, -1, -1)], axis=1)
        grams = np.ascontiguousarray(windows).view(f"<U{ORDER}").ravel()
        for i, language in enumerate(languages.dictionary.to_pylist()):
            own = (languages.indices.to_numpy(zero_copy_only=False) == i)[owners]
            times = np.bincount(numbers[own], minlength=len(vocabulary))
            counts = np.bincount(gram_of, times[words[places]], len(grams)).astype(np.int64)
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(seen), pa.string()), pa.array(grams[seen].tolist(), pa.string()),
                 pa.array(counts[seen])], ["lang", "gram", "times"])


class LetterModel:
    """Kneser-Ney log-probabilities and back-off weights of one language.

    It may be limited to the places behind certain characters. All that is known
    of these is in the n-grams with such a character before the last, besides
    ``letters``: after how many different characters each character stands.
    """

    def __init__(self, grams: pd.Series, letters: pd.Series | None = None, behind: tuple[int, int] = (0, 1 << 32)):
        """``grams`` has the counts of the longest n-grams, which are its index; ``behind`` is a range of code points."""
        self.behind = behind
        levels = [grams.astype(float)]
        while len(levels) < ORDER:
            shorter = levels[-1].index.str[1:]
            levels.append(pd.Series(1.0, shorter).groupby(level=0).sum())
        if letters is not None:
            levels[-1] = letters.astype(float)
        below = pd.Series(1 / (len(levels[-1]) + 1), [""])
        self.unseen = math.log(below.iloc[0] * 1e-3)
        self.levels = []
        for counts in reversed(levels):
            context = counts.groupby(counts.index.str[:-1])
            weight = DISCOUNT * context.size() / context.sum()
            chances = ((counts - DISCOUNT) / context.transform("sum")
                       + weight.reindex(counts.index.str[:-1]).to_numpy() * below.reindex(counts.index.str[1:]).to_numpy())
            self.levels.append((*self._sorted(chances), *self._sorted(weight)))
            below = chances

    @staticmethod
    def _sorted(values: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        size = len(values.index[0])
        codes = np.frombuffer("".join(values.index).encode("utf-32-le"), np.uint32)
        keys = hashes(codes)[size - 1][size - 1::size] if size else np.zeros(1, np.uint64)
        order = np.argsort(keys)
        return keys[order], np.log(values.to_numpy())[order]

    def log_chances(self, keys: list[np.ndarray], places: np.ndarray) -> np.ndarray:
        """Of the character at each place after the ones before it."""
        total, left = np.zeros(len(places)), np.arange(len(places))
        for size in range(ORDER, 0, -1):
            grams, chances, contexts, weights = self.levels[size - 1]
            found, at = _look_up(grams, keys[size - 1][places[left]])
            total[left[found]] += chances[at[found]]
            left = left[~found]
            if size > 1:
                found, at = _look_up(contexts, keys[size - 2][places[left] - 1])
                total[left[found]] += weights[at[found]]
        total[left] += self.unseen
        return total


def _look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, at


@dataclass
class Languages:
    """The n-grams of all languages, each row with the ``part`` of the models it belongs to."""

    names: list[str]
    letters: dict[str, pd.Series]
    grams: DataFrame
    parts: pd.DataFrame  # lang, part and the first character before a predicted one that it is for

    def part(self, number: int) -> dict[str, LetterModel]:
        """The models of one part, for each language that has a share in it."""
        grams = self.grams.where(F.col("part") == number).select("lang", "gram", "times").toPandas()
        models = {}
        for lang, own in grams.groupby("lang"):
            starts = self.parts[self.parts["lang"] == lang].sort_values("part")
            at = int((starts["part"] < number).sum())
            first = 0 if at == 0 else ord(starts["first"].iloc[at])
            end = ord(starts["first"].iloc[at + 1]) if at + 1 < len(starts) else 1 << 32
            models[lang] = LetterModel(own.set_index("gram")["times"], self.letters[lang], (first, end))
        return models


def learn_languages(documents: DataFrame, part_grams: int = PART_GRAMS) -> Languages:
    """A model for each value of lang, from all rows of (text, lang) without NULLs."""
    counts = slim_copy(documents.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
                       .mapInArrow(_count_grams, "lang string, gram string, times long")
                       .groupBy("lang", "gram").agg(F.sum("times").alias("times"))
                       .withColumn("before", F.substring("gram", ORDER - 1, 1)))
    letters = (counts.groupBy("lang", F.substring("gram", ORDER, 1).alias("letter"))
               .agg(F.count_distinct("before").alias("times")).toPandas())  # one row per letter
    so_far = Window.orderBy("lang", "before")  # over one row per letter
    cells = (counts.groupBy("lang", "before").agg(F.count("*").alias("grams"))
             .withColumn("part", F.floor((F.sum("grams").over(so_far) - F.col("grams")) / part_grams)))
    parts = cells.groupBy("lang", "part").agg(F.min("before").alias("first")).toPandas()
    placed = counts.join(F.broadcast(cells.select("lang", "before", "part")), ["lang", "before"])
    by_language = {lang: own.set_index("letter")["times"] for lang, own in letters.groupby("lang")}
    return Languages(sorted(by_language), by_language, placed, parts)


def letter_costs(texts: pa.Array, models: dict[str, LetterModel], names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Nats that each text (rows) costs in each language by these models, and the characters of each text."""
    owners, numbers, vocabulary = split_words(texts)
    codes, words = letters_of(vocabulary)
    places, keys = scored_places(codes), hashes(codes)
    sizes = np.bincount(words[places], minlength=len(vocabulary))
    chars = np.bincount(owners, sizes[numbers], len(texts))
    found = np.zeros((len(texts), len(names)))
    for name, model in models.items():
        own = places[(codes[places - 1] >= model.behind[0]) & (codes[places - 1] < model.behind[1])]
        costs = np.bincount(words[own], -model.log_chances(keys, own), len(vocabulary))
        found[:, names.index(name)] = np.bincount(owners, costs[numbers], len(texts))
    return found, chars


def _with_costs(rows: DataFrame, models: dict[str, LetterModel], names: list[str]) -> DataFrame:
    """Add what the texts cost by one part of the models to ``costs``."""
    sent = rows.sparkSession.sparkContext.broadcast(models)  # bounded by PART_GRAMS

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            costs, chars = letter_costs(batch.column("text"), sent.value, names)
            costs += batch.column("costs").flatten().to_numpy().reshape(costs.shape)
            offsets = pa.array(np.arange(len(costs) + 1) * len(names), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), batch.column("text"), pa.ListArray.from_arrays(offsets, pa.array(costs.ravel())),
                 pa.array(chars, pa.float64())], ["document", "text", "costs", "chars"])

    return rows.mapInArrow(add, rows.schema)


def identify_languages(documents: DataFrame, models: Languages) -> DataFrame:
    """The columns of ``documents`` but text as the struct ``document``, lang_pred, score and cross_entropy.

    The score is the language's share of the likelihood of 20 average
    characters. A text that is NULL or has no letter is ``und`` with score 0.
    """
    names = models.names
    others = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("document")
    none = F.array_repeat(F.lit(0.0), len(names)).alias("costs")
    rows = documents.select(others, "text", none, F.lit(0.0).alias("chars"))
    for number in sorted(set(models.parts["part"])):
        rows = _with_costs(rows if number == 0 else stored(rows, "letter-costs"), models.part(number), names)
    if not names:
        return rows.select("document", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(None).cast("double").alias("cross_entropy"))
    least = F.array_min("costs")
    shares = F.aggregate("costs", F.lit(0.0), lambda total, cost: total + F.exp(EVIDENCE * (least - cost) / F.col("chars")))
    known = F.col("chars") > 0
    best = F.element_at(F.array(*map(F.lit, names)), F.array_position("costs", least).cast("int"))
    return rows.select("document", F.when(known, best).otherwise(UNDETERMINED).alias("lang_pred"),
                       F.when(known, 1 / shares).otherwise(0.0).alias("score"),
                       F.when(known, least / F.col("chars")).alias("cross_entropy"))


def entropy_limits(identified: DataFrame) -> DataFrame:
    """Per language, the cross-entropy that nearly all of its texts stay below.

    Taken from all rows of (lang_pred, cross_entropy).
    """
    return (identified.groupBy(F.col("lang_pred").alias("of"))
            .agg(F.percentile_approx("cross_entropy", F.lit(ACCEPTED_SHARE)).alias("limit")))


def held_out(doc_id: Column) -> Column:
    """Every fourth document by its checksum; nothing is learnt from these."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them.

    One row per document: doc_id, held_out, lang_pred (``und`` without
    letters), score (0 to 1) and accepted (whether the text is as likely as
    nearly all others of that language).
    """
    documents = read_table(spark, folder, "documents")
    learnable = ~held_out(F.col("doc_id")) & F.col("lang").isNotNull()
    models = learn_languages(documents.where(learnable))
    found = stored(identify_languages(documents.select("doc_id", "text", learnable.alias("learnable")), models)
                   .select("document.*", "lang_pred", "score", "cross_entropy"), "languages")
    limits = entropy_limits(found.where("learnable"))
    return (found.join(F.broadcast(limits), F.col("lang_pred") == F.col("of"), "left")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score",
                    F.coalesce(F.col("cross_entropy") <= F.col("limit"), F.lit(False)).alias("accepted")))
