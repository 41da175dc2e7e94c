"""Mine phrases whose words stand together more often than each part alone suggests.

Texts are parsed into overlapping chunks. A chunk ends wherever the hash of two
neighbouring tokens says so, thus equal passages give equal chunks in whatever
text they stand. Each distinct chunk is kept once, with its frequency, and
n-grams are counted inside the distinct chunks, weighted by it. A chunk repeats
the first tokens of the next one; n-grams that begin there count only in the next.

Longer n-grams are counted after shorter ones, and only where both shorter ones
inside them may be frequent. That is looked up in a bit filter of fixed size. It
never misses a frequent one, so its size affects the work but not the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.shingles import STEP, mixed
from orderlens.llm.storage import read_table, slim_copy, stored
from orderlens.llm.words import in_pieces

LONGEST = 3  # words of a phrase
LEAST = 10  # occurrences of a phrase
INSIDE = 50  # per cent of a phrase's occurrences that lie in a longer one, from which it is dropped
PER_LANGUAGE = 2000
CHUNK = 32  # tokens of a chunk on average, besides the overlap
FILTER_BITS = 27  # the filter has 2 to this power bits, which are 16 MB
UNDETERMINED = "und"

SEPARATORS = r"[.,;:!?\n-\r]+"
BREAK = ","  # stands for separators among the tokens; no word contains it
COUNTS = "lang string, phrase string, times long"


def _text_hashes(values: pa.Array) -> np.ndarray:
    return pd.util.hash_array(np.array(values.to_pylist(), dtype=object), categorize=False)


def _parse(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[pa.RecordBatch]:
    """The chunks of every text; the last ``overlap`` tokens belong to the next chunk or are breaks."""
    for batch in in_pieces(batches):
        texts = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(batch.column("text"), "")), SEPARATORS, f" {BREAK} ")
        lists = pc.ascii_split_whitespace(pc.binary_join_element_wise(BREAK, texts, *[BREAK] * overlap, " "))
        tokens = lists.flatten().dictionary_encode()
        numbers = tokens.indices.to_numpy(zero_copy_only=False)
        lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(lengths)
        hashes = _text_hashes(tokens.dictionary)[numbers]
        begins = np.append(mixed(hashes[:-1] * STEP + hashes[1:]) % np.uint64(CHUNK) == 0, False)
        for back in range(1, overlap + 1):
            begins[ends - back] = False
        begins[ends - lengths] = True
        first = np.flatnonzero(begins)
        following = np.append(first[1:], len(numbers))
        sizes = following - first + np.where(np.isin(following, ends), 0, overlap)
        offsets = np.append(0, np.cumsum(sizes))
        places = np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], sizes)
        chunks = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens.dictionary.take(pa.array(numbers[places])))
        owners = pa.array(np.searchsorted(ends, first, side="right"))
        yield pa.RecordBatch.from_arrays([pc.fill_null(batch.column("lang"), UNDETERMINED).take(owners),
                                          pc.binary_join(chunks, " ")], ["lang", "chunk"])


def chunk_dictionary(documents: DataFrame, overlap: int = LONGEST - 1) -> DataFrame:
    """Each distinct chunk of a language with the times it occurs: lang, chunk and times."""
    return (documents.select("lang", "text").mapInArrow(lambda batches: _parse(batches, overlap), "lang string, chunk string")
            .groupBy("lang", "chunk").agg(F.count("*").alias("times")))


def _slots(languages: np.ndarray, words: np.ndarray, starts: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Place of the n-gram at each start in a filter of 2 to the power ``bits``, from hashes of its language and words."""
    value = languages
    for n in range(size):
        value = value * STEP + words[starts + n]
    return (mixed(value) >> np.uint64(64 - bits)).astype(np.int64)


def _phrase_slots(batches: Iterator[pa.RecordBatch], size: int, bits: int) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches):
        languages = batch.column("lang").dictionary_encode()
        words = pc.split_pattern(batch.column("phrase"), " ").flatten().dictionary_encode()
        places = _slots(_text_hashes(languages.dictionary)[languages.indices], _text_hashes(words.dictionary)[words.indices],
                        np.arange(0, len(words), size), size, bits)
        yield pa.RecordBatch.from_arrays([pa.array(places)], ["slot"])


def frequency_filter(phrases: DataFrame, size: int, bits: int = FILTER_BITS) -> np.ndarray:
    """At least 2 to the power 15 bits, one of them set for every slot that a phrase of ``size`` words among ``phrases`` falls into."""
    place = F.col("slot") + 1
    parts = (phrases.select("lang", "phrase").mapInArrow(lambda batches: _phrase_slots(batches, size, bits), "slot long")
             .groupBy(F.bitmap_bucket_number(place).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    filled = np.zeros((1 << bits) // 8, np.uint8)
    for row in parts:
        part = np.frombuffer(row["bits"], np.uint8)
        filled[(row["part"] - 1) * len(part):][:len(part)] = part
    return filled


def _count(batches: Iterator[pa.RecordBatch], size: int, overlap: int, shorter) -> Iterator[pa.RecordBatch]:
    """Weighted counts of the n-grams in each batch of chunks; ``shorter`` is the filter of those one word shorter."""
    for batch in in_pieces(batches):
        languages = batch.column("lang").dictionary_encode()
        lists = pc.split_pattern(batch.column("chunk"), " ")
        tokens = lists.flatten().dictionary_encode()
        numbers = tokens.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths)
        is_word = pc.not_equal(tokens.dictionary, BREAK).to_numpy(zero_copy_only=False)[numbers]
        begins = is_word.copy()
        for n in range(1, size):
            begins[:len(begins) - n] &= is_word[n:]
        for back in range(1, overlap + 1):
            begins[ends - back] = False
        starts = np.flatnonzero(begins)
        chunk_of = np.searchsorted(ends, starts, side="right")
        language = languages.indices.to_numpy(zero_copy_only=False)[chunk_of]
        if shorter is not None:
            of_language, hashes = _text_hashes(languages.dictionary)[language], _text_hashes(tokens.dictionary)[numbers]
            frequent = np.ones(len(starts), bool)
            for n in (0, 1):
                slots = _slots(of_language, hashes, starts + n, size - 1, (8 * len(shorter.value)).bit_length() - 1)
                frequent &= (shorter.value[slots >> 3] >> (slots & 7) & 1).astype(bool)
            starts, chunk_of, language = starts[frequent], chunk_of[frequent], language[frequent]
        same = language.astype(np.int64)
        for n in range(size):
            _, first, same = np.unique(same * len(tokens.dictionary) + numbers[starts + n], return_index=True, return_inverse=True)
        times = np.bincount(same, batch.column("times").to_numpy()[chunk_of], len(first)).astype(np.int64)
        words = [tokens.dictionary.take(pa.array(numbers[starts[first] + n])) for n in range(size)]
        yield pa.RecordBatch.from_arrays(
            [languages.dictionary.take(pa.array(language[first])), pc.binary_join_element_wise(*words, " "), pa.array(times)],
            ["lang", "phrase", "times"])


def phrase_counts(chunks: DataFrame, size: int, overlap: int = LONGEST - 1, shorter: DataFrame | None = None,
                  filter_bits: int = FILTER_BITS) -> DataFrame:
    """Occurrences of phrases of ``size`` words per language: lang, phrase and times.

    Given the frequent phrases that are one word ``shorter``, leaves out most of
    those that contain another one.
    """
    bits = None
    if shorter is not None:
        bits = chunks.sparkSession.sparkContext.broadcast(frequency_filter(shorter, size - 1, filter_bits))
    return (chunks.mapInArrow(lambda batches: _count(batches, size, overlap, bits), COUNTS)
            .groupBy("lang", "phrase").agg(F.sum("times").alias("times")))


def _cuts(phrases: DataFrame, size: int) -> DataFrame:
    """Each phrase once for every way to cut it in two."""
    words = F.split("phrase", " ")
    cut = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.array_join(F.slice(words, 1, k), " ").alias("left"),
                                       F.array_join(F.slice(words, k + 1, size - k), " ").alias("right"))
                              for k in range(1, size)])).alias("cut")
    return phrases.select("lang", "phrase", F.col("times").alias("a"), cut).select("lang", "phrase", "a", "cut.*")


def mine_phrases(documents: DataFrame, longest: int = LONGEST, least: int = LEAST, inside: int = INSIDE,
                 filter_bits: int = FILTER_BITS) -> DataFrame:
    """Phrases of 2 to ``longest`` words with at least ``least`` occurrences, and how closely their words keep together.

    Needs lang and text; a NULL lang is ``und``, a NULL text is empty. Letters A
    to Z are lower-cased, words end at blanks and tabs, and no phrase goes
    across punctuation or a line break. Returns lang, phrase, a (its
    occurrences), l and r (those of its two parts), n (words of the language)
    and score, 1,000,000 * a * a / (l * r) rounded down. A phrase is cut where
    that is lowest, further to the left if equal. Phrases that lie inside a
    longer one in ``inside`` per cent of their occurrences or more are left out.
    """
    overlap = longest - 1
    chunks = stored(chunk_dictionary(documents, overlap), "chunks")
    words = slim_copy(phrase_counts(chunks, 1, overlap))
    found = [words.where(F.col("times") >= least)]
    for size in range(2, longest + 1):
        found.append(slim_copy(phrase_counts(chunks, size, overlap, found[-1], filter_bits).where(F.col("times") >= least)))
    parts = reduce(DataFrame.unionByName, found[:-1])
    cuts = reduce(DataFrame.unionByName, [_cuts(phrases, size) for size, phrases in enumerate(found[1:], 2)])
    score = F.expr("1000000 * CAST(a AS DECIMAL(13,0)) * CAST(a AS DECIMAL(13,0))"
                   " DIV (CAST(l AS DECIMAL(13,0)) * CAST(r AS DECIMAL(13,0)))")  # exact: at most 34 digits
    best = (cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"])
            .join(parts.toDF("lang", "right", "r"), ["lang", "right"])
            .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    covering = reduce(DataFrame.unionByName, [_parts_inside(phrases, size) for size, phrases in enumerate(found[1:], 2)])
    totals = words.groupBy("lang").agg(F.sum("times").alias("n"))
    return (best.join(covering.groupBy("lang", "phrase").agg(F.max("times").alias("covered")), ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("covered") < inside * F.col("a"), F.lit(True)))
            .join(F.broadcast(totals), "lang")  # one row per language
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def _parts_inside(phrases: DataFrame, size: int) -> DataFrame:
    """All phrases of two words or more inside longer ones, with the longer one's count."""
    words = F.split("phrase", " ")
    parts = [F.array_join(F.slice(words, start, length), " ")
             for length in range(2, size) for start in range(1, size - length + 2)]
    return phrases.select("lang", F.explode(F.array(*parts).cast("array<string>")).alias("phrase"), "times")


def top_phrases(spark: SparkSession, folder: str, per_language: int = PER_LANGUAGE) -> DataFrame:
    """The phrases of ``documents`` that keep together most closely, ranked from 1 in each language.

    See ``mine_phrases`` for the columns. Equal scores are ranked by occurrences, then by phrase.
    """
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (mine_phrases(read_table(spark, folder, "documents")).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= per_language).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
