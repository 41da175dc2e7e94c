"""Fingerprint texts by a fixed fraction of their shingles' hashes.

A sketch holds every hash below a fixed limit, so its size grows with the text.
Unlike sketches of a fixed size, sketches of a sentence and of a book can be
compared, and the union of two sketches is the sketch of both texts together.
The smallest hash is always kept, so that no text with words has an empty sketch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from orderlens.llm.shingles import shingle_sets
from orderlens.llm.words import in_pieces

KEPT = 8  # one shingle in so many
LIMIT = (1 << 63) // KEPT


def sketches(texts: pa.Array) -> pa.ListArray:
    """The kept hashes of each text's five-word shingles, in ascending order."""
    values, starts = shingle_sets(texts)
    values = (values >> np.uint64(1)).astype(np.int64)
    kept = values < LIMIT
    kept[starts[:-1][np.diff(starts) > 0]] = True
    offsets = np.append(0, np.cumsum(kept))[starts]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[kept]))


def sketch_texts(rows: DataFrame, texts: Sequence[str] = ("text",)) -> DataFrame:
    """The columns of ``rows`` but ``texts`` as the struct ``row``, and a sketch named after each of ``texts``.

    Needs at least one more column. Letters A to Z are lower-cased. A text of
    fewer than five words has one shingle; one without words, NULL included, has
    an empty sketch. Texts with equal words have equal sketches.
    """
    texts = list(texts)
    others = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in texts]).alias("row")
    whole = rows.select(others, F.struct(*[F.col(f"`{c}`") for c in texts]).alias("texts"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(sketches, batch.column("texts").flatten())],
                                             ["row", *texts])

    return whole.mapInArrow(sketch, StructType([whole.schema["row"], *[StructField(c, ArrayType(LongType())) for c in texts]]))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of two texts' shingles that both have, from their sketches; 1 if neither has words."""
    both = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - both
    return F.when(either > 0, both / either).otherwise(1.0)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has too.

    NULL if that cannot be told, because ``part`` has no words or is so short
    that it has no hash below the limit.
    """
    comparable = F.filter(part, lambda value: value < LIMIT)
    return F.when(F.size(comparable) > 0, F.size(F.array_intersect(comparable, whole)) / F.size(comparable))


def merged(a: Column, b: Column) -> Column:
    """The sketch of two texts taken together."""
    every = F.array_sort(F.array_union(a, b))
    return F.filter(every, lambda value: (value < LIMIT) | (value == F.array_min(every)))


def fingerprint(sketch: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda value: F.lpad(F.lower(F.hex(value)), 16, "0")), "")


def compare_edited(rows: DataFrame) -> DataFrame:
    """How much each text has in common with an edited copy and with the next document.

    Needs doc_id, text, edited and next. Returns doc_id, n_chars, edited_sha256,
    both fingerprints, and the likeness near_edited and near_next, from 0 to 1.
    """
    rows = rows.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                       F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"), "text", "edited", "next")
    return sketch_texts(rows, ("text", "edited", "next")).select(
        "row.*", fingerprint(F.col("text")).alias("fingerprint"), fingerprint(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("text"), F.col("edited")).alias("near_edited"), likeness(F.col("text"), F.col("next")).alias("near_next"))
