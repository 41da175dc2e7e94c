"""Pack token sequences into training windows, keeping the order of the text.

Documents are laid end to end and cut into windows of at most 1024 tokens. The
cuts are chosen by dynamic programming over document ends, sentence ends and a
grid of other places, so that padding plus the penalties for cutting inside a
document or a sentence is smallest. The best previous cut within reach is the
minimum of a sliding window, kept in a monotone queue, so each place is looked
at once. What is left at the end of a stretch goes into windows whose length is
a power of two, which need no padding.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from orderlens.llm.storage import read_table
from orderlens.llm.tokens import tokenizer_definition, word_tokenizer
from orderlens.llm.words import in_pieces

WINDOW = 1024
END = 0  # the id after each document
IN_DOCUMENT, IN_SENTENCE = 2.0, 8.0  # penalties, in tokens of padding
GRID = 32
PIECE_BYTES = 4 << 20


def window_starts(places: np.ndarray, penalties: np.ndarray, size: int) -> list[int]:
    """Where the windows begin, given the places where a cut is allowed.

    ``places`` ascend from 0 to the number of tokens, in steps of at most
    ``size``. Each window but the last costs its padding and the penalty of its
    end; the last is free.
    """
    where, prices = places.tolist(), penalties.tolist()
    cost, before = [0.0], [0]
    queue, keys = deque([0]), [0.0]  # keys: cost of a cut there plus its place
    for at in range(1, len(where)):
        nearest = where[at] - size
        while where[queue[0]] < nearest:
            queue.popleft()
        best = queue[0]
        key = keys[best] + size + prices[at]
        cost.append(key - where[at])
        before.append(best)
        keys.append(key)
        while queue and keys[queue[-1]] >= key:
            queue.pop()
        queue.append(at)
    in_reach = range(int(np.searchsorted(places, places[-1] - size)), len(where) - 1)
    at = min(in_reach, key=lambda i: (cost[i], i), default=0)
    starts = [where[at]]
    while at:
        at = before[at]
        starts.append(where[at])
    return starts[::-1]


def power_of_two_parts(start: int, end: int) -> list[int]:
    """Starts of windows that cover a rest without padding, the longest first."""
    starts = []
    while start < end:
        starts.append(start)
        start += 1 << (end - start).bit_length() - 1
    return starts


def pack_stretch(ids: np.ndarray, documents: np.ndarray, ends_sentence: np.ndarray,
                 size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Cut the ids of whole documents into pieces: start of each piece, and its window.

    ``documents`` holds where each document begins and, last, the number of ids.
    """
    total = len(ids)
    penalties = np.full(total + 1, np.inf)
    penalties[::min(GRID, size)] = IN_SENTENCE
    penalties[1:][ends_sentence[ids]] = IN_DOCUMENT
    penalties[documents] = 0
    places = np.flatnonzero(np.isfinite(penalties))
    windows = window_starts(places, penalties[places], size)
    windows = np.array(windows[:-1] + power_of_two_parts(windows[-1], total))
    pieces = np.union1d(windows, documents[:-1])
    return pieces, np.searchsorted(windows, pieces, side="right") - 1


def _pack(definition: str, size: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        sequence = TaskContext.get().partitionId() << 40
        for batch in in_pieces(batches, PIECE_BYTES):
            tokens, starts = tokenizer.encode_all(batch.column("text"))
            ids = np.insert(tokens, starts[1:], END)
            documents = starts + np.arange(len(starts))
            pieces, windows = pack_stretch(ids, documents, tokenizer.ends_sentence, size)
            ends = np.append(pieces[1:], len(ids))
            first_piece = np.searchsorted(windows, windows)
            owner = np.searchsorted(documents, pieces, side="right") - 1
            raw = ids.astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays([
                batch.column("document").take(pa.array(owner)), pa.array(pieces - documents[owner]), pa.array(ends - pieces),
                pa.array(np.diff(documents)[owner]), pa.array(sequence + windows), pa.array(pieces - pieces[first_piece]),
                pa.array([raw[4 * a:4 * b] for a, b in zip(pieces, ends)], pa.binary())],
                ["document", *(field.name for field in PIECE_FIELDS)])
            sequence += int(windows[-1]) + 1
    return pack


PIECE_FIELDS = [*(StructField(name, LongType()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")),
                StructField("ids", BinaryType())]


def pack_documents(documents: DataFrame, size: int = WINDOW, tokenizer_folder: str | None = None) -> DataFrame:
    """Pieces of documents in windows of at most ``size`` tokens.

    Needs doc_id and text; NULL is empty, and every document ends with the id 0.
    The other columns come back in the struct ``document``. Each piece has its start in
    its document, length, the document's number of tokens, its window
    (sequence_id) and place there (offset), and its ids as little-endian 32-bit
    numbers. A window is full, ends with padding, or is a power of two long.
    Documents keep their order within an input partition.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("document")
    whole = documents.select(others, "text")
    return whole.mapInArrow(_pack(tokenizer_definition(tokenizer_folder), size),
                            StructType([whole.schema["document"], *PIECE_FIELDS]))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens.

    One row per piece: doc_id, start, length, ids_crc32 (of the piece's ids as
    little-endian 32-bit numbers), doc_tokens, sequence_id and offset.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return pack_documents(documents).select("document.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                                            "doc_tokens", "sequence_id", "offset")
