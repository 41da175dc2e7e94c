"""Split batches of texts into words that are numbered by vocabulary.

A batch repeats most of its words, so work that depends only on the word is
done once for each entry of the vocabulary and looked up by number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 8 << 20


def in_pieces(batches: Iterator[pa.RecordBatch], size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes at most; a longer row is alone."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(size, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()  # the Python worker lives on and shares its executor's memory


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Words between ASCII white space: the text each is in, its number, and the vocabulary.

    NULL and blank texts have no words.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    texts_of = np.repeat(np.arange(len(texts), dtype=np.int32), pc.list_value_length(lists).to_numpy(False))
    words = lists.flatten().dictionary_encode()
    numbers, vocabulary = words.indices.to_numpy(False), words.dictionary.to_pylist()
    if "" in vocabulary:
        real = numbers != vocabulary.index("")
        texts_of, numbers = texts_of[real], numbers[real]
    return texts_of, numbers, vocabulary
