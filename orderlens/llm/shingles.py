"""Sets of five-word shingles as 64-bit hashes, and their MinHash signatures."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from orderlens.llm.words import split_words

WORDS = 5
STEP = np.uint64(0x9E3779B97F4A7C15)  # odd multipliers that spread bits well
MIX = np.uint64(0xBF58476D1CE4E5B9)


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on every bit of the values."""
    values = (values ^ (values >> np.uint64(30))) * MIX
    return values ^ (values >> np.uint64(29))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct shingle hashes in one array, and where each text's begin.

    Letters A to Z are lower-cased. A text of fewer than five words has one
    shingle, the whole sequence; one without words has none. Each text's
    hashes are in ascending order.
    """
    owners, numbers, vocabulary = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    hashes = pd.util.hash_array(np.array(vocabulary, dtype=object), categorize=False)[numbers]
    lengths = np.bincount(owners, minlength=len(texts))
    first = np.cumsum(lengths) - lengths
    left = np.repeat(first + lengths, lengths) - np.arange(len(hashes))  # words from here to the text's end
    values = np.zeros(len(hashes), np.uint64)
    for n in range(WORDS):
        word = np.zeros(len(hashes), np.uint64)
        word[:max(0, len(hashes) - n)] = hashes[n:]
        values = values * STEP + np.where(left > n, word, np.uint64(0))
    starts = (left >= WORDS) | (np.arange(len(hashes)) == np.repeat(first, lengths))
    owners, values = owners[starts], mixed(values[starts])
    order = np.lexsort((values, owners))
    owners, values = owners[order], values[order]
    distinct = np.ones(len(values), bool)
    distinct[1:] = (owners[1:] != owners[:-1]) | (values[1:] != values[:-1])
    return values[distinct], np.searchsorted(owners[distinct], np.arange(len(texts) + 1))


def signatures(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash values for each non-empty set, as rows of 32-bit numbers."""
    rng = np.random.default_rng(7)  # any fixed choice, the same in every task
    factors = rng.integers(1 << 32, size=size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    full = np.flatnonzero(np.diff(starts))
    found = np.zeros((len(starts) - 1, size), np.uint32)
    if len(full):
        for i, factor in enumerate(factors):
            found[full, i] = np.minimum.reduceat(values * factor >> np.uint64(32), starts[full])
    return found
