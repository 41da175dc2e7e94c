"""Token ids of whole texts, worked out once for each distinct word.

The byte-level pre-tokenizer always starts a new piece at a space that a
visible character follows, so the ids of a text are those of its stretches
between such spaces, one after another.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

FILE = "byte_bpe_50k.json"
KNOWN_WORDS = 450_000  # words remembered between batches, about
WORDS_AT_ONCE = 200
TEXTS_AT_ONCE = 16
IRREGULAR = r"^\s| [\s\x00-\x1f\x{85}\p{Z}]| $"  # spaces that may belong to the piece before


def tokenizer_definition(folder: str | None = None) -> str:
    """The tokenizer file's content, to be sent to the tasks; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], FILE), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return WordTokenizer(definition)


class WordTokenizer:
    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        tokens = sorted(self.tokenizer.get_vocab().items(), key=lambda item: item[1])
        self.widths = np.array([len(token) for token, _ in tokens])  # a token has one character per byte
        self.ends_sentence = np.array([token[-1] in ".!?" or "Ċ" in token for token, _ in tokens])
        self.places: dict[str, int] = {}
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text. The tokenizer's own results take far more memory, so few exist at a time."""
        return [np.array(one.ids, np.uint32) for at in range(0, len(texts), TEXTS_AT_ONCE)
                for one in self.tokenizer.encode_batch_fast(texts[at:at + TEXTS_AT_ONCE], add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode words that follow a space, many as one text, and cut the ids at the words' bytes."""
        parts = [words[at:at + WORDS_AT_ONCE] for at in range(0, len(words), WORDS_AT_ONCE)]
        found, lengths = self.encode([" " + " ".join(part) for part in parts]), []
        for part, ids in zip(parts, found):
            word_ends = np.cumsum([len(word.encode()) + 1 for word in part])
            token_ends = np.searchsorted(np.cumsum(self.widths[ids]), word_ends) + 1
            lengths.append(np.diff(token_ends, prepend=0))
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.ids = np.concatenate([self.ids, *found])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(lengths))])

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and where each text's begin; NULL is empty."""
        texts = pc.fill_null(texts, "")
        irregular = pc.match_substring_regex(texts, IRREGULAR).to_numpy(zero_copy_only=False)
        heads = pc.replace_substring_regex(texts, "(?s) .*", "").to_pylist()
        lists = pc.split_pattern(pc.if_else(pa.array(irregular), "", texts), " ")
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        words = lists.flatten().dictionary_encode()
        vocabulary = words.dictionary.to_pylist()
        if new := [word for word in vocabulary if word not in self.places and word]:
            self._learn(new)
        places = np.array([self.places.get(word, 0) for word in vocabulary], np.int64)
        places = places[words.indices.to_numpy(zero_copy_only=False)]
        first = np.cumsum(counts) - counts
        later = np.ones(len(places), bool)
        later[first] = False  # a text's first word follows no space
        lengths = np.where(later, (self.starts[1:] - self.starts[:-1])[places] if len(self.places) else 0, 0)
        whole = self.encode([text.as_py() if odd else head for text, head, odd in zip(texts, heads, irregular)])
        sizes = np.array([len(ids) for ids in whole], np.int64)
        totals = sizes + np.add.reduceat(lengths, first) if len(first) else sizes
        starts = np.concatenate([[0], np.cumsum(totals)])
        ids = np.empty(starts[-1], np.uint32)
        from_first = np.repeat(starts[:-1], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        rest = np.ones(len(ids), bool)
        rest[from_first] = False
        if len(whole):
            ids[from_first] = np.concatenate(whole)
        chosen, lengths = places[later], lengths[later]
        ids[rest] = self.ids[np.repeat(self.starts[chosen] - np.cumsum(lengths) + lengths, lengths)
                             + np.arange(lengths.sum())]
        if len(self.places) > KNOWN_WORDS:
            self._forget(new)
        return ids, starts

    def _forget(self, words: list[str]) -> None:
        """Drop the words learnt last; the frequent ones came early and stay."""
        for word in words:
            del self.places[word]
        self.starts = self.starts[:len(self.places) + 1]
        self.ids = self.ids[:self.starts[-1]]
