"""Find passages that repeat themselves at once: runs of words with a period.

Periods are searched from short to long, and for each doubling the texts are cut
into blocks so short that any run of such a period holds a whole block together
with its repetition. A block repeats at the distances at which the sum of squared
differences of its words and those that follow is zero. These sums come for all
distances at once from a convolution, by exact transforms in integers modulo a
prime. Each repetition found is extended to both sides until the words differ.

Words that don't recur at such a distance rule their block out beforehand, so
ordinary prose needs few transforms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from orderlens.llm.shingles import mixed
from orderlens.llm.words import in_pieces, split_words

LEAST = 12  # words of a run; it also has two periods at least
PRIME = np.uint64(998244353)  # 119 * 2**23 + 1, so transforms of up to 2**23 values exist
ROOT = 3
TRANSFORM_VALUES = 1 << 17  # transformed at a time
RUNS = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))


def _powers(base: int, size: int) -> np.ndarray:
    """The powers of ``base`` from 0 to ``size`` - 1, modulo the prime."""
    found = np.ones(1, np.uint64)
    while len(found) < size:
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), int(PRIME))) % PRIME])
    return found[:size]


def _sum(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = a + b
    return np.minimum(total, total - PRIME)  # below zero wraps around to a large number


def transform(values: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row; the result is in bit-reversed order."""
    rows, size = values.shape
    half = size // 2
    while half:
        pairs = values.reshape(rows, -1, 2, half)
        factors = _powers(pow(ROOT, (int(PRIME) - 1) // (2 * half), int(PRIME)), half)
        first, second = pairs[:, :, 0], pairs[:, :, 1]
        values = np.stack([_sum(first, second), (first + (PRIME - second)) * factors % PRIME], axis=2)
        half //= 2
    return values.reshape(rows, size)


def inverse_transform(values: np.ndarray) -> np.ndarray:
    """The rows whose transform is ``values``."""
    rows, size = values.shape
    half = 1
    while half < size:
        pairs = values.reshape(rows, -1, 2, half)
        factors = _powers(pow(ROOT, int(PRIME) - 1 - (int(PRIME) - 1) // (2 * half), int(PRIME)), half)
        first, second = pairs[:, :, 0], pairs[:, :, 1] * factors % PRIME
        values = np.stack([_sum(first, second), _sum(first, PRIME - second)], axis=2)
        half *= 2
    return values.reshape(rows, size) * np.uint64(pow(size, -1, int(PRIME))) % PRIME


def repetitions(values: np.ndarray, starts: np.ndarray, block: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the ``block`` values at each start recur ``low`` to ``high`` - 1 places later: starts and distances."""
    size = 4 * block
    padded = np.append(values, np.zeros(high + block, np.uint64))
    found = []
    rows = max(1, TRANSFORM_VALUES // size)
    for at in range(0, len(starts), rows):
        some = starts[at:at + rows]
        own = np.zeros((len(some), size), np.uint64)
        own[:, -np.arange(block)] = padded[some[:, None] + np.arange(block)]
        later = np.zeros((len(some), size), np.uint64)
        later[:, :high - low + block - 1] = padded[some[:, None] + np.arange(low, high + block - 1)]
        products = inverse_transform(transform(own) * transform(later) % PRIME)[:, :high - low]
        squares = np.cumsum(np.pad(later * later % PRIME, ((0, 0), (1, 0))), axis=1)
        squares = (squares[:, block:] - squares[:, :-block])[:, :high - low] + (own * own % PRIME).sum(axis=1)[:, None]
        row, distance = np.nonzero(squares % PRIME == products * np.uint64(2) % PRIME)
        found.append((some[row], distance + low))
    return tuple(np.concatenate(part) for part in zip(*found))


class Matcher:
    """Compares passages by sums over their words that are weighted with powers of a base, modulo the prime."""

    def __init__(self, values: np.ndarray, base: int):
        self.powers = _powers(base, len(values) + 1)
        self.sums = np.append(np.uint64(0), np.cumsum(values * self.powers[:-1] % PRIME))

    def alike(self, starts: np.ndarray, lengths: np.ndarray, distances: np.ndarray) -> np.ndarray:
        sums = [(self.sums[at + lengths] - self.sums[at]) % PRIME for at in (starts, starts + distances)]
        return sums[0] * self.powers[distances] % PRIME == sums[1]

    def reach(self, ends: np.ndarray, distances: np.ndarray, limits: np.ndarray, step: int) -> np.ndarray:
        """How many words onwards (``step`` 1) or backwards (-1) from each end equal those at the distance."""
        least, most = np.zeros_like(limits), limits
        while (least < most).any():
            middle = (least + most + 1) // 2
            alike = self.alike(ends if step > 0 else ends - middle, middle, distances)
            least, most = np.where(alike, middle, least), np.where(alike, most, middle - 1)
        return least


def _inside_runs(runs: np.ndarray, block: int, blocks: int) -> np.ndarray:
    """For each block the end of the run around it that has two periods in a block, or 0; there is one at most."""
    start, end, period = runs[runs[:, 2] <= block // 2].T
    first, last = -(-start // block), end // block
    sizes = np.maximum(last - first, 0)
    ends = np.zeros(blocks, np.int64)
    ends[np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)] = np.repeat(end, sizes)
    return ends


def find_runs(words: np.ndarray, lengths: np.ndarray, base: int = 5) -> np.ndarray:
    """All runs in texts that lie one after another, as rows (start, end, period) in order.

    ``words`` are numbers that differ between texts, ``lengths`` the words of each
    text. Everything found is compared word by word in the end; if an accidental
    equality of sums slipped in, the search is repeated with another ``base``.
    """
    total, longest = len(words), lengths.max(initial=0)
    runs = np.zeros((0, 3), np.int64)
    if longest < LEAST:
        return runs
    values = mixed(words.astype(np.uint64) + np.uint64(base)) % PRIME
    matcher = Matcher(values, base)
    order = np.argsort(words, kind="stable")
    span = 3 * total + 16
    numbers = np.append(0, np.cumsum(np.diff(words[order]) != 0))
    keys, room = numbers * span + order, np.repeat(lengths, lengths)[order]
    block, low = 2, 1
    while 2 * low <= longest:
        high = 4 * block - 1
        keys = keys[room >= max(LEAST, 2 * low)]
        room = room[room >= max(LEAST, 2 * low)]
        later = np.append(keys, np.iinfo(np.int64).max)[np.searchsorted(keys, keys + low)]
        recurs = np.zeros(total // block * block + block, bool)
        recurs[keys[later < keys + high] % span] = True
        inside = _inside_runs(runs, block, total // block)
        starts = np.flatnonzero(recurs[:total // block * block].reshape(-1, block).all(axis=1)) * block
        starts = starts[inside[starts // block] < starts + high + block - 1]  # else all its repetitions are known
        if len(starts):
            starts, distances = repetitions(values, starts, block, low, high)
            new = (starts + distances + block <= total) & (starts + distances + block > inside[starts // block])
            runs = _with_extended(runs, matcher, words, starts[new], distances[new], block)
            if runs is None:
                return find_runs(words, lengths, base + 2)
        block, low = 2 * block, high
    return runs


def _with_extended(runs: np.ndarray, matcher: Matcher, words: np.ndarray, starts: np.ndarray, distances: np.ndarray,
                   block: int) -> np.ndarray | None:
    """``runs`` and those that hold the given repetitions of blocks; None if one of them is none."""
    order = np.lexsort((starts, distances))
    starts, distances = starts[order], distances[order]
    begins = np.ones(len(starts) + 1, bool)  # neighbouring blocks with equal distance belong together
    begins[1:-1] = (np.diff(starts) != block) | (np.diff(distances) != 0)
    first, last, distances = starts[begins[:-1]], starts[begins[1:]] + block, distances[begins[:-1]]
    ends = last + distances + matcher.reach(last, distances, np.minimum(block, len(words) - last - distances), 1)
    first = first - matcher.reach(first, distances, np.minimum(block, first), -1)
    enough = ends - first >= np.maximum(LEAST, 2 * distances)
    found = np.stack([first, ends, distances], axis=1)[enough]
    if not all(np.array_equal(words[start:end - period], words[start + period:end]) for start, end, period in found):
        return None
    runs = np.concatenate([runs, found])
    runs = runs[np.lexsort(runs.T[::-1])]
    shortest = np.ones(len(runs), bool)  # the same passage also repeats at multiples of its period
    shortest[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    return runs[shortest]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches):
        owners, numbers, vocabulary = split_words(batch.column("text"))
        lengths = np.bincount(owners, minlength=batch.num_rows)
        begins = np.append(0, np.cumsum(lengths))
        start, end, period = find_runs(owners.astype(np.int64) * len(vocabulary) + numbers, lengths).T
        of = np.searchsorted(begins, start, side="right") - 1
        order = np.lexsort((period, start))
        fields = [pa.array(column[order]) for column in (start - begins[of], end - start, period)]
        runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(of[order], np.arange(batch.num_rows + 1)), pa.int32()),
                                        pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
        repeated = np.zeros(len(numbers) + 1, np.int64)
        np.add.at(repeated, start + period, 1)
        np.add.at(repeated, end, -1)
        kept = np.cumsum(repeated)[:-1] == 0
        offsets = np.append(0, np.cumsum(np.bincount(owners[kept], minlength=batch.num_rows)))
        words = pa.array(vocabulary, pa.string()).take(pa.array(numbers[kept]))
        collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words), " ")
        yield pa.RecordBatch.from_arrays([batch.column("document"), runs, collapsed], ["document", "runs", "collapsed"])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """The columns of ``documents`` but text as the struct ``document``, with ``runs`` and ``collapsed``.

    Needs text and at least one more column. A run is a stretch of words in
    which each equals the one a period earlier, for the smallest such period; it
    has 12 words and two periods at least and cannot be extended. ``runs`` are
    in order of start, then period, with starts counted from 0 in words.
    ``collapsed`` is the text with only the first period of each run, its words
    joined by single spaces. Empty and NULL texts have no runs and stay empty.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("document")
    whole = documents.select(others, "text")
    return whole.mapInArrow(_collapse, StructType([whole.schema["document"], StructField("runs", RUNS),
                                                   StructField("collapsed", StringType())]))


def run_digests(documents: DataFrame) -> DataFrame:
    """For each of (doc_id, text) the number of runs, the longest one and digests to compare results by.

    The longest run is the first one if several are equally long, then that with
    the shortest period. exponent_milli is how often it repeats, in thousandths.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    found = (collapse_runs(documents.select("doc_id", "text"))
             .select("document.doc_id", "runs", "collapsed", longest.alias("longest"), lines.alias("lines")))
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        length.alias("length"), period.alias("period"), F.expr("1000 * longest.length DIV -longest.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join("lines", "\n"), F.when(F.size("lines") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
