import hashlib
import random
import time

import numpy as np

from orderlens.llm.periodic_runs import collapse_runs, find_runs, inverse_transform, repetitions, run_digests, transform


def runs_by_comparing_all(words):
    """Start, length and period of every run, from each period's stretches of equal words."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(12, 2 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed(words, runs):
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in repeated)


def made_up_texts(rng, count):
    """Random words in which passages repeat, also inside each other and with flaws."""
    for _ in range(count):
        vocabulary = [f"w{i}" for i in range(rng.choice([1, 2, 3, 50]))]
        words = []
        while len(words) < rng.choice([0, 5, 12, 13, 60, 300]):
            passage = rng.choices(vocabulary, k=rng.choice([1, 2, 3, 6, 7, 14, 15, 31, 40]))
            words += (passage * rng.choice([1, 2, 3, 9]))[:rng.randrange(1, 200)]
        yield words


def test_same_runs_as_comparing_all(rows_of):
    texts = dict(enumerate(made_up_texts(random.Random(8), 300)))
    found = collapse_runs(rows_of([(i, " \n".join(words)) for i, words in texts.items()])).collect()
    assert len(found) == 300
    for row in found:
        words = texts[row["document"]["doc_id"]]
        assert [tuple(run) for run in row["runs"]] == runs_by_comparing_all(words)
        assert row["collapsed"] == collapsed(words, row["runs"])


def test_transform_gives_exact_products():
    rng = np.random.default_rng(1)
    a, b = rng.integers(998244353, size=(2, 3, 64), dtype=np.uint64)
    assert (inverse_transform(transform(a)) == a).all()
    product = inverse_transform(transform(a) * transform(b) % np.uint64(998244353))
    assert product[1, 5] == sum(int(a[1, i]) * int(b[1, (5 - i) % 64]) for i in range(64)) % 998244353


def test_repetitions_of_blocks():
    values = np.array([3, 1, 4, 1, 5, 9, 2, 6] * 5, np.uint64)
    starts, distances = repetitions(values, np.array([0, 8, 24]), 4, 7, 15)
    assert list(zip(starts, distances)) == [(0, 8), (8, 8), (24, 8)]


def test_long_texts_of_few_words_take_little_time():
    same = np.zeros(300_000, np.int64)
    almost = same.copy()
    almost[150_000] = 1
    began = time.time()
    assert find_runs(same, np.array([300_000])).tolist() == [[0, 300_000, 1]]
    assert find_runs(almost, np.array([300_000])).tolist() == [[0, 150_000, 1], [150_001, 300_000, 1]]
    assert time.time() - began < 60


def test_digests(rows_of, odd_rows):
    words = "a b c".split() * 5 + ["d"]
    rows = {row["doc_id"]: row for row in run_digests(rows_of([(1, " ".join(words)), (2, None)])).collect()}
    assert tuple(rows[1])[1:6] == (1, 0, 15, 3, 5000)
    assert rows[1]["runs_sha256"] == hashlib.sha256(b"0,15,3\n").hexdigest()
    assert rows[1]["collapsed_sha256"] == hashlib.sha256(b"a b c d").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(rows[2])[1:] == (0, None, None, None, None, empty, empty)
    assert run_digests(odd_rows).count() == odd_rows.count()
    assert run_digests(odd_rows.limit(0)).count() == 0
