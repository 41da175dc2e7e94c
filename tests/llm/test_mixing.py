from collections import Counter

import pytest

from orderlens.llm.mixing import mix_sources, mixed_sources


def test_sources_come_near_their_targets(rows_of):
    rows = [(i, "w " * (1 + i % 5), None, "abc"[i % 3] if i % 10 else None) for i in range(3000)]
    mixed = mix_sources(rows_of(rows)).groupBy("source", "doc_id", "text").count().collect()
    assert max(row["count"] for row in mixed) <= 3
    sizes = {}
    for _, text, _, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    taken = {}
    for row in mixed:
        taken[row["source"]] = taken.get(row["source"], 0) + row["count"] * len(row["text"].split())
    total = sum(sizes.values())
    # a, b, c and NULL weigh 5, 2, 1 and 5; NULL has a tenth of all rows and stops at three times its size
    full = 3 * sizes[None]
    shares = {"a": 5 / 8, "b": 2 / 8, "c": 1 / 8}
    assert taken[None] == pytest.approx(full, abs=15)
    for source, share in shares.items():
        assert taken[source] == pytest.approx((total - full) * share, abs=15)


def test_odd_rows(odd_rows):
    mixed = mix_sources(odd_rows)
    assert mixed.columns == odd_rows.columns
    assert {row["doc_id"] for row in mixed.collect()} <= {4, 5, 6, 7, 8, None}
    assert mix_sources(odd_rows.limit(0)).count() == 0
    assert mix_sources(odd_rows.where("doc_id < 4")).count() == 0


def test_whole_table(spark, data_dir):
    first, second = (sorted(map(tuple, mixed_sources(spark, f"{data_dir}/odd").collect())) for _ in range(2))
    assert first == second
    assert len(first) == 1000 and all(taken <= 3 * size for _, size, _, _, taken in first)


def test_sources_alternate_and_copies_lie_apart(rows_of):
    rows = rows_of([(i, "two words", "en", "abc"[i % 3]) for i in range(3000)])  # weights 5, 2 and 1
    mixed = [(row["doc_id"], row["source"]) for row in mix_sources(rows).collect()]
    whole = Counter(source for _, source in mixed)
    for start in range(0, 2500, 500):
        part = Counter(source for _, source in mixed[start:start + 500])
        assert all(abs(part[source] / 500 - whole[source] / len(mixed)) < 0.07 for source in "abc")
    last = {}
    for place, (doc_id, _) in enumerate(mixed):
        assert place - last.get(doc_id, -1000) > 500
        last[doc_id] = place
