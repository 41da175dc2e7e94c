import random

import corpus_pipeline
from orderlens.llm.near_duplicates import (BANDS, BATCH, MISS, ROWS, document_groups, drop_near_duplicates, least_matches,
                                           near_duplicate_groups)


def shingles(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_comparing_all(texts):
    numbers = {}
    sets = {doc_id: {numbers.setdefault(shingle, len(numbers)) for shingle in shingles(text)}
            for doc_id, text in texts.items()}
    group = {doc_id: doc_id for doc_id in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {doc_id: new if of == old else of for doc_id, of in group.items()}
    return group, {doc_id: len(found) for doc_id, found in sets.items()}


def compared(found):
    rows = found.collect()
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in rows)
    return {row["doc_id"]: row["component_id"] for row in rows}, {row["doc_id"]: row["n_shingles"] for row in rows}


def test_same_groups_as_comparing_all(rows_of):
    rng = random.Random(3)  # texts made up for this test
    texts = {}
    for family in range(12):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.choice([8, 40, 150]))]
        for _ in range(8):
            own = list(words)
            for _ in range(rng.randrange(3)):
                own[rng.randrange(len(own))] = f"x{rng.randrange(900)}"
            texts[len(texts)] = (" " if rng.random() < 0.5 else "\n").join(own).upper()
    texts |= {200: None, 201: "", 202: "one two", 203: "ONE  two", 204: "one two three"}
    assert compared(near_duplicate_groups(rows_of(list(texts.items())))) == groups_by_comparing_all(texts)


def many_variants():
    rng = random.Random(5)  # texts made up for this test
    words, texts = [f"w{i}" for i in range(140)], []
    for family in range(600):
        places = rng.sample(range(4, 136, 5), 4)  # a word in five, so that each change replaces five shingles
        for changed in (places[:2], places):
            texts.append(" ".join(f"x{i}-{family}" if i in changed else word for i, word in enumerate(words)))
    return dict(enumerate(texts))


def test_similar_texts_meet_among_many_variants(rows_of):
    texts = many_variants()
    assert compared(near_duplicate_groups(rows_of(list(texts.items())))) == groups_by_comparing_all(texts)


def test_whole_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = {row["doc_id"]: row["text"] for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert compared(document_groups(spark, folder)) == groups_by_comparing_all(texts)


def test_odd_rows(odd_rows):
    kept = drop_near_duplicates(odd_rows)
    assert kept.columns == odd_rows.columns
    assert sorted((row["doc_id"] or 0) for row in kept.collect()) == [0, 1, 2, 3, 4, 5, 7, 8]
    assert drop_near_duplicates(odd_rows.limit(0)).count() == 0


def chance_of_loss(similarity):
    """Of a pair whose signatures match with this chance at each value, to be dropped while they are compared."""
    alive, lost = {0: 1.0}, 0.0
    for compared in range(1, BANDS * ROWS + 1):
        alive = {m: alive.get(m, 0) * (1 - similarity) + alive.get(m - 1, 0) * similarity for m in range(compared + 1)}
        if compared % BATCH == 0:
            needed = least_matches(compared, similarity, MISS)
            lost += sum(chance for m, chance in alive.items() if m < needed)
            alive = {m: chance for m, chance in alive.items() if m >= needed}
    return lost


def test_pruning_loses_hardly_any_pair():
    assert least_matches(125, 0.85, MISS) > 0.6 * 125
    for similarity in (0.80, 0.85):
        assert chance_of_loss(similarity) < 1e-5


def test_corpus_has_no_near_copies_from_80_percent(spark, rows_of):
    words = [f"w{i}" for i in range(104)]  # 100 shingles; a changed word in the middle replaces 5 of them
    texts = [" ".join(words), " ".join("x" if i in (20, 60) else word for i, word in enumerate(words))]
    rows = rows_of(list(enumerate(texts)))
    near = shingles(texts[0]), shingles(texts[1])
    assert 0.80 <= len(near[0] & near[1]) / len(near[0] | near[1]) < 0.85
    assert [row["doc_id"] for row in corpus_pipeline.without_near_copies(spark, rows, "").collect()] == [0]
    assert drop_near_duplicates(rows).count() == 2
