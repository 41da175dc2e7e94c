import re

import pyarrow as pa

from orderlens.llm.exact_duplicates import _merge_bucket, drop_copies, exact_copies, link_copies


def as_rows(found):
    return {row["document"]["doc_id"]: (row["keep_id"], row["group_size"], row["kept"]) for row in found.collect()}


def test_longest_then_smallest_stays(rows_of):
    documents = rows_of([(5, "a b"), (3, "ab"), (4, " a b"), (2, "a b "), (9, "ba"), (7, None), (8, " \n")])
    assert as_rows(link_copies(documents)) == {
        5: (2, 4, False), 3: (2, 4, False), 4: (2, 4, False), 2: (2, 4, True), 9: (9, 1, True),
        7: (8, 2, False), 8: (8, 2, True)}


def test_small_tables_spill_and_find_the_same(rows_of):
    documents = rows_of([(i, f"text {i % 7} " * 30) for i in range(60)]).repartition(3)
    found = as_rows(link_copies(documents, table_bytes=500))
    assert found == {i: (i % 7, len(range(i % 7, 60, 7)), i < 7) for i in range(60)}


def test_merging_part_of_a_batch():
    texts = [f"text {i % 20} " * 40 for i in range(50)]
    batch = pa.RecordBatch.from_pydict({"local_group": list(range(50)), "digest": [text.encode()[:16] for text in texts],
                                        "text": texts}).slice(7)
    rows = [row for found in _merge_bucket(2000)([batch]) for row in found.to_pylist()]
    assert [row["local_group"] for row in rows] == list(range(7, 50))
    for row in rows:
        assert row["text"] == (texts[row["local_group"]] if row["text_group"] is None else None)
    assert 0 < sum(row["text"] is None for row in rows) < 43


def test_odd_rows_keep_one_of_equal_rows(odd_rows):
    kept = drop_copies(odd_rows)
    assert kept.columns == odd_rows.columns
    assert sorted((row["doc_id"] or 0) for row in kept.collect()) == [0, 3, 4, 5, 7, 8]
    assert drop_copies(odd_rows.limit(0)).count() == 0


def test_whole_table_against_plain_grouping(spark, data_dir):
    folder = f"{data_dir}/odd"
    texts = {row["doc_id"]: row["text"] or "" for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append(doc_id)
    expected = {doc_id: (min(ids, key=lambda i: (-len(texts[i]), i)), len(ids)) for ids in groups.values() for doc_id in ids}
    assert {row["doc_id"]: (row["keep_id"], row["group_size"]) for row in exact_copies(spark, folder).collect()} == expected
