from collections import defaultdict

import corpus_pipeline


def test_whole_pipeline(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    documents = {row["doc_id"]: row for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    pieces = corpus_pipeline.run(spark, folder).collect()
    sequences, tokens = defaultdict(list), defaultdict(int)
    for piece in pieces:
        assert len(piece["ids"]) == 4 * piece["length"] > 0
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
        tokens[piece["doc_id"]] += piece["length"]
    for parts in sequences.values():
        assert sum(length for _, length in parts) <= 1024
        assert all(a + length == b for (a, length), (b, _) in zip(sorted(parts), sorted(parts)[1:]))
    whole = {piece["doc_id"]: piece["doc_tokens"] for piece in pieces}
    assert set(whole) <= set(documents) and all(tokens[i] % whole[i] == 0 and tokens[i] <= 3 * whole[i] for i in whole)
    texts = ["".join((documents[i]["text"] or "").split()) for i in whole]
    assert len(texts) == len(set(texts)) > len(documents) / 4
