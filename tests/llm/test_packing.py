import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from orderlens.llm.packing import pack_documents, packed_documents, window_starts
from orderlens.llm.tokens import FILE, tokenizer_definition, word_tokenizer


def plain_tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILE))
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_ids_are_those_of_whole_texts():
    texts = ["", "a", " a", "a  b", "a b ", "a\n b", "x  y", "x  y", "the <|endoftext|> of", None, "don't 's we 'll",
             "a\t\tb c\n\n d", "日本語 テキスト 😀 x", "\n", "a\x85 b", "a \x1cb", ".\n\n x", "a​ b", "  a   b"]
    ids, starts = word_tokenizer(tokenizer_definition()).encode_all(pa.array(texts))
    plain = plain_tokenizer()
    for text, a, b in zip(texts, starts, starts[1:]):
        assert ids[a:b].tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_cuts_cost_least():
    rng = np.random.default_rng(1)
    for _ in range(50):
        places = np.unique(np.append(rng.integers(0, 60, 30), [0, 60]))
        while np.diff(places).max() > 10:
            places = np.union1d(places, places + 5)
            places = places[places <= 60]
        prices = rng.integers(0, 4, len(places)).astype(float)
        best = {0: 0.0}
        for i in range(1, len(places)):
            best[i] = min(best[j] + 10 - (places[i] - places[j]) + prices[i] for j in range(i) if places[i] - places[j] <= 10)
        found = window_starts(places, prices, 10)
        cost = sum(10 - (b - a) + prices[np.searchsorted(places, b)] for a, b in zip(found, found[1:]))
        assert cost == min(best[i] for i in range(len(places) - 1) if places[-1] - places[i] <= 10)


def check_pieces(pieces, texts):
    plain, sequences, seen = plain_tokenizer(), {}, {}
    for piece in sorted(pieces, key=lambda piece: (str(piece["doc_id"]), piece["start"])):
        ids = np.array(plain.encode(texts[piece["doc_id"]] or "", add_special_tokens=False).ids + [0], "<u4")
        part = ids[piece["start"]:piece["start"] + piece["length"]]
        assert piece["doc_tokens"] == len(ids) and piece["ids_crc32"] == zlib.crc32(part.tobytes())
        assert piece["start"] == seen.get(piece["doc_id"], 0)
        seen[piece["doc_id"]] = piece["start"] + piece["length"]
        sequences.setdefault(piece["sequence_id"], []).append((piece["offset"], piece["length"]))
    assert seen.keys() == texts.keys()
    lengths = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        lengths.append(at)
    assert max(lengths) <= 1024
    padding = sum(0 if length & (length - 1) == 0 else 1024 - length for length in lengths)
    assert padding < 0.01 * sum(lengths)


def test_every_id_is_packed_once(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = {row["doc_id"]: row["text"] for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    check_pieces(packed_documents(spark, folder).collect(), texts)


def test_odd_rows(odd_rows):
    found = pack_documents(odd_rows).select("document.doc_id", "doc_tokens", "length").collect()
    assert {row["doc_id"] for row in found} == {None, *range(1, 9)}
    assert sum(row["length"] for row in found if row["doc_id"] in (1, 2)) == 2
    assert pack_documents(odd_rows.limit(0)).count() == 0
