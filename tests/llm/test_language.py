from collections import Counter

import numpy as np
import pandas as pd
import pytest

from orderlens.llm.language import LetterModel, document_languages, hashes, identify_languages, learn_languages


def test_held_out_documents_get_their_language(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    rows = found.where("held_out AND lang IS NOT NULL").select("lang", "lang_pred", "accepted").collect()
    assert np.mean([row["lang"] == row["lang_pred"] for row in rows]) > 0.98
    assert np.mean([row["accepted"] for row in rows]) > 0.9


def test_odd_rows(spark, odd_rows):
    models = learn_languages(odd_rows)
    found = {row["doc_id"]: row for row in
             identify_languages(odd_rows, models).select("document.doc_id", "lang_pred", "score").collect()}
    assert {i for i, row in found.items() if row["lang_pred"] == "und"} == {1, 2, 3}
    assert all(0 <= row["score"] <= 1 for row in found.values())
    nothing = identify_languages(odd_rows, learn_languages(odd_rows.limit(0)))
    assert {row["lang_pred"] for row in nothing.collect()} == {"und"}


def test_rare_language_is_accepted_in_a_large_table(spark, scratch):
    rare = "(2, 3, 8)"  # texts made up for this test; three of 100,000 are in another language
    spark.range(100_000).selectExpr(
        "id AS doc_id", f"IF(id IN {rare}, 'der hund schläft', 'a cat sits here') AS text",
        f"IF(id IN {rare}, 'de', 'en') AS lang").write.parquet(f"{scratch}/documents.parquet")
    rows = document_languages(spark, scratch).where("lang_pred = 'de'").collect()
    assert {row["doc_id"] for row in rows} == {2, 3, 8} and all(row["accepted"] for row in rows)


def test_chances_of_all_next_characters_add_up():
    texts = "   abra cadabra bar "
    grams = pd.Series([texts[i:i + 4] for i in range(len(texts) - 3)]).value_counts()
    model = LetterModel(grams)
    letters = sorted({gram[-1] for gram in grams.index})
    for context in ("   ", "abr", "dab", "xyz"):
        total = 0.0
        for letter in letters:
            codes = np.array([ord(c) for c in context + letter], np.uint32)
            total += np.exp(model.log_chances(hashes(codes), np.array([3])))[0]
        assert total == pytest.approx(1, abs=0.15) and total <= 1 + 1e-9


def test_parts_of_the_models_give_the_same_result(spark, rows_of):
    texts = ["a cat sat on the mat", "the dog ran to the man", "der hund lief zu dem mann", "eine katze saß da",
             "кошка сидит на окне", "собака бежит домой"] * 5  # made up for this test
    rows = rows_of([(i, text, ("en", "de", "ru")[i % 6 // 2]) for i, text in enumerate(texts)])
    whole, cut = learn_languages(rows), learn_languages(rows, part_grams=20)
    assert set(whole.parts["part"]) == {0} and len(set(cut.parts["part"])) > 4
    found = [{row["doc_id"]: tuple(row)[1:] for row in identify_languages(rows, models).select(
        "document.doc_id", "lang_pred", "score", "cross_entropy").collect()} for models in (whole, cut)]
    for i, row in found[0].items():
        assert row[0] == ("en", "de", "ru")[i % 6 // 2] == found[1][i][0]
        assert row[1:] == pytest.approx(found[1][i][1:])


def test_model_agrees_with_plainly_computed_chances():
    text = "   abra cadabra bar barca "
    grams = Counter(text[i:i + 4] for i in range(len(text) - 3))
    levels = [grams]
    for _ in range(3):
        levels.append(Counter(gram[1:] for gram in levels[-1]))

    def chance(context, letter):
        counts = levels[3 - len(context)]
        below = chance(context[1:], letter) if context else 1 / (len(levels[3]) + 1)
        after = {gram: times for gram, times in counts.items() if gram[:-1] == context}
        total = sum(after.values())
        if not total:
            return below
        return max(after.get(context + letter, 0) - 0.75, 0) / total + 0.75 * len(after) / total * below

    model = LetterModel(pd.Series(grams))
    for word in ("abra", "cad ", "  ba", "rabc", "barr", "dara"):
        found = model.log_chances(hashes(np.array([ord(c) for c in word], np.uint32)), np.array([3]))[0]
        assert np.exp(found) == pytest.approx(chance(word[:3], word[3]))
