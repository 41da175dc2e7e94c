from collections import Counter, defaultdict
import random
import re

from orderlens.llm.phrases import chunk_dictionary, mine_phrases, top_phrases


def phrases_by_counting(rows, least=10):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = [word for word in re.split(r"[ \t]+", piece) if word]
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, times in counts.items():
        candidates = {phrase: a for phrase, a in times.items() if len(phrase) > 1 and a >= least}
        n = sum(a for phrase, a in times.items() if len(phrase) == 1)
        covered = Counter()
        for phrase, a in candidates.items():
            if len(phrase) == 3:
                for part in (phrase[:2], phrase[1:]):
                    covered[part] = max(covered[part], a)
        for phrase, a in candidates.items():
            cuts = [(1_000_000 * a * a // (times[phrase[:k]] * times[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            if 100 * covered[phrase] < 50 * a:
                found.add((lang, " ".join(phrase), a, times[phrase[:k]], times[phrase[k:]], n, score))
    return found


def mined(rows, **options):
    found = [tuple(row) for row in mine_phrases(rows, **options).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_same_phrases_as_counting_all(rows_of):
    rng = random.Random(4)  # texts made up for this test
    vocabulary = [f"w{i}" for i in range(12)] + ["Été", "x\u00a0y", "\u2028", "\x1c"]
    passage = " ".join(rng.choices(vocabulary, k=90))
    texts = []
    for i in range(200):
        words = rng.choices(vocabulary, k=rng.choice([0, 1, 2, 3, 60]))
        text = "".join(word + rng.choice([" ", " ", " ", "\t", ", ", ".", "\n", " \x0b"]) for word in words)
        texts.append((rng.choice(["en", "de", None]), rng.choice([text, text + passage, passage.upper(), "a a a a a"])))
    rows = rows_of([(i, text, lang) for i, (lang, text) in enumerate(texts)])
    expected = phrases_by_counting(texts)
    assert len(expected) > 300 and mined(rows) == expected
    assert mined(rows, filter_bits=15) == expected


def test_equal_passages_share_chunks(rows_of):
    passage = " ".join(f"word{i}" for i in range(600))  # made up
    rows = rows_of([(i, f"start{i} {passage} end{i}", "en") for i in range(50)])
    chunks = chunk_dictionary(rows).collect()
    assert sum(row["times"] for row in chunks) > 500 and len(chunks) < 150


def test_whole_table(spark, data_dir):
    folder = f"{data_dir}/odd"
    texts = [(row["lang"], row["text"]) for row in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    expected = []
    for lang in {lang or "und" for lang, _ in texts}:
        own = [row for row in phrases_by_counting(texts) if row[0] == lang]
        own.sort(key=lambda row: (-row[6], -row[2], row[1].encode()))
        expected += [(lang, rank, *row[1:]) for rank, row in enumerate(own[:2000], 1)]
    assert sorted(map(tuple, top_phrases(spark, folder).collect())) == sorted(expected)


def test_odd_rows(odd_rows):
    assert {row["lang"] for row in mine_phrases(odd_rows).collect()} <= {"und", "en"}
    assert mine_phrases(odd_rows.limit(0)).count() == 0
