"""Shared benchmark passages against a plain search over word lists."""

import random
import re

from courtline.llm.decontamination import contamination

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(text, items):
    doc, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        n = min(10, len(item))
        windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1):
            if tuple(doc[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(name))
    return len(doc), len(hit), sorted(found)


def test_matches_plain_search(spark):
    rng = random.Random(3)
    vocabulary = ["ab", "Cd", "é", "中文", "x1", "the", "of"]  # few words, so that windows repeat
    line = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, line(rng.choice([1, 4, 9, 10, 11, 30]))) for i in range(12)]
    items = [(i, t) for i, t in items if len(words(t)) > 3] + [(90, None), (91, " .,! "), (92, items[0][1]), (5, items[5][1])]
    docs = []
    for i in range(60):
        passage = rng.choice(items)[1] or ""
        docs.append((i, f"{line(rng.randint(0, 60))}, {passage.upper() if i % 4 else passage} {line(5)}"))
    docs += [(60, None), (61, ""), (62, "!!"), (62, "!!"), (None, items[1][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = sorted((str(i), *expected(t, items)) for i, t in docs)
    for block_words in (1_000_000, 40):
        rows = contamination(table, bench, ["doc_id"], block_words=block_words).collect()
        got = sorted((str(r.doc.doc_id), r.found.n_words, r.found.n_hit, r.found["items"]) for r in rows)
        assert got == want
        assert all(sum(s.stop - s.start for s in r.found.spans) == r.found.n_hit for r in rows)


def test_passages_end_with_their_text(spark):
    half = " ".join(f"w{i}" for i in range(5))
    docs = spark.createDataFrame([(1, half), (2, half)], "doc_id long, text string").coalesce(1)
    bench = spark.createDataFrame([(1, f"{half} {half}")], "item_id long, text string")
    assert [r.found.n_hit for r in contamination(docs, bench, ["doc_id"]).collect()] == [0, 0]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = contamination(docs, empty, ["doc_id"]).first()
    assert (row.found.n_words, row.found.n_hit, row.found["items"]) == (2, 0, [])
    assert contamination(docs.limit(0), empty, ["doc_id"]).count() == 0
