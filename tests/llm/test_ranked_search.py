"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

from courtline.llm.ranked_search import ranked_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    documents, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(w for _, c in counts for w in c)
    asked = {}
    for i, t in items:
        if i is not None and terms(t):
            asked.setdefault(i, set()).update(terms(t))
    out = []
    for item, query in asked.items():
        scores = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * documents // length
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in query & c.keys())
            scores += [(-score, doc)] * (score > 0)
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_same_as_scoring_everything(spark):
    rng = random.Random(2)
    common, rare = ["the", "Of", "é", "x1", "中文"], [f"w{i}" for i in range(300)]
    line = lambda n: " ".join(rng.choices(common, k=n) + rng.choices(rare, k=n // 3))
    docs = [(i, line(rng.choice([1, 5, 40, 300]))) for i in range(5000)]
    docs += [(6000, None), (6001, ""), (6002, "?!"), (6003, docs[7][1]), (6004, docs[7][1]), (6004, docs[7][1]), (None, docs[7][1])]
    items = [(i, line(rng.choice([3, 12, 60]))) for i in range(12)] + [(20, None), (21, ".."), (22, "unseen"), (3, "THE w1"), (None, "the"), (23, docs[7][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumnRenamed("text", "score").repartition(2)
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = expected(docs, items, 10)
    for block_terms in (500_000, 60):
        got = ranked_search(table, bench, text="score", block_terms=block_terms)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect())) == want


def test_empty_tables_and_long_text(spark):
    docs = spark.createDataFrame([(1, "the cat " * 400_000), (2, "cat")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "cat"), ("b", "the")], "item_id string, text string")
    assert ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search(docs, items.limit(0)).count() == 0
    assert [(r.item_id, r.doc_id) for r in ranked_search(docs, items).orderBy("item_id", "rank").collect()] == [("a", 1), ("a", 2), ("b", 1)]
