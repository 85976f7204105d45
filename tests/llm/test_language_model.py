"""Scores against a plain backoff model with dictionaries of counts."""

import math
import random
from collections import Counter

import pytest

from courtline.llm import language_model as M

SCHEMA = "doc_id long, text string, learn boolean"


def words(text):
    return [*(text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).split(), "</s>"]


def expected(rows):
    """(tokens, known, base score, score) of every row; probabilities by the recursive formula."""
    count = Counter()
    for _, text, learn in rows:
        w = words(text)
        count.update(tuple(w[i:i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1) if learn)
    tokens = sum(n for g, n in count.items() if len(g) == 1)
    distinct = sum(len(g) == 1 for g in count)

    def p(history, w):
        if not history:
            return (count[w,] + 0.1) / (tokens + 0.1 * (distinct + 1))
        return (count[(*history, w)] + M.PRIOR * p(history[1:], w)) / (count[history] + M.PRIOR)

    out = []
    for _, text, _ in rows:
        w = words(text)
        out.append((len(w), sum((x,) in count for x in w), sum(math.log10(p((), x)) for x in w),
                    sum(math.log10(p(tuple(w[max(0, i - 2):i]), x)) for i, x in enumerate(w))))
    return tokens, out, p, {g[0] for g in count if len(g) == 1}


def made_up():
    """Random sentences of few words, a long text, repeated rows and texts without words."""
    rng = random.Random(9)
    line = lambda n: " ".join(rng.choices(["the", "The", "cat", "é", "sat", "on", "a", *[f"w{i}" for i in range(40)]], k=n))
    texts = [line(rng.randint(0, 30)) for _ in range(150)] + [line(20_000), None, "", " \t", "unseen words", "the cat sat", "the cat sat"]
    return [(i, t, None if i % 11 == 5 else i % 10 != 0) for i, t in enumerate(texts)]


def test_same_as_a_plain_backoff_model(spark):
    rows = made_up()
    tokens, want, p, vocabulary = expected(rows)
    table = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("doc_id", "chunk")
    found = M.score_texts(table, "learn", ["chunk", "learn"]).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.train_tokens == tokens
        assert (r.n_tokens, r.n_known, r.base_score, r.score) == pytest.approx(want[r.doc.chunk], rel=1e-9)
    for history in ((), ("the",), ("the", "cat"), ("never", "seen")):
        assert sum(p(history, w) for w in vocabulary) + p(history, "not in any text") == pytest.approx(1)


def test_word_order_matters(spark):
    rows = [(i, "the cat sat on the mat", True) for i in range(5)] + [(9, "mat the on sat cat the", False)]
    found = {r.doc.doc_id: r for r in M.score_texts(spark.createDataFrame(rows, SCHEMA), "learn", ["doc_id"]).collect()}
    assert found[0].score > found[9].score + 1 and found[0].base_score == pytest.approx(found[9].base_score)


def test_empty_tables(spark):
    table = spark.createDataFrame([(1, "a b", False)], SCHEMA)
    row = M.score_texts(table, "learn", ["doc_id"]).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.score == row.base_score == 0
    assert M.score_texts(table.limit(0), "learn", ["doc_id"]).count() == 0
