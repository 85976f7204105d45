"""Quality measures and verdicts against plain Python."""

import random
import re
from collections import Counter

from courtline.llm.quality_rules import RULES, STOP_WORDS, Rule, judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(5)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_lines": len(lines), "n_repeat_words": len(repeated)}


def made_up():
    """Random lines with repeated words, runs and lines."""
    rng = random.Random(11)
    words = ["a", "b", "the", "é", "😀", "x*y", "#1", "<p>", "\x1c", "\xa0z", "&&&"]
    texts = []
    for _ in range(200):
        lines = ["".join(w + rng.choice([" ", "  ", "\t", "\r"]) for w in rng.choices(words, k=rng.randint(0, 12))) for _ in range(4)]
        texts.append("\n".join(rng.choices(lines, k=rng.randint(0, 8))))
    return texts + [None, "", " \n\t", "a a a a a", "a a a a a a", "a\nA\na\n a", "x " * 300_000]


def test_counts_equal_plain_python(spark):
    texts = made_up()
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, found int").repartition(3)
    rows = judge_quality(table, ["doc_id", "found"]).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain(texts[r.doc.doc_id])
        assert {k: r.found[k] for k in want} == want
        assert r.base_failed == (want["n_words"] < 10 or 100 * want["n_repeat_words"] > 20 * want["n_words"])
        assert r.kept == (not r.base_failed and not r.broken)


def test_every_rule_decides(spark):
    good = "It was the best of times for all of us, and this is how it went on that day."
    bad = {"word length": " ".join(f"{w}{'x' * 30}{i}" for i, w in enumerate("the of and to in is that for it was".split())) + " the",
           "symbols": good.replace(",", " ***"), "stop words": "one two three four five six seven eight nine ten eleven",
           "words with letters": "the of " + " ".join(map(str, range(20))), "repeated lines": f"{good}\n" + "so\n" * 6,
           "bullet lines": "\n".join(f"- the item {i}" for i in range(9)), "cut lines": "\n".join(f"it was the time {i} ..." for i in range(5))}
    assert set(bad) == {r.name for r in RULES}
    rows = judge_quality(spark.createDataFrame([("good", good), *bad.items()], "doc_id string, text string"), ["doc_id"]).collect()
    for r in rows:
        assert r.kept and not r.broken if r.doc.doc_id == "good" else r.doc.doc_id in r.broken


def test_own_rules_and_empty_table(spark):
    table = spark.createDataFrame([(1, "the " + " ".join(f"w{i}" for i in range(20)))], "doc_id long, text string")
    assert judge_quality(table, ["doc_id"], rules=[Rule("long", "n_words", None, least=22)]).first().broken == ["long"]
    assert judge_quality(table, ["doc_id"], rules=[]).first().kept
    assert judge_quality(table.limit(0), ["doc_id"]).count() == 0
    assert len(STOP_WORDS) > 50
