"""Languages learned from labelled texts and recognised in held-out ones."""

import random

from courtline.llm.language import identify_language, learn_languages

# Made-up texts: random words of each language.
WORDS = {
    "en": "the of and to in is that for it was with his they this have from word but what some we can out other were all there when".split(),
    "de": "der die und das nicht von sie ist des sich mit dem dass er es ein ich auf so eine auch als an nach wie im für man aber aus".split(),
    "fr": "les des est que dans pour qui une sur pas avec son plus par mais nous comme était tout elle être deux même ces aussi leur bien".split(),
}


def texts(seed, n):
    rng = random.Random(seed)
    return [(i, " ".join(rng.choices(WORDS[lang], k=rng.randint(8, 300))), lang) for i, lang in enumerate(rng.choices(list(WORDS), k=n))]


def test_held_out_accuracy(spark):
    schema = "doc_id long, text string, lang string"
    odd = [(900, None, "en"), (901, "no label", None), (902, None, None)]
    learned = learn_languages(spark.createDataFrame(texts(1, 200) + odd, schema))
    assert [x.name for x in learned] == ["de", "en", "fr"]
    asked = texts(2, 300)
    rows = {r.doc.doc_id: r.found for r in identify_language(spark.createDataFrame(asked, schema), learned, ["doc_id"]).collect()}
    assert sum(rows[i].lang == lang for i, _, lang in asked) >= 297
    assert sum(r.accepted for r in rows.values()) >= 297 and all(0 <= r.score <= 1 for r in rows.values())


def test_rare_language_is_learned(spark):
    schema = "doc_id long, text string, lang string"
    common = [(i, text, lang) for i, text, lang in texts(1, 6000) if lang != "fr"]
    rare = [x for x in texts(3, 20) if x[2] == "fr"][:3]
    learned = learn_languages(spark.createDataFrame(common + rare, schema))
    assert [x.name for x in learned] == ["de", "en", "fr"] and learned[2].share < 0.001
    asked = [x for x in texts(4, 60) if x[2] == "fr"]
    found = identify_language(spark.createDataFrame(asked, schema), learned, ["doc_id"]).select("found.lang").collect()
    assert {r.lang for r in found} == {"fr"}


def test_narrow_margins_are_rejected(spark):
    """Texts of two languages, of random letters and in a language that was not learned."""
    schema, rng = "doc_id long, text string, lang string", random.Random(5)
    known = [x for x in texts(1, 400) if x[2] != "fr"]
    learned = learn_languages(spark.createDataFrame(known, schema))
    part = lambda lang, n: " ".join(rng.choices(WORDS[lang], k=n))
    asked = {"clean": [part(rng.choice(["en", "de"]), 150) for _ in range(60)], "mixed": [f"{part('en', 300)} {part('de', 300)}" for _ in range(40)],
             "random": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=600)) for _ in range(40)], "unknown": [part("fr", 150) for _ in range(40)]}
    rows = [(i, text, kind) for kind, some in asked.items() for i, text in enumerate(some)]
    found = identify_language(spark.createDataFrame(rows, schema), learned, ["lang"]).collect()
    accepted = {kind: sum(r.found.accepted for r in found if r.doc.lang == kind) for kind in asked}
    assert accepted["clean"] >= 59 and accepted["mixed"] == accepted["random"] == 0 and accepted["unknown"] <= 2


def test_texts_without_evidence(spark):
    learned = learn_languages(spark.createDataFrame(texts(1, 200), "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, None), (2, ""), (3, "12 ... ½ _"), (4, "der die und das nicht von sie ist " * 20_000)], "doc_id long, text string")
    rows = {r.doc.doc_id: r.found for r in identify_language(asked, learned, ["doc_id"]).collect()}
    assert [rows[i].lang for i in (1, 2, 3, 4)] == ["und", "und", "und", "de"]
    assert [rows[i].accepted for i in (1, 2, 3, 4)] == [False, False, False, True]
    assert identify_language(asked.limit(0), learned, ["doc_id"]).count() == 0
    nothing = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert identify_language(asked, nothing, ["doc_id"]).filter("found.lang <> 'und'").count() == 0
