"""Every stage of the document pipeline on small tables with odd rows."""

import hashlib
import random

import corpus_pipeline as P
from test_language import WORDS

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string"


def line(rng, lang, n):
    return " ".join(rng.choices(WORDS[lang], k=n)) + f" k{rng.randrange(10**9)}"


def tables(spark, folder):
    """Documents with a near copy, a benchmark passage, a very short benchmark item's word, and texts without words."""
    rng = random.Random(3)
    texts = [line(rng, lang, 80) for lang in ("en", "de") for _ in range(60)]
    passage = line(rng, "en", 15)
    texts += [texts[0] + " the", texts[1], f"{texts[2][:150]} {passage} {line(rng, 'en', 40)}", None, "", "12 34", "".join(rng.choices("qxzjkvw ", k=500))]
    rows = [(i, t, None if i % 5 == 4 else "en" if i < 60 else "de", "s", 1, "n") for i, t in enumerate(texts)]
    rows = [r if r[0] < 120 else (*r[:2], None, *r[3:]) for r in rows]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, "the"), (3, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return texts


def test_every_stage(spark, scratch):
    texts = tables(spark, scratch)
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in P.STAGES:
        docs = stage(spark, docs, scratch)
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    language, near, benchmark, tokens = kept
    assert not language & {123, 124, 125, 126} and len(set(range(120)) - language) <= 2
    assert near == language - {120, 121}
    assert benchmark == near - {122} and tokens == benchmark


def test_whole_run_and_empty_tables(spark, scratch):
    texts = tables(spark, f"{scratch}/a")
    rows = P.run(spark, f"{scratch}/a").collect()
    assert rows and all(r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in rows)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/b/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/b/benchmark.parquet")
    assert P.run(spark, f"{scratch}/b").count() == 0
