"""The operators applied to the standard tables.

Every job takes ``(spark, data_dir)``, reads whole tables named
``<name>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import byte_pairs, decontamination, language, language_model, licences, near_duplicates, quality_rules
from courtline.llm import ranked_search, sharding, token_alignment, url_policy, vector_search, warc
from courtline.llm.frames import stored
from courtline.session import checkpoint_root

# Rules for page addresses; the longest that fits decides.
URL_RULES = [url_policy.Rule("net/", "block"), url_policy.Rule("example.net/en/", "allow"),
             url_policy.Rule("example.com/de/", "block"), url_policy.Rule("org/fr/", "allow")]
SHARDS = [f"shard-{i:02d}" for i in range(32)]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _bucket(n: int) -> F.Column:
    """Documents dealt into ``n`` parts by the CRC-32 of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages of the benchmark, and of which items."""
    found = decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), ["doc_id"])
    return found.select("doc.doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files, read these back and report every capture."""
    path = f"{checkpoint_root(spark)}/archive-{spark.sql('SELECT uuid()').first()[0]}"
    warc.write_archives(_table(spark, data_dir, "pages"), path, date="2024-01-01T00:00:00Z")
    captures = stored(warc.assemble_captures(warc.read_archives(spark, path).drop("payload")).select(
        "capture_id", F.col("metadata.fields")["page_id"].cast("long").alias("page_id"), "response.payload_bytes",
        "response.payload_digest", F.col("response.type").alias("record_type"), F.col("response.refers_to").alias("original")), "captures")
    originals = captures.filter("record_type = 'response'").select(F.col("capture_id").alias("original"), F.col("page_id").alias("refers_to"))
    return captures.join(originals, "original", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth vector id."""
    vectors = vector_search.quantized(_table(spark, data_dir, "embeddings"))
    return vector_search.top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document to token ids, decode these again, and return digests of both."""
    ranks = byte_pairs.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_pairs.encode_texts(_table(spark, data_dir, "documents"), ranks, ["doc_id"], decode=True)
    return encoded.select("doc.doc_id", F.size("found.tokens").cast("long").alias("n_tokens"),
                          *byte_pairs.token_digests("found.tokens", "found.decoded"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the URL rules, its redirects and its canonical links."""
    pages = _table(spark, data_dir, "pages")
    return url_policy.judge_urls(pages, url_policy.page_links(pages), URL_RULES, ["page_id"])


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return licences.licence_notices(_table(spark, data_dir, "documents"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", _bucket(10) == 0)
    return language_model.score_texts(docs, ~F.col("held_out"), ["doc_id", "held_out"]).select(
        "doc.*", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, named by its smallest id."""
    found = near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), shingle=4, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to their shards and report where each one lies."""
    path = f"{checkpoint_root(spark)}/shards-{spark.sql('SELECT uuid()').first()[0]}"
    written = sharding.write_shards(_table(spark, data_dir, "documents"), path, ["doc_id"], SHARDS)
    return written.select("row.doc_id", "shard", F.octet_length("row.text").cast("long").alias("n_bytes"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", _bucket(3) == 1)
    learned = language.learn_languages(docs.filter("NOT coalesce(held_out, false)"))
    return language.identify_language(docs, learned, ["doc_id", "held_out"]).select(
        "doc.*", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.ranked_search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, how a byte-level and a piece tokenizer's tokens lie over each other."""
    byte_level, pieces = (token_alignment.read_file(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))
                          for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = token_alignment.align_tokens(_table(spark, data_dir, "documents"), byte_level, pieces, ["doc_id"])
    return found.select("doc.doc_id", *found.columns[1:])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, the rules that it breaks, and whether to keep it."""
    found = quality_rules.judge_quality(_table(spark, data_dir, "documents"), ["doc_id"])
    return found.select("doc.doc_id", "found.n_words", "found.word_chars", "found.n_symbols", "found.n_dup_lines", "found.n_repeat_words",
                        "base_failed", "kept", "broken")
