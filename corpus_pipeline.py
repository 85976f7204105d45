"""Prepare ``documents`` for training: language, near duplicates, benchmark passages, tokens.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps
with all their columns; the last one returns token ids.  A stage reads what
the one before has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.byte_pairs import encode_texts, read_ranks, token_digests
from courtline.llm.decontamination import WINDOW, contamination
from courtline.llm.frames import stored
from courtline.llm.language import identify_language, learn_languages
from courtline.llm.near_duplicates import drop_near_duplicates

# A word of a benchmark item: digits, letters and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is clear; those without letters, mixed ones and those with a narrow margin go.

    Null and empty texts have no letters.  Repeated documents are judged alike.
    """
    found = identify_language(docs, learn_languages(docs), docs.columns)
    return found.filter("found.accepted").select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates: that with the smallest id.

    Documents without words are duplicates only of rows with the same id and text.
    """
    return drop_near_duplicates(docs)


def keep_clear_of_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage of ten words or more with the benchmark.

    Shorter items, which may be a word or a common phrase, decide nothing.
    Documents without words are kept, as all are if the benchmark is empty.
    """
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").filter(F.regexp_count("text", F.lit(WORD)) >= WINDOW)
    found = contamination(docs, items, docs.columns)
    return found.filter("found.n_hit = 0").select("doc.*")


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with digests that prove the round trip.

    Null and empty texts have no tokens.
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = encode_texts(docs, ranks, ["doc_id"], decode=True)
    return encoded.select("doc.doc_id", "found.tokens", *token_digests("found.tokens", "found.decoded"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", keep_clear_of_benchmark),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each one's result written before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "stage")
    return docs
