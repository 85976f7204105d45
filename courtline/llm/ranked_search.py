"""Ranked lexical search: short lists term at a time, long lists document at a time.

Documents stay where they are.  Each task indexes its documents for the terms
of a block of queries.  For a query, the short posting lists are added up into
one list of partial scores.  This list then takes part, as one iterator with a
known highest score, in a walk over the documents that also reads the long
lists.  Long lists whose highest scores cannot lift a document into the best
``k`` are only looked up for documents that other lists brought forward, so
most of their entries are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.frames import annotate, stored, text_slices
from courtline.llm.words import ALPHANUMERIC, hash_words
from courtline.session import checkpoint_root

# Text indexed at once by a task.
INDEX_BYTES = 64 << 20
# A list with fewer than one in so many of the indexed documents is short.
SHORT = 32
# Documents taken together in the walk over the long lists.
STRIDE = 2048


@dataclass(frozen=True)
class Collection:
    """What scores depend on besides the document: counts of documents and terms, and the weight of every query term."""

    documents: int
    length: int
    terms: np.ndarray
    weights: np.ndarray

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        """Length norm of every document, in integers of any size."""
        distinct, back = np.unique(lengths, return_inverse=True)
        norm = [10 + 90 * n * self.documents // self.length if self.length else 10 for n in distinct.tolist()]
        return np.array(norm, np.int64)[back]


def _matches(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(terms in each text; text, term number and occurrences of every query term in it)."""
    words, first = hash_words(texts, ALPHANUMERIC)
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    hit = terms[at] == words
    row = np.repeat(np.arange(len(texts)), np.diff(first))[hit]
    key, n = np.unique(at[hit] * len(texts) + row, return_counts=True)
    return np.diff(first), key % len(texts), key // len(texts), n


def _collection(docs: DataFrame, terms: np.ndarray) -> Collection:
    """Count documents, terms, and the documents that hold each query term."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, documents, length = np.zeros(len(shared.value), np.int64), 0, 0
        for batch in batches:
            for _, texts in text_slices(batch, "text"):
                lengths, _, term, _ = _matches(texts, shared.value)
                holders += np.bincount(term, minlength=len(holders))
                documents, length = documents + int((lengths > 0).sum()), length + int(lengths.sum())
        used = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, [-1, -2])), pa.array(np.append(holders[used], [documents, length]))],
                                         ["term", "n"])

    found = dict(docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    documents = found.get(-1, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * found.get(i, 0) + 1))) for i in range(len(terms))]
    shared.unpersist()
    return Collection(documents, found.get(-2, 0), terms, np.array(weights, np.int64))


class _Index:
    """Posting lists (documents in order, and their scores) for a task's documents."""

    def __init__(self, parts: list[tuple], collection: Collection):
        self.ids = np.concatenate([p[0] for p in parts])
        norms = collection.norms(np.concatenate([p[1] for p in parts]))
        before = np.cumsum([0, *(len(p[0]) for p in parts)])
        doc = np.concatenate([p[2] + n for p, n in zip(parts, before)])
        term, count = (np.concatenate([p[i] for p in parts]) for i in (3, 4))
        order = np.argsort(term, kind="stable")
        self.doc, term, count = doc[order], term[order], count[order]
        self.score = collection.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * norms[self.doc]))
        self.start = np.searchsorted(term, np.arange(len(collection.terms) + 1))

    def lists(self, terms: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        return [(self.doc[a:b], self.score[a:b]) for a, b in zip(self.start[terms], self.start[terms + 1]) if b > a]


def _summed(lists: list[tuple[np.ndarray, np.ndarray]], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Short lists as one: every document with the sum of its scores."""
    total = np.zeros(n, np.int64)
    for doc, score in lists:
        total[doc] += score
    doc = np.flatnonzero(total)
    return doc, total[doc]


class _Best:
    """The k best documents of one query so far; equal scores go to the smaller id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """Score that a further document must reach."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            ids, scores = np.append(self.ids, ids[good]), np.append(self.scores, scores[good])
            order = np.lexsort((ids, -scores))[:self.k]
            self.ids, self.scores = ids[order], scores[order]


def _walk(index: _Index, lists: list[tuple[np.ndarray, np.ndarray]], best: _Best) -> None:
    """Offer ``best`` every document of the lists that can still be among the k best."""
    n = len(index.ids)
    short = [x for x in lists if len(x[0]) * SHORT < n]
    iterators = [x for x in [_summed(short, n), *(x for x in lists if len(x[0]) * SHORT >= n)] if len(x[0])]
    iterators.sort(key=lambda x: int(x[1].max()))
    reach = np.cumsum([0, *(int(x[1].max()) for x in iterators)])  # of all lists before
    for start in range(0, n, STRIDE):
        leading = int(np.searchsorted(reach[1:], best.least))  # lists before this one cannot lift a document alone
        total = np.zeros(min(STRIDE, n - start), np.int64)
        for doc, score in iterators[leading:]:
            a, b = np.searchsorted(doc, [start, start + STRIDE])
            total[doc[a:b] - start] += score[a:b]
        found = np.flatnonzero(total)
        total, found = total[found], found + start
        for i in range(leading - 1, -1, -1):
            near = total + reach[i + 1] >= best.least
            total, found = total[near], found[near]
            if not len(found):
                break
            doc, score = iterators[i]
            at = np.minimum(np.searchsorted(doc, found), len(doc) - 1)
            total = total + np.where(doc[at] == found, score[at], 0)
        best.add(index.ids[found], total)


def _search(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        collection, queries = shared.value
        best = [_Best(k) for _ in queries]

        def search(parts: list[tuple]) -> None:
            index = _Index(parts, collection)
            for terms, found in zip(queries, best):
                _walk(index, index.lists(terms), found)

        parts, size = [], 0
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                parts.append((part.column("doc_id").to_numpy(), *_matches(texts, collection.terms)))
                size += texts.nbytes
                if size >= INDEX_BYTES:
                    search(parts)
                    parts, size = [], 0
        if parts:
            search(parts)
        for i, found in enumerate(best):
            if len(found.ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found.ids), i)), pa.array(found.ids), pa.array(found.scores)],
                                                 ["query", "doc_id", "score"])
    return run


def _query_terms(items: DataFrame, item_id: str, item_text: str) -> DataFrame:
    """(item_id, terms): the distinct terms of every item, as hashes."""
    def start():
        def compute(texts: pa.Array) -> pa.StructArray:
            words, first = hash_words(texts, ALPHANUMERIC)
            return pa.StructArray.from_arrays([pa.ListArray.from_arrays(first.astype(np.int32), words.view(np.int64))], ["terms"])
        return compute

    named = items.select(F.col(f"`{item_id}`").alias("item_id"), F.col(f"`{item_text}`").alias("text")).filter("item_id IS NOT NULL")
    return (annotate(named, "text", ["item_id"], start, "terms array<long>").groupBy("doc.item_id")
            .agg(F.array_distinct(F.flatten(F.collect_list("found.terms"))).alias("terms")).filter("size(terms) > 0"))


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", block_terms: int = 500_000) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that match each item best.

    Terms are runs of digits, letters and non-ASCII characters, A-Z as a-z.  A
    document's score sums over the item's distinct terms their weight, which
    falls with the number of documents that hold the term, times an occurrence
    count that saturates and is damped in long documents; all in integers, so
    that results don't depend on how the documents are dealt out.

    Only scores above 0 count, and equal ones go to the smaller id.  Items of
    one id are one item; items without an id or a term have no result.  Null or
    empty texts match nothing, documents without an id take no part, and a
    repeated document counts each time.  Items are searched in blocks of about
    ``block_terms`` terms, so memory doesn't depend on their number.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text")).filter("doc_id IS NOT NULL")
    queries = stored(_query_terms(items, item_id, item_text), "queries")
    blocks = max(1, -(-(queries.agg(F.sum(F.size("terms"))).first()[0] or 0) // block_terms))
    path = f"{checkpoint_root(spark)}/ranked-{spark.sql('SELECT uuid()').first()[0]}"
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    numbered = queries.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)))
    for block in range(blocks):
        rows = numbered.filter(F.col("block") == block).select("item_id", "terms").toArrow()
        flat = rows["terms"].combine_chunks().flatten().to_numpy().view(np.uint64) if len(rows) else np.empty(0, np.uint64)
        terms, number = np.unique(flat, return_inverse=True)
        if not len(terms):  # an empty block; one term that no text holds keeps the result's form
            terms = np.zeros(1, np.uint64)
        ends = np.cumsum([len(x) for x in rows["terms"]])[:-1] if len(rows) else []
        shared = spark.sparkContext.broadcast((_collection(docs, terms), np.split(number, ends) if len(rows) else []))
        names = spark.createDataFrame(pa.table({"query": pa.array(range(len(rows)), pa.int64()), "item_id": rows["item_id"]}))
        found = (docs.mapInArrow(_search(shared, k), "query long, doc_id long, score long")
                 .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))
        found.join(names, "query").select("item_id", "rank", "doc_id", "score").write.parquet(f"{path}/block={block}")
        shared.unpersist()
    kind = queries.schema["item_id"].dataType.simpleString()
    return spark.read.schema(f"item_id {kind}, rank int, doc_id long, score long, block int").parquet(path).drop("block")
