"""Exact top-k search by inner product, term at a time.

Vectors are rows of integer weights, and a term is a position with a weight
other than zero.  Each slice of candidates is turned into postings: per term,
the candidates that have it and their weights.  A query scatters its weights
over the postings of its terms into a dense array of scores; a partition step
selects the best of the slice, and the slices' selections are merged.

Queries are taken in blocks of bounded size, each broadcast to one pass over
the candidates, so the candidates never move.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_ROWS = 65536


def quantized(vectors: DataFrame, vector_id: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """(vec_id, weights): every component x as floor(scale * x).

    Vectors that are null or hold a null or non-finite component are left out.
    """
    x = F.col(f"`{vector}`").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.filter(x.isNotNull() & finite).select(
        F.col(f"`{vector_id}`").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("weights"))


def _rows(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, weight) of all weights but zeros, by term."""
    weights = vectors.flatten().to_numpy()
    length = np.diff(vectors.offsets.to_numpy())
    row = np.repeat(np.arange(len(vectors)), length)
    term = np.arange(len(weights)) - np.repeat(np.cumsum(length) - length, length)
    order = np.lexsort((row, term))
    order = order[weights[order] != 0]
    return row[order], term[order], weights[order]


def _postings(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    row, term, weight = _rows(vectors)
    cuts = np.flatnonzero(np.diff(term)) + 1
    return {int(t[0]): (r, w) for t, r, w in zip(*(np.split(x, cuts) for x in (term, row, weight))) if len(t)}


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, equal ones by the smaller id."""
    if len(ids) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = np.flatnonzero(scores >= least)
        ids, scores = ids[kept], scores[kept]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(queries, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, terms = queries.value
        best = {}
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                ids, postings = part.column("vec_id").to_numpy(), _postings(part.column("weights"))
                for q, (name, query) in enumerate(zip(names, terms)):
                    scores = np.zeros(len(ids), np.int64)
                    for term, weight in query:
                        if term in postings:
                            rows, weights = postings[term]
                            scores[rows] += weight * weights
                    others = ids != name
                    found = ids[others], scores[others]
                    if q in best:
                        found = np.append(best[q][0], found[0]), np.append(best[q][1], found[1])
                    best[q] = _best(*found, k)
        for q, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), names[q])), pa.array(ids), pa.array(scores)],
                                             ["query_id", "vec_id", "score"])
    return run


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 5, block: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` candidates of highest integer inner product.

    Both tables have ``vec_id`` and ``weights`` as given by ``quantized``.
    Candidates with the query's own id are left out; a repeated candidate
    counts each time, a repeated query once.  Ties go to the smaller id, and
    fewer than ``k`` candidates are all returned.  Vectors of unequal length
    are compared on the positions that both have.  Rows without an id take no
    part.  About ``block`` queries are searched per pass.
    """
    candidates = candidates.filter("vec_id IS NOT NULL")
    queries = queries.filter("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("weights").alias("weights"))
    blocks = max(1, -(-queries.count() // block))
    parts = []
    for i in range(blocks):
        rows = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).toArrow()
        terms = [[(t, w) for t, w in enumerate(weights) if w] for weights in rows["weights"].to_pylist()]
        shared = candidates.sparkSession.sparkContext.broadcast((rows["vec_id"].to_pylist(), terms))
        parts.append(candidates.mapInArrow(_search(shared, k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
