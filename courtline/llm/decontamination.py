"""Benchmark decontamination by winnowed fingerprints.

Of every five consecutive six-word hashes the smallest is kept as a
fingerprint, in documents and benchmark alike, so any ten words that both
share have a fingerprint in common.  Where a document's fingerprint meets the
benchmark's, the match is extended to the ten-word windows around it.

The benchmark is cut into pieces and spread over blocks of at most about
``block_words`` words; one block's fingerprints are broadcast at a time, so
its memory does not depend on the benchmark's size.  Documents never move.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.frames import annotate, text_slices
from courtline.llm.words import ALPHANUMERIC, hash_words, runs

WINDOW = 10
GRAM = 6
KEPT_OF = WINDOW - GRAM + 1
# Words of a long item are handed over in pieces of this many, plus the overlap of a window.
PIECE_WORDS = 4096
FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start: int, stop: int>>"


def _pieces(items: DataFrame) -> DataFrame:
    """(item, words): hashed words of every item, long items in overlapping pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                words, first = hash_words(texts, ALPHANUMERIC)
                names, cuts = [], []
                for name, start, stop in zip(part.column("item").to_pylist(), first[:-1].tolist(), first[1:].tolist()):
                    for at in range(start, max(start + 1, stop - WINDOW + 1) if stop > start else start, PIECE_WORDS):
                        names.append(name)
                        cuts.append(words[at:min(stop, at + PIECE_WORDS + WINDOW - 1)].tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(cuts, pa.binary())], ["item", "words"])

    return items.mapInArrow(run, "item string, words binary")


def fingerprints(grams: np.ndarray) -> np.ndarray:
    """Positions of the hashes that are the smallest of some ``KEPT_OF`` consecutive ones."""
    n = len(grams) - KEPT_OF + 1
    if n <= 0:
        return np.empty(0, np.int64)
    least = reduce(np.minimum, (grams[i:i + n] for i in range(KEPT_OF)))
    kept = np.zeros(len(grams), bool)
    for i in range(KEPT_OF):
        kept[i:i + n] |= grams[i:i + n] == least
    return np.flatnonzero(kept)


class _Index:
    """Fingerprints and windows of one benchmark block, sorted for binary search."""

    def __init__(self, pieces: pa.Table):
        names, windows, owners, prints = [], {}, {}, []
        for i, (name, data) in enumerate(zip(pieces["item"].to_pylist(), pieces["words"].to_pylist())):
            words = np.frombuffer(data, np.uint64)
            length = min(WINDOW, len(words))
            found = np.unique(runs(words, length))
            windows.setdefault(length, []).append(found)
            owners.setdefault(length, []).append(np.full(len(found), i))
            names.append(name)
            grams = runs(words, GRAM)
            prints.append(grams[fingerprints(grams)])
        self.names = names
        self.prints = np.unique(np.concatenate(prints)) if prints else np.empty(0, np.uint64)
        self.windows = {}
        for length in windows:
            hashes, owner = np.concatenate(windows[length]), np.concatenate(owners[length])
            order = np.argsort(hashes, kind="stable")
            self.windows[length] = hashes[order], owner[order]


def _within(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted table."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _hits(words: np.ndarray, first: np.ndarray, index: _Index) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, start, hash) of the document windows that occur in the block."""
    grams = runs(words, GRAM)
    for length, (table, _) in index.windows.items():
        whole = runs(words, length)
        if length == WINDOW:
            kept = fingerprints(grams)
            met = kept[_within(grams[kept], index.prints)]
            starts = np.unique((met[:, None] - np.arange(KEPT_OF)).ravel())
            starts = starts[(starts >= 0) & (starts < len(whole))]
        else:  # items too short for a fingerprint are looked up as they are
            starts = np.arange(len(whole))
        text = np.searchsorted(first, starts, side="right") - 1
        starts = starts[starts + length <= first[text + 1]]
        starts = starts[_within(whole[starts], table)]
        yield length, starts, whole[starts]


def _scan(block):
    """Per text: its number of words, and the words and items of shared windows."""
    index = block.value

    def compute(texts: pa.Array) -> pa.StructArray:
        words, first = hash_words(texts, ALPHANUMERIC)
        edges = np.zeros(len(words) + 1, np.int64)
        items: dict[int, set[str]] = {}
        for length, starts, hashes in _hits(words, first, index):
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + length, -1)
            table, owner = index.windows[length]
            text = np.searchsorted(first, starts, side="right") - 1
            pairs = np.unique(np.rec.fromarrays([text, hashes]))
            low, high = np.searchsorted(table, pairs["f1"]), np.searchsorted(table, pairs["f1"], side="right")
            for t, a, b in zip(pairs["f0"].tolist(), low.tolist(), high.tolist()):
                items.setdefault(t, set()).update(index.names[i] for i in owner[a:b].tolist())
        hit = np.concatenate([[0], (np.cumsum(edges[:-1]) > 0).astype(np.int64)])
        count = np.cumsum(hit)[first]
        spans = [[] for _ in range(len(texts))]
        for t in np.flatnonzero(np.diff(count)).tolist():
            inside = np.concatenate([[0], hit[first[t] + 1:first[t + 1] + 1], [0]])
            turns = np.flatnonzero(np.diff(inside)).reshape(-1, 2)
            spans[t] = [{"start": a, "stop": b} for a, b in turns.tolist()]
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(first), pa.int64()), pa.array(np.diff(count), pa.int64()),
             pa.array([sorted(x for x in items.get(t, ()) if x is not None) for t in range(len(texts))], pa.list_(pa.string())),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))],
            ["n_words", "n_hit", "items", "spans"])
    return compute


def contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", block_words: int = 2_000_000) -> DataFrame:
    """Words of each document that lie in a passage shared with the benchmark.

    Words are runs of digits, letters and non-ASCII characters, A-Z as a-z.  A
    passage is shared if ten consecutive words of an item occur in the
    document; an item of fewer words counts when all of them occur in a row.
    Returns ``doc`` (a struct of the ``keep`` columns) and ``found``:
    ``n_words``, ``n_hit`` (words inside shared passages), ``items`` (sorted
    ids of the items with shared passages, as strings) and ``spans`` (word
    ranges of the passages).  A null or empty text has no words and no hits; an
    item without words or text is ignored, one without an id is matched but not
    listed.  With an empty benchmark nothing is hit.
    """
    pieces = _pieces(benchmark.select(F.col(f"`{item_id}`").cast("string").alias("item"),
                                      F.col(f"`{item_text}`").alias("text")))
    words = pieces.agg(F.sum(F.length("words") / 8)).first()[0] or 0
    blocks = max(1, -int(-words // block_words))
    out = None
    for block in range(blocks):
        part = pieces.filter(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(_Index(part))
        if out is None:
            out = annotate(docs, text, keep if text in keep or blocks == 1 else [*keep, text],
                           partial(_scan, shared), FOUND)
        else:
            again = annotate(out.select("doc", "found", F.col(f"doc.`{text}`").alias("text")), "text", ["doc", "found"],
                             partial(_scan, shared), FOUND)
            out = again.select("doc.doc", _united("doc.found", "found").alias("found"))
    return out.select(F.struct(*[F.col(f"doc.`{c}`") for c in keep]).alias("doc"), "found") if blocks > 1 else out


def _united(a: str, b: str) -> F.Column:
    """Two blocks' findings about one text as one."""
    def add(done: F.Column, span: F.Column) -> F.Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        return (F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1)["stop"] >= span["start"]),
                       F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined)))
                .otherwise(F.concat(done, F.array(span))))

    kind = "array<struct<start: int, stop: int>>"
    spans = F.aggregate(F.array_sort(F.concat(f"{a}.spans", f"{b}.spans")), F.array().cast(kind), add)
    hit = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return F.struct(F.col(f"{a}.n_words").alias("n_words"), hit.alias("n_hit"),
                    F.array_sort(F.array_union(f"{a}.items", f"{b}.items")).alias("items"), spans.alias("spans"))
