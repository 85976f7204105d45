"""Language-model scores from a weighted backoff automaton over all n-grams.

States are the runs of up to two words that occur in the training texts.  A
state has an arc for every word seen after it, weighted by a smoothed
probability, and a failure arc to the state without its first word, weighted by
the share that smoothing leaves to unseen words.  A text is scored in one pass
from left to right that carries the state and adds up log-probabilities.

The whole automaton is as large as the corpus, so no task holds it.  Texts are
taken in chunks, and each chunk gets just the counts of its own n-grams.  These
travel as sorted blocks of 64-bit hashes: one exchange adds up the counts of
every n-gram over all chunks, and a second brings the sums back to the chunks.
No n-gram is left out, however rare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard as zstd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.llm.frames import text_slices
from courtline.llm.words import SPACED, hash_words, runs

END = np.uint64(0x5E17D0E5)  # the token after the last word of a text
EXTRA = 0.1  # added to every word's count
ORDER = 3  # words in the longest n-grams
# A state seen n times gives PRIOR / (n + PRIOR) of its probability to the shorter state.
PRIOR = 2.0
# Text of a chunk, and of the n-grams that one task adds up.
CHUNK_BYTES = 6 << 20
SHARE_BYTES = 8 << 20
MIN_SHARES = 64
# Bits of every hash that are left out, which makes the blocks smaller; among 10**11 n-grams, one in 45,000 shares its hash.
SPARED = np.uint64(12)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and where each text begins."""
    words, first = hash_words(texts, SPACED)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def _grams(stream: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per length, the n-grams of all texts: (length, places of the last tokens, hashes)."""
    into_text = np.arange(len(stream)) - np.repeat(first[:-1], np.diff(first))
    for n in range(1, ORDER + 1):
        at = np.flatnonzero(into_text >= n - 1)
        yield n, at, runs(stream, n)[at - (n - 1)] >> SPARED


def _packed(values: np.ndarray) -> bytes:
    """Numbers by planes of equal bytes, compressed."""
    return zstd.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstd.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """All rows in tables of about ``CHUNK_BYTES`` of text; a longer text is still taken whole."""
    parts, size = [], 0
    for batch in batches:
        for part, texts in text_slices(batch, "text"):
            parts.append(part)
            size += texts.nbytes
            if size >= CHUNK_BYTES:
                yield pa.Table.from_batches(parts)
                parts, size = [], 0
    if parts:
        yield pa.Table.from_batches(parts)


def _texts(chunk: pa.Table) -> pa.Array:
    return pa.concat_arrays([x.cast(pa.large_string()) for x in chunk["text"].fill_null("").chunks])


def _word_counts(rows: DataFrame, shares: int) -> tuple[int, int]:
    """(tokens, distinct tokens) of the training texts."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            stream, first = _tokens(_texts(chunk))
            keys = np.unique(next(_grams(stream, first))[2])
            cuts = [0, *np.searchsorted(keys, _limits(shares)).tolist(), len(keys)]
            blocks = [(i, len(stream) if i == 0 else 0, _packed(np.diff(keys[a:b], prepend=np.uint64(0)))) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*blocks)], ["share", "tokens", "keys"])

    def distinct(blocks: pa.Table) -> pa.Table:
        keys = np.unique(np.concatenate([np.cumsum(_unpacked(x.as_py(), np.uint64)) for x in blocks["keys"]]))
        return pa.table({"tokens": [pc.sum(blocks["tokens"]).as_py()], "words": [len(keys)]})

    found = (rows.filter("learn").select("text").mapInArrow(words, "share long, tokens long, keys binary")
             .groupBy("share").applyInArrow(distinct, "tokens long, words long"))
    return tuple(found.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "words")]).first())


def _limits(shares: int) -> np.ndarray:
    """First hash of every share but the first."""
    return np.array([(i << 64 - int(SPARED)) // shares for i in range(1, shares)], np.uint64)


BLOCK = "share int, chunk long, length int, keys binary, n binary, rows binary"
NAMES = [x.split()[0] for x in BLOCK.split(", ")]
KINDS = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]


def _blocks(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), KINDS)], NAMES)


def _ask(shares: int):
    """Every chunk's rows, and its n-grams with their counts in its training texts, in blocks by length and share of the hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, chunk in enumerate(_chunks(batches)):
            name = TaskContext.get().partitionId() << 32 | number
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, chunk.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 9))) as out:
                out.write_table(chunk.combine_chunks())
            yield from _blocks([(hash((name >> 32, number)) % shares, name, None, None, None, sink.getvalue().to_pybytes())]).to_batches()
            stream, first = _tokens(_texts(chunk))
            learnt = np.repeat(chunk["learn"].to_numpy(), np.diff(first))
            for length, at, grams in _grams(stream, first):
                keys, back = np.unique(grams, return_inverse=True)
                n = np.bincount(back, learnt[at], len(keys)).astype(np.uint32)
                cuts = [0, *np.searchsorted(keys, _limits(shares)).tolist(), len(keys)]
                blocks = [(i, name, length, _packed(np.diff(keys[a:b], prepend=np.uint64(0))), _packed(n[a:b]), None)
                          for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                if blocks:
                    yield from _blocks(blocks).to_batches()
            pa.default_memory_pool().release_unused()
    return run


def _add_up(blocks: pa.Table) -> pa.Table:
    """The counts of a share's n-grams over all chunks, in each chunk's order; rows pass through."""
    out = [blocks.filter(pc.is_null(blocks["length"])).select(NAMES).cast(pa.schema(list(zip(NAMES, KINDS))))]
    for length in range(1, ORDER + 1):
        own = blocks.filter(pc.equal(blocks["length"], length))
        if not len(own):
            continue
        keys = [np.cumsum(_unpacked(x.as_py(), np.uint64)) for x in own["keys"]]
        ends = np.cumsum([len(x) for x in keys])[:-1]
        _, back = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(back, np.concatenate([_unpacked(x.as_py(), np.uint32) for x in own["n"]])).astype(np.uint64)[back]
        out.append(_blocks([(share, chunk, length, None, _packed(n), None)
                            for share, chunk, n in zip(own["share"].to_pylist(), own["chunk"].to_pylist(), np.split(total, ends))]))
    return pa.concat_tables(out)


def walk(arcs: list[list[float]], failures: list[list[float]]) -> float:
    """Log10-probability of a text.

    The state is named by its number of words.  ``arcs[s][i]`` is the weight of
    token i's arc from the state of s words before it, 1 if there is none, and
    ``failures[s][i]`` that of this state's failure arc.
    """
    state, total = 0, 0.0
    for i in range(len(arcs[0])):
        while (weight := arcs[state][i]) > 0:
            total += failures[state][i]
            state -= 1
        total += weight
        state = min(state + 1, ORDER - 1)
    return total


def _weights(found: list[np.ndarray], own: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Arcs and failures of every token from the counts of the n-grams that end at it."""
    arcs, failures, p = [np.log10(own)], [np.zeros(len(own))], own
    for n in range(1, ORDER):
        state = np.concatenate([[0], found[n - 1][:-1]])  # how often the n words before were seen
        p = (found[n] + PRIOR * p) / (state + PRIOR)
        arcs.append(np.where(found[n] > 0, np.log10(p), 1.0))
        failures.append(np.log10(PRIOR / (state + PRIOR)))
    return arcs, failures


def _score(tokens: int, words: int):
    def run(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("share")
        chunk = pa.ipc.open_stream(next(x for x in blocks["rows"].to_pylist() if x is not None)).read_all()
        stream, first = _tokens(_texts(chunk))
        found = []
        for length, at, grams in _grams(stream, first):
            _, back = np.unique(grams, return_inverse=True)
            counts = [_unpacked(x.as_py(), np.uint64) for x in blocks.filter(pc.equal(blocks["length"], length))["n"]]
            found.append(np.zeros(len(stream)))
            found[-1][at] = np.concatenate([np.empty(0, np.uint64), *counts])[back]
        own = (found[0] + EXTRA) / (tokens + EXTRA * (words + 1))
        arcs, failures = _weights(found, own)
        return pa.table({"doc": chunk["doc"], "n_tokens": np.diff(first), "n_known": np.add.reduceat((found[0] > 0).astype(np.int64), first[:-1]),
                         "base_score": np.add.reduceat(np.log10(own), first[:-1]),
                         "score": [walk(*([x[a:b].tolist() for x in side] for side in (arcs, failures)))
                                   for a, b in zip(first[:-1].tolist(), first[1:].tolist())]})
    return run


def score_texts(docs: DataFrame, learn: str | F.Column, keep: list[str], text: str = "text") -> DataFrame:
    """Log10-probabilities of all whole texts under a model of those where ``learn`` is true.

    To score other texts than the training texts, give both in one table.
    Returns ``doc`` (a struct of the ``keep`` columns), ``n_tokens`` (words,
    split at white space, A-Z as a-z, and an end token), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (each token on its own) and
    ``score`` (the automaton's).

    A null text is empty; an empty text still has its end token.  Every input
    row gives one row, repeated rows too, and counts each time.  Where ``learn``
    is null the row is not learnt from.  Rows must come in the same order when a
    lost task is repeated, as they do from stored tables.
    """
    learn = F.col(learn) if isinstance(learn, str) else learn
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), F.col(f"`{text}`").cast("string").alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shares = max(MIN_SHARES, -(-size // SHARE_BYTES))
    tokens, words = _word_counts(rows, shares)
    out = T.StructType([rows.schema["doc"], *T._parse_datatype_string("n_tokens long, n_known long, base_score double, score double")])
    summed = rows.mapInArrow(_ask(shares), BLOCK).groupBy("share").applyInArrow(_add_up, BLOCK)
    return summed.groupBy("chunk").applyInArrow(_score(tokens, words), out).withColumn("train_tokens", F.lit(tokens).cast("long"))
