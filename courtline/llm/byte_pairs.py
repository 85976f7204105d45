"""Byte-level BPE encoding and decoding from a file of merge ranks.

A text is split by a pattern, and each piece is merged on its own.  A segment
tree over the piece's bytes holds at every position the rank of the pair that
starts there; its root leads to the leftmost pair of lowest rank, and a merge
changes three leaves.  A piece of n bytes so takes n log n steps, even when a
whole text is one piece.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.llm.frames import annotate

# Contractions, words, numbers, signs and white space, each but the last with one leading space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = 1 << 62
# Children of a node of the segment tree; a word mostly fits under one.
FAN_OUT = 16


def read_ranks(path: str) -> bytes:
    """The content of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def _ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, content.splitlines()))}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    n, rank = len(piece), ranks.get
    after, before = list(range(1, n + 2)), list(range(-1, n))
    leaves = [rank(piece[i:i + 2], _NONE) for i in range(n - 1)] + [_NONE]
    tree = [leaves]
    while len(tree[-1]) > 1:
        tree.append([min(tree[-1][i:i + FAN_OUT]) for i in range(0, len(tree[-1]), FAN_OUT)])
    inner, root = tree[-2:0:-1], tree[-1]
    while (least := root[0]) != _NONE:
        i = 0
        for level in inner:  # the first child with the lowest rank leads to the leftmost pair
            i = level.index(least, i * FAN_OUT, (i + 1) * FAN_OUT)
        i = leaves.index(least, i * FAN_OUT)
        gone, start = after[i], before[i]
        after[i] = end = after[gone]
        before[end] = i
        leaves[gone] = _NONE
        leaves[i] = rank(piece[i:after[end]], _NONE) if end < n else _NONE
        if start >= 0:
            leaves[start] = rank(piece[start:end], _NONE)
        if not inner:
            root[0] = min(leaves)
            continue
        changed = {i, gone, max(start, 0)}
        for lower, upper in zip(tree, tree[1:]):
            changed = {k // FAN_OUT for k in changed}
            for k in changed:
                upper[k] = min(lower[k * FAN_OUT:(k + 1) * FAN_OUT])
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i:after[i]]])
        i = after[i]
    return out


class _Pieces(dict):
    """Ids of the pieces seen lately, as bytes of int32; two generations keep the frequent ones."""

    SIZE = 200_000

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.older = ranks, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = array("i", merge_piece(piece.encode("utf-8", "replace"), self.ranks)).tobytes()
        if len(piece) < 64:
            if len(self) >= self.SIZE:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


def _decoder(ranks: dict[bytes, int]):
    """Bytes of a sequence of token ids."""
    words = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, i in ranks.items():
        words[i] = token
    return lambda ids: b"".join(map(words.__getitem__, ids))


def encode_texts(docs: DataFrame, ranks: bytes, keep: list[str], text: str = "text", pattern: str = SPLIT_PATTERN,
                 decode: bool = False) -> DataFrame:
    """Token ids of every whole text, without special tokens.

    Returns ``doc`` (a struct of the ``keep`` columns) and ``found.tokens``;
    with ``decode`` also ``found.decoded``, the bytes that the ids stand for.  A
    null or empty text has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def start():
        by_token = _ranks(shared.value)
        pieces, split, decoded = _Pieces(by_token), regex.compile(pattern).findall, _decoder(by_token)

        def compute(texts: pa.Array) -> pa.StructArray:
            ids = [b"".join(map(pieces.__getitem__, split(t))) for t in texts.to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            found = {"tokens": pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(ids), np.int32))}
            if decode:
                found["decoded"] = pa.array([decoded(memoryview(x).cast("i")) for x in ids], pa.binary())
            return pa.StructArray.from_arrays(list(found.values()), list(found))

        return compute

    return annotate(docs, text, keep, start, "tokens array<int>" + ", decoded binary" * decode)


def decode_tokens(encoded: DataFrame, ranks: bytes, tokens: str = "tokens") -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes of its token ids (null for null)."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoded = _decoder(_ranks(shared.value))
        for batch in batches:
            texts = [decoded(ids.values.to_pylist()) if ids.is_valid else None for ids in batch.column(tokens)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))


def token_digests(tokens: str = "tokens", decoded: str = "decoded") -> list[F.Column]:
    """SHA-256 of the ids, as decimals joined by one space, and of the decoded bytes."""
    return [F.sha2(F.array_join(F.col(tokens).cast("array<string>"), " "), 256).alias("ids_sha256"),
            F.sha2(F.col(decoded), 256).alias("decoded_sha256")]
