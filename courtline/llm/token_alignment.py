"""Alignment of two tokenizers' tokens over the same text.

Tokens of both are byte ranges.  Every token points to the farthest-right
token that overlaps it; doubling these successors until nothing changes leads
each token to the last one of its group, which so labels all tokens between
two offsets where both tokenizers end a token.  All texts of a slice are
labelled together with a few array passes.

Overlapping tokens are linked, and the links of every pair of ids are counted
over all texts.  Pairs that make up at least ``min_share`` of all links, which
bounds their number, are broadcast; the counts of all others are joined to the
texts that use them.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from courtline.llm.byte_pairs import SPLIT_PATTERN
from courtline.llm.frames import annotate, stored

LEFT_BITS = 32
FOUND = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
         "pairs array<long>, times array<int>")


def _byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others for the characters from 256 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@dataclass
class _Vocabulary:
    """The bytes of every token id, and how to get the ids of a text after a space."""

    tokens: list[bytes]
    encode: Callable[[list[str]], list[np.ndarray]]

    def __post_init__(self):
        self.length = np.array([len(x) for x in self.tokens], np.int64)
        self.spelling = pa.array(self.tokens, pa.large_binary())

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, where each text's begin)."""
        ids = self.encode(texts)
        return np.concatenate([np.empty(0, np.int64), *ids]), np.cumsum([0, *map(len, ids)])


def _byte_level(content: bytes) -> _Vocabulary:
    model, byte = json.loads(content)["model"], _byte_of_character()
    names = [c for c in model["vocab"] if len(c) == 1] + ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    spelled = [bytes(byte[c] for c in name) for name in names]  # by rank: bytes, then merges in their order
    coder = tiktoken.Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks={x: i for i, x in enumerate(spelled)}, special_tokens={})
    id_of_rank = np.array([model["vocab"][name] for name in names])
    tokens = [b""] * (int(id_of_rank.max()) + 1)
    for i, token in zip(id_of_rank.tolist(), spelled):
        tokens[i] = token
    return _Vocabulary(tokens, lambda texts: [id_of_rank[coder.encode_ordinary(f" {t}")] for t in texts])


def _pieces(content: bytes) -> _Vocabulary:
    model = SentencePieceProcessor(model_proto=content)
    names = model.id_to_piece(list(range(model.get_piece_size())))
    tokens = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return _Vocabulary(tokens, lambda texts: [np.array(x, np.int64) for x in model.encode(texts, num_threads=1)])


def _spelled(words: _Vocabulary, ids: np.ndarray, first: np.ndarray) -> list[memoryview]:
    """The joined bytes of every text's tokens."""
    joined = words.spelling.take(pa.array(ids))
    ends = np.concatenate([[0], np.cumsum(words.length[ids])])[first]
    data = memoryview(joined.buffers()[2] or b"").cast("B")
    return [data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def _only(kept: np.ndarray, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' ids without those of texts that are not kept."""
    n = np.diff(first)
    return ids[np.repeat(kept, n)], np.concatenate([[0], np.cumsum(n * kept)])


def _union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sorted distinct values of two sorted arrays."""
    both = np.sort(np.concatenate([a, b]), kind="stable")
    return both[np.concatenate([[True] * bool(len(both)), both[1:] != both[:-1]]).astype(bool)]


def group_labels(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last token of every token's group, as a position in ``b``; ``a`` and ``b`` are the tokens' end offsets.

    Both cover the same bytes.  Positions of ``a`` count on from those of ``b``.
    """
    over_a, over_b = np.searchsorted(b, a), np.searchsorted(a, b)  # the other side's token at a token's last byte
    to = np.concatenate([np.where(a[over_b] > b, over_b + len(b), np.arange(len(b))), over_a])
    while True:
        further = to[to]
        if np.array_equal(further, to):
            return to[len(b):], to[:len(b)]
        to = further


def _written(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray,
             names: pa.Array) -> list[bytes]:
    """Every text's groups as ``a1,a2|b1;a3|b2,b3``."""
    label, side = np.concatenate([of_a, of_b]), np.repeat([0, 1], [len(a), len(b)])
    order = np.lexsort((side, label))  # stable, so tokens stay in order
    label, side, ids = label[order], side[order], np.concatenate([a, b])[order]
    mark = np.zeros(len(ids), np.int64)  # 0: comma, 1: bar, 2: semicolon
    mark[:-1] = np.where(label[1:] != label[:-1], 2, side[1:] != side[:-1])
    words = names.take(pa.array(ids * 3 + mark))
    ends = np.frombuffer(words.buffers()[1], np.int64)[:len(words) + 1]
    data = memoryview(words.buffers()[2] or b"").cast("B")
    first = ends[first_a + first_b].tolist()
    return [bytes(data[x:y])[:-1] for x, y in zip(first[:-1], first[1:])]


def _align(left: _Vocabulary, right: _Vocabulary):
    n = max(len(left.tokens), len(right.tokens))
    names = pa.array([f"{i}{mark}" for i in range(n) for mark in ",|;"], pa.large_string())

    def compute(texts: pa.Array) -> pa.StructArray:
        texts = texts.to_pylist()
        sides = [(words, *words.ids(texts)) for words in (left, right)]
        whole = np.array([bool(t) and x == y == b" " + t.encode() for t, x, y in zip(texts, *(_spelled(*side) for side in sides))], bool)
        (a, first_a), (b, first_b) = (_only(whole, ids, first) for _, ids, first in sides)
        end_a, end_b = np.cumsum(left.length[a]), np.cumsum(right.length[b])
        of_a, of_b = group_labels(end_a, end_b)
        text_b = np.repeat(np.arange(len(texts)), np.diff(first_b))
        groups = np.bincount(text_b[of_b == np.arange(len(b))], minlength=len(texts))
        digests = [hashlib.sha256(x).hexdigest() if x else "" for x in _written(a, b, of_a, of_b, first_a, first_b, names)]

        # two tokens overlap in one stretch, which ends where either of them does
        ends = _union(end_a, end_b)
        at_a, at_b = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
        text, pair = text_b[at_b], a[at_a] << LEFT_BITS | b[at_b]
        order = np.lexsort((pair, text))
        text, pair = text[order], pair[order]
        fresh = np.flatnonzero(np.concatenate([[True] * bool(len(pair)), (text[1:] != text[:-1]) | (pair[1:] != pair[:-1])]).astype(bool))
        times = np.diff(np.append(fresh, len(pair))).astype(np.int32)
        cuts = np.searchsorted(text[fresh], np.arange(len(texts) + 1)).astype(np.int32)
        columns = {"n_a": np.diff(first_a), "n_b": np.diff(first_b), "n_groups": groups, "n_links": np.bincount(text, minlength=len(texts)),
                   "groups_sha256": digests, "pairs": pa.ListArray.from_arrays(cuts, pair[fresh]), "times": pa.ListArray.from_arrays(cuts, times)}
        return pa.StructArray.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()], list(columns))
    return compute


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best): links of every pair of ids in all texts, and whether no pair of the same right id has more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, back = np.unique(batch.column("pairs").flatten().to_numpy(), return_inverse=True)
            n = np.bincount(back, batch.column("times").flatten().to_numpy(), len(pair)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pair, pa.int64()), pa.array(n)], ["pair", "n"])

    counts = stored(aligned.select("found.pairs", "found.times").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pairs")
    right = F.col("pair").bitwiseAND(F.lit((1 << LEFT_BITS) - 1))
    highest = counts.groupBy(right.alias("b")).agg(F.max("n").alias("most"))
    return counts.join(highest, right == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _summed(shared):
    """Per text: sums over the links whose pairs are in the shared table, and the other pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = shared.value
        for batch in batches:
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            first = np.concatenate([[0], np.cumsum(np.diff(batch.column("pairs").offsets.to_numpy()))])
            at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
            hit = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            total, top = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
            total[hit], top[hit] = count[at[hit]] * times[hit], best[at[hit]] * times[hit]
            sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[first]) for x in (top, total)]
            ends = np.concatenate([[0], np.cumsum(~hit)])[first].astype(np.int32)
            rare = [pa.ListArray.from_arrays(ends, x[~hit]) for x in (pairs, times)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, sums), *rare], ["row", "n_best", "count_sum", "pairs", "times"])
    return run


def read_file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def align_tokens(docs: DataFrame, byte_level: bytes, pieces: bytes, keep: list[str], text: str = "text", min_share: float = 1e-6) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every whole text.

    ``byte_level`` is the content of a byte-level BPE file in JSON, which gets
    the text after a space; ``pieces`` that of a piece model, which adds this
    space itself.  Neither gives special tokens.  Returns ``doc`` (a struct of
    the ``keep`` columns), ``n_a`` and ``n_b`` (tokens), ``n_groups`` (stretches
    between offsets where both end a token), ``groups_sha256`` (digest of the
    ids as ``a1,a2|b1;a3|b2,b3``), ``n_links`` (overlapping tokens),
    ``count_sum`` (over the links, how many links in all texts have the same two
    ids) and ``n_best`` (links whose count is the highest of their piece).

    Texts that are null or empty, or that a tokenizer doesn't reproduce byte by
    byte, have no tokens: zeros and an empty digest.  Every input row gives one
    row, and repeated rows count each time.
    """
    sc = docs.sparkSession.sparkContext
    models = sc.broadcast((byte_level, pieces))
    start = lambda: _align(_byte_level(models.value[0]), _pieces(models.value[1]))
    aligned = stored(annotate(docs, text, keep, start, FOUND).withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = stored(_pair_counts(aligned), "pair-counts")
    links = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = counts.filter(F.col("n") >= F.lit(min_share * links)).orderBy("pair").toArrow()
    shared = sc.broadcast((common["pair"].to_numpy(), common["n"].to_numpy(), common["best"].to_numpy().astype(np.int64)))
    sums = stored(aligned.select("row", "found.pairs", "found.times").mapInArrow(
        _summed(shared), "row long, n_best long, count_sum long, pairs array<long>, times array<int>"), "sums")
    rare = (sums.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("row", F.col("x.pairs").alias("pair"), F.col("x.times").alias("times"))
            .join(counts, "pair").groupBy("row").agg(F.sum(F.col("n") * F.col("times")).alias("rare_sum"),
                                                     F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best")))
    more = lambda known, rest: (F.col(known) + F.coalesce(rest, F.lit(0))).alias(known)
    return aligned.join(sums.drop("pairs", "times"), "row").join(rare, "row", "left").select(
        "doc", "found.n_a", "found.n_b", "found.n_groups", "found.n_links", more("n_best", "rare_best"), more("count_sum", "rare_sum"), "found.groups_sha256")
