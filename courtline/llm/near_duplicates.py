"""Near-duplicate documents by b-bit MinHash.

Each text becomes the set of its word shingles.  128 minima over the set are
hashed in 32 bands of four, and only the low four bits of each are kept as a
packed signature.  Texts that share a band are candidates; the share of equal
low bits, corrected for chance collisions, rules out most of them without
touching the texts, and the full sets decide the rest.

Inside a band's bucket no pairs are listed.  The first round compares its
members with one leader, the member that shares most buckets with others.
Further rounds cut the buckets finer, each time by other low bits, and compare
only members that are not yet in the same component as the new leaders.

Texts whose buckets still hold several components are then joined exactly.  Two
sets that overlap enough must share one of the first shingles of both, in any
order common to all sets, with enough shingles after it.  With rare shingles
first, texts that only share a template fail this and are never paired.  Texts with equal
sets are one node from the start, so thousands of exact copies cost as much as
one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.components import connected_components
from courtline.llm.frames import annotate, stored, text_slices
from courtline.llm.words import SPACED, hash_words, mix, shingles

BANDS, ROWS, BITS = 32, 4, 4
MINIMA = BANDS * ROWS
LANES = MINIMA * BITS // 64
# A pair is estimated this much too low about once in ten million times.
PLAUSIBLE = 0.2
ROUNDS = 3
# Ways in which a further round cuts every bucket.
DRAWS = 4
# Counters that tell rare shingles from common ones; shingles may share one.
COUNTERS = 1 << 18

_random = np.random.default_rng(7)
_FLIP = _random.integers(0, 2**32, MINIMA, dtype=np.uint32)
_SPREAD = _random.integers(0, 2**31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _minima(sets: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The smallest hash of every set under each of the ``MINIMA`` orders."""
    low = (sets >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat((low ^ flip) * spread, begin) for flip, spread in zip(_FLIP, _SPREAD)], axis=1)


def _signatures(length: int):
    """Per text: set size, a hash that names the set, band keys and packed low bits."""
    def compute(texts: pa.Array) -> pa.StructArray:
        sets, begin = shingles(*hash_words(texts, SPACED), length)
        size, name = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        bands = np.zeros((len(texts), BANDS), np.int64)
        lanes = np.zeros((len(texts), LANES), np.int64)
        full = np.flatnonzero(np.diff(begin))
        for i in full:
            unique = np.unique(sets[begin[i]:begin[i + 1]])
            size[i], name[i] = len(unique), np.uint64(xxhash.xxh3_64_intdigest(unique)).view(np.int64)
        if len(full):
            minima = _minima(sets, begin[:-1][full])
            keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(full), BANDS))
            for row in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + minima[:, row::ROWS])
            bands[full] = keys.view(np.int64)
            planes = [np.packbits((minima >> np.uint32(b)) & np.uint32(1), axis=1).view(np.int64) for b in range(BITS)]
            lanes[full] = np.hstack(planes)
        keys = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * BANDS, bands.ravel())
        return pa.StructArray.from_arrays(
            [pa.array(size), pa.array(name), keys, *(pa.array(lanes[:, i]) for i in range(LANES))],
            ["n_shingles", "node", "bands", *(f"low{i}" for i in range(LANES))])
    return compute


def estimated_similarity(a: str, b: str) -> F.Column:
    """Similarity of two sets from the packed low bits in structs ``a`` and ``b``.

    Unequal minima still agree in their low bits once in 2**BITS, which is
    taken off.
    """
    per_plane = LANES // BITS
    differ = sum(F.bit_count(sum_or([F.col(f"{a}.low{p * per_plane + lane}").bitwiseXOR(F.col(f"{b}.low{p * per_plane + lane}"))
                                     for p in range(BITS)])) for lane in range(per_plane))
    return ((1 - differ / MINIMA) - 2.0**-BITS) / (1 - 2.0**-BITS)


def _finer(bucket: str, low: str, number: str) -> F.Column:
    """A part of a bucket: the members that also agree in eight more low bits, others for each bucket and draw."""
    draw = F.xxhash64(bucket, number)
    lanes = F.array(*[F.col(f"{low}.low{i}") for i in range(LANES)])
    lane = F.element_at(lanes, F.pmod(draw, F.lit(LANES)).cast("int") + 1)
    byte = F.pmod(F.shiftright(draw, 8), F.lit(8)).cast("int") + 1
    return F.xxhash64(bucket, number, F.substring(F.lpad(F.hex(lane), 16, "0"), byte * 2 - 1, F.lit(2)))


def sum_or(columns: list[F.Column]) -> F.Column:
    """Bitwise OR of all columns."""
    out = columns[0]
    for c in columns[1:]:
        out = out.bitwiseOR(c)
    return out


def _confirmed(pairs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (a, b, text_a, text_b) whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text_a"):
                left, at = shingles(*hash_words(texts, SPACED), length)
                right, to = shingles(*hash_words(part.column("text_b"), SPACED), length)
                linked = []
                for i in range(len(part)):
                    x, y = np.unique(left[at[i]:at[i + 1]]), np.unique(right[to[i]:to[i + 1]])
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * common >= percent * (len(x) + len(y) - common))
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return pairs.mapInArrow(run, "a long, b long")


def _with_leader(members: DataFrame, weight: F.Column) -> DataFrame:
    """Pairs of every group's heaviest member with the members outside its component."""
    leaders = members.groupBy("group").agg(
        F.min("component").alias("least"), F.max("component").alias("most"),
        F.max(F.struct(weight.alias("weight"), "node", "component", "low")).alias("leader")).filter("least <> most")
    return (members.join(leaders.select("group", "leader"), "group")
            .filter(F.col("component") != F.col("leader.component"))
            .select(F.col("node").alias("a"), F.col("leader.node").alias("b"), "low", F.col("leader.low").alias("leader_low")))


def _shingle_counts(texts: DataFrame, length: int) -> np.ndarray:
    """How many sets hold the shingles of each counter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, part in text_slices(batch, "text"):
                sets, begin = shingles(*hash_words(part, SPACED), length)
                for i in range(len(part)):
                    total += np.bincount(_counter(np.unique(sets[begin[i]:begin[i + 1]])), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    found = texts.select("text").mapInArrow(run, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counts


def _counter(sets: np.ndarray) -> np.ndarray:
    return (sets % np.uint64(COUNTERS)).astype(np.int64)


def _first_shingles(texts: DataFrame, length: int, percent: int) -> DataFrame:
    """(node, size, rest, shingle): the rarest shingles of every set, so many that similar sets share one.

    ``rest`` counts the shingles from this one on.
    """
    order = texts.sparkSession.sparkContext.broadcast(_shingle_counts(texts, length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, text in text_slices(batch, "text"):
                sets, begin = shingles(*hash_words(text, SPACED), length)
                first, size = [np.empty(0, np.uint64)], np.zeros(len(part), np.int64)
                for i in range(len(part)):
                    unique = np.unique(sets[begin[i]:begin[i + 1]])
                    size[i] = len(unique)
                    rare = np.argsort(order.value[_counter(unique)], kind="stable")
                    first.append(unique[rare[:len(unique) - -(-percent * len(unique) // 100) + 1]])
                row = np.repeat(np.arange(len(part)), [len(x) for x in first[1:]])
                rest = np.concatenate([n - np.arange(len(x)) for n, x in zip(size, first[1:])])
                yield pa.RecordBatch.from_arrays([part.column("node").take(pa.array(row)), pa.array(size[row]), pa.array(rest),
                                                  pa.array(np.concatenate(first).view(np.int64))], ["node", "size", "rest", "shingle"])

    return texts.select("node", "text").mapInArrow(run, "node long, size long, rest long, shingle long")


def _unlinked_pairs(texts: DataFrame, components: DataFrame, length: int, percent: int) -> DataFrame:
    """All pairs (a, b) of different components that can be similar enough.

    ``components`` has ``node``, ``component`` and the packed low bits ``low``.
    """
    first = _first_shingles(texts, length, percent).join(components.select("node", "component"), "node")
    several = first.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least <> most")
    first = stored(first.join(several.select("shingle"), "shingle"), "first-shingles")
    a, b = (first.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "size", "rest", "component"))) for side in "ab")
    pairs = a.join(b, "shingle").filter(
        (F.col("node_a") < F.col("node_b")) & (F.col("component_a") != F.col("component_b"))
        & ((100 + percent) * F.least("rest_a", "rest_b") >= percent * (F.col("size_a") + F.col("size_b")))).select(
        F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
    lows = components.select("node", "low")
    return (pairs.join(lows.toDF("a", "low_a"), "a").join(lows.toDF("b", "low_b"), "b")
            .filter(estimated_similarity("low_a", "low_b") >= percent / 100 - PLAUSIBLE).select("a", "b"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose shingle sets overlap by ``percent`` of their union or more.

    Returns one row per input row: ``doc_id``, ``row_key`` (a hash of id and
    text), ``n_shingles`` (set size), ``component`` (a key shared by the linked
    documents) and ``component_id`` (their smallest id).  A text with fewer
    words than ``shingle`` is one shingle.  A text that is null or has no word
    has an empty set and is linked with nothing.  Rows that repeat an id count
    as separate documents; a null id never names a component unless all its ids
    are null.  An empty table gives an empty result.
    """
    keyed = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")).withColumn(
        "row_key", F.xxhash64("doc_id", "text"))
    lanes = [f"low{i}" for i in range(LANES)]
    schema = "n_shingles long, node long, bands array<long>, " + ", ".join(f"{c} long" for c in lanes)
    signed = stored(annotate(keyed, "text", ["doc_id", "row_key"], lambda: _signatures(shingle), schema)
                    .select("doc.*", "found.*"), "signatures")
    sets = signed.filter("n_shingles > 0")

    bands = sets.select("node", F.explode("bands").alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low <> high")
    buckets = stored(bands.join(shared.select("bucket"), "bucket").distinct(), "buckets")

    nodes = sets.groupBy("node").agg(F.min("row_key").alias("row_key"), *(F.min(c).alias(c) for c in lanes))
    nodes = nodes.join(buckets.select("node").distinct(), "node", "left_semi")
    members = stored(nodes.join(keyed.select("row_key", "text"), "row_key").drop("row_key"), "members")
    lows = members.select("node", F.struct(*lanes).alias("low"))

    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size"))
    company = buckets.join(sizes, "bucket").groupBy("node").agg(F.sum("size").alias("company"))
    grouped = stored(buckets.join(company.join(lows, "node"), "node"), "grouped")
    texts = members.select("node", "text")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return stored(_confirmed(pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b"), shingle, percent), "links")

    links = labels = None
    for turn in range(ROUNDS):
        if labels is None:
            group, weight, current = F.xxhash64("bucket"), F.col("company"), grouped.withColumn("component", F.col("node"))
        else:
            group, weight = _finer("bucket", "low", "draw"), F.xxhash64("node", "bucket", "draw")
            current = (grouped.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
                       .withColumn("draw", F.explode(F.sequence(F.lit(turn * DRAWS), F.lit(turn * DRAWS + DRAWS - 1)))))
        likely = (_with_leader(current.withColumn("group", group), weight)
                  .filter(estimated_similarity("low", "leader_low") >= percent / 100 - PLAUSIBLE).select("a", "b").distinct())
        found = confirmed(likely)
        links = found if links is None else links.unionByName(found)
        labels = connected_components(links)

    current = buckets.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = current.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least <> most")
    open_nodes = stored(current.join(several.select("bucket"), "bucket").select("node", "component").distinct().join(lows, "node"), "open")
    links = links.unionByName(confirmed(_unlinked_pairs(texts.join(open_nodes.select("node"), "node"), open_nodes, shingle, percent)))
    labels = connected_components(links)

    labelled = signed.join(labels, "node", "left").select(
        "doc_id", "row_key", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).alias("component"))
    smallest = labelled.filter("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return labelled.join(smallest, "component", "left").select(
        "doc_id", "row_key", "n_shingles", "component",
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of every group of near duplicates: that with the smallest id.

    Rows with equal id and text are one group even without words.
    """
    found = near_duplicates(docs, doc_id, text, shingle, percent)
    first = (found.groupBy(F.coalesce("component", "row_key").alias("group"), F.col("component").isNull().alias("alone"))
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.col("row_key"))).alias("first"))
             .select(F.col("first.row_key").alias("row key")))
    keyed = docs.withColumn("row key", F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`"))).dropDuplicates(["row key"])
    return keyed.join(first, "row key", "left_semi").drop("row key")
