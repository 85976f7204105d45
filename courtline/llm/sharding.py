"""Stable placement of rows on shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own.
The shards take turns claiming their next free slot until all are taken, so
each holds an equal share, and adding or removing a shard moves few other
slots.  A row's key hashes to a slot, and the broadcast table names the shard.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65537  # prime


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard number of every slot; ``slots`` must be prime and no less than the shards."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be named differently, at least one and at most one per slot")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8]) % slots for d in digests]
    step = [int.from_bytes(d[8:16]) % (slots - 1) + 1 for d in digests]
    table, left = [-1] * slots, slots
    while left:
        for shard in range(min(len(shards), left)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            table[at[shard]] = shard
            left -= 1
    return table


def _lookup(spark: SparkSession, shards: list[str], slots: int) -> DataFrame:
    names = F.split(F.lit("\n".join(shards)), "\n")
    table = F.split(F.lit(",".join(map(str, fill_table(shards, slots)))), ",")
    return spark.range(1).select(F.posexplode(table).alias("slot", "number"), names.alias("names")).select(
        "slot", F.element_at("names", F.col("number").cast("int") + 1).alias("shard"))


def place_rows(rows: DataFrame, keys: list[str], shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``row`` (a struct of all columns, so that no name can clash) and its ``shard``; equal keys share a shard.

    The table has a fixed number of slots and is broadcast; rows do not move.
    Null keys are a value like any other.
    """
    slot = F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), F.lit(slots)).cast("int")
    packed = rows.select(F.struct("*").alias("row"), slot.alias("slot"))
    return packed.join(F.broadcast(_lookup(rows.sparkSession, shards, slots)), "slot").select("row", "shard")


def write_shards(rows: DataFrame, path: str, keys: list[str], shards: list[str]) -> DataFrame:
    """Write ``rows`` as Parquet, one folder ``shard=NAME`` per shard, and return them as ``place_rows`` does.

    Spark splits and joins the shards' rows into pieces of its advisory
    partition size while it runs, so neither a large shard nor a key with many
    rows waits for one task, whatever the size of the table.  An empty table
    gives no folders and no rows.
    """
    placed = place_rows(rows, keys, shards)
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return rows.sparkSession.read.schema(placed.schema).parquet(path)
