"""Skew-proof row numbers and running sums.

A plain ``Window.partitionBy(key).orderBy(...)`` sorts each key's rows in a
single task.  When one key holds a large share of all rows (one team, one
league-season, one class of labels) that task becomes the job.  The helpers
here split every key into *blocks*: a coarser prefix of the sort order, such
as (DayNum, GameSeq div 1024).  Work then runs in three steps:

1. aggregate per (key, block): a hash aggregate with map-side combine;
2. a window over the small per-block table gives each block its offset
   (the totals of all earlier blocks of the same key);
3. a window per (key, block), bounded by the block size, numbers or sums the
   rows, and the block offset is added back by an equi-join on (key, block).

The block columns must be monotone in the sort order within a key: every row
of an earlier block sorts before every row of a later block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per block for a unique integer sort key divided into ranges.
DEFAULT_BLOCK_ROWS = 1024


def block_of(col: str, rows: int = DEFAULT_BLOCK_ROWS) -> Column:
    """A range block of a unique integer key (e.g. GameSeq div 1024)."""
    return F.floor(F.col(col) / F.lit(rows))


def blocked_running(df: DataFrame, keys: list[str], order: list[Column],
                    blocks: dict[str, Column], sums: dict[str, Column],
                    count_name: str | None = None, include_current: bool = True) -> DataFrame:
    """Running sums (and a running row count) over ``order`` within ``keys``.

    ``blocks`` maps block column names to expressions that are monotone in
    ``order``.  ``sums`` maps output names to the per-row values to add up.
    ``count_name`` adds the 1-based row position.  With ``include_current``
    false the totals cover only earlier rows.
    """
    value_cols = dict(sums)
    if count_name:
        value_cols[count_name] = F.lit(1).cast("bigint")
    tmp = {name: f"_v_{i}" for i, name in enumerate(value_cols)}
    # key and block as one column: NULLs are equal in it, and rows placed by it for the window stay for the join
    at = F.struct(*keys, *[expr.alias(b) for b, expr in blocks.items()]).alias("_at")
    staged = df.select("*", at, *[expr.alias(tmp[n]) for n, expr in value_cols.items()])

    per_block = staged.groupBy("_at").agg(*[F.sum(tmp[n]).alias(f"_blk{tmp[n]}") for n in value_cols])
    before = (Window.partitionBy(*[f"_at.{k}" for k in keys]).orderBy(*[f"_at.{b}" for b in blocks])
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_block.select(
        "_at", *[F.coalesce(F.sum(f"_blk{tmp[n]}").over(before), F.lit(0)).alias(f"_off{tmp[n]}")
                 for n in value_cols])

    end = 0 if include_current else -1
    within = Window.partitionBy("_at").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    inner = staged.select(
        "*", *[F.coalesce(F.sum(tmp[n]).over(within), F.lit(0)).alias(f"_in{tmp[n]}")
               for n in value_cols])
    return inner.join(offsets, "_at").select(
        *[F.col(f"_at.{c}").alias(c) if c in keys else F.col(c) for c in df.columns],
        *[(F.col(f"_in{tmp[n]}") + F.col(f"_off{tmp[n]}")).alias(n) for n in value_cols])


def blocked_row_number(df: DataFrame, keys: list[str], order: list[Column],
                       blocks: dict[str, Column], name: str) -> DataFrame:
    """1-based ``row_number()`` over ``order`` within ``keys``, split into blocks."""
    return blocked_running(df, keys, order, blocks, {}, count_name=name)
