"""Exact, interpolated quantiles without holding a group in one task.

Spark's exact ``percentile`` merges a value -> count map per group in a single
task, so its memory grows with the distinct values of the group.  Here values
are reduced to (value, count) rows, each group's values are split into ranges,
and running counts over the ranges give every value its ranks.  The quantile of
probability p is read off at position h = p (n - 1) of the sorted values, with
linear interpolation, as numpy and DuckDB's ``quantile_cont`` do.

Approximate quantiles choose the edges of the ranges.  They only balance the
work: any edges give the same answer.  The edges are written once to the
checkpoint folder, because every pass must see the same ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.windows import blocked_running
from courtline.session import checkpoint_root

# Ranges that a group's distinct values are split into; each is sorted by one task.
DEFAULT_RANGES = 200


def exact_quantiles(df: DataFrame, cols: list[str], by: list[str], probs: list[float],
                    ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Rows (by..., Feature, P, Value): the exact quantile P of each column per group.

    NULL values are ignored; a group with no value in a column has no row.
    """
    parts = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    long = df.select(*by, F.expr(f"stack({len(cols)}, {parts}) AS (Feature, x)")) \
        .filter(F.col("x").isNotNull())
    keys = by + ["Feature"]
    counts = long.groupBy(*keys, "x").agg(F.count(F.lit(1)).alias("_c"))

    checkpoint_root(df.sparkSession)
    groups = counts.groupBy(*keys).agg(
        F.sum("_c").alias("_n"),
        F.percentile_approx("x", [i / ranges for i in range(1, ranges)], 10 * ranges).alias("_edges")
    ).checkpoint()
    same_group = reduce(lambda a, b: a & b, [F.col(f"c.{k}").eqNullSafe(F.col(f"g.{k}")) for k in keys])
    ranged = counts.alias("c").join(groups.alias("g"), same_group).select(
        "c.*", "_n", F.size(F.filter("_edges", lambda edge: edge < F.col("x"))).alias("_range"))
    running = blocked_running(ranged, keys, [F.col("x")], {"_block": F.col("_range")}, {"_upto": F.col("_c")})

    h = F.col("P") * (F.col("_n") - 1)

    def at(position):
        covered = (F.col("_upto") - F.col("_c") <= position) & (position < F.col("_upto"))
        return F.max(F.when(covered, F.col("x")))

    picked = running.withColumn("P", F.explode(F.array(*[F.lit(float(p)) for p in probs]))) \
        .groupBy(*keys, "P").agg(at(F.floor(h)).alias("_low"), at(F.ceil(h)).alias("_high"),
                                 F.first(h - F.floor(h)).alias("_part"))
    value = F.col("_low") + F.col("_part") * (F.col("_high") - F.col("_low"))
    return picked.select(*keys, "P", value.alias("Value"))


def exact_medians_wide(df: DataFrame, cols: list[str], by: list[str], prefix: str = "_fill_") -> DataFrame:
    """One row per group with ``prefix + column`` = the exact median of each column."""
    q = exact_quantiles(df, cols, by, [0.5])
    wide = q.groupBy(*by).pivot("Feature", cols).agg(F.first("Value"))
    return wide.select(*by, *[F.col(c).alias(f"{prefix}{c}") for c in cols])
