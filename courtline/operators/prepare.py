"""Model preparation: imputation, scaling, repeatable splits and folds.

Fitted statistics (medians, means, standard deviations) are computed with one
grouped aggregate per league and joined back; the statistics table has one row
per league, so broadcasting it is bounded by the number of leagues.

Splits and folds depend only on a seed and each row's ID: rows are ranked
within their class by ``xxhash64(seed, ID)``, so the assignment is the same
whatever the partitioning or row order.  Ranking uses the blocked row number
(blocks = top bits of the hash), so a class holding most rows is still
numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.operators.quantiles import exact_medians_wide
from courtline.operators.windows import blocked_row_number

HASH_BLOCK_BITS = 10


def _stats_join(df: DataFrame, stats: DataFrame, by: list[str]) -> DataFrame:
    return df.join(F.broadcast(stats), by, "left")


def fit_medians(df: DataFrame, features: list[str], by: list[str]) -> DataFrame:
    """Exact median (interpolated between the two middle values) per group.

    Computed by :func:`courtline.operators.quantiles.exact_quantiles`, so no
    group's values are gathered in one task.  A feature without values in a
    group gets a NULL fill.
    """
    return exact_medians_wide(df, features, by)


def fit_means(df: DataFrame, features: list[str], by: list[str]) -> DataFrame:
    return df.groupBy(*by).agg(*[F.avg(F.col(c).cast("double")).alias(f"_fill_{c}") for c in features])


def apply_fill(df: DataFrame, fills: DataFrame, features: list[str], by: list[str]) -> DataFrame:
    """Replace NULL features by the group's fitted value; non-null values cast to double."""
    j = _stats_join(df, fills, by)
    cols = [F.coalesce(F.col(c).cast("double"), F.col(f"_fill_{c}")).alias(c) if c in features
            else F.col(c) for c in df.columns]
    return j.select(*cols)


def impute(df: DataFrame, features: list[str], by: list[str], strategy: str = "median") -> DataFrame:
    """Fill NULL features with the group's median or mean over ``df`` itself."""
    fit = fit_medians if strategy == "median" else fit_means
    return apply_fill(df, fit(df, features, by), features, by)


def fit_scaler(df: DataFrame, features: list[str], by: list[str]) -> DataFrame:
    """Per-group mean and population standard deviation of each feature."""
    aggs = []
    for c in features:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"_mu_{c}"), F.stddev_pop(x).alias(f"_sd_{c}")]
    return df.groupBy(*by).agg(*aggs)


def apply_scaler(df: DataFrame, scaler: DataFrame, features: list[str], by: list[str]) -> DataFrame:
    """z = (x - mean) / std; a zero std gives 0; NULL stays NULL."""
    j = _stats_join(df, scaler, by)

    def z(c: str) -> Column:
        x = F.col(c).cast("double")
        sd = F.col(f"_sd_{c}")
        return F.when(x.isNull(), F.lit(None).cast("double")) \
            .when(sd == 0, F.lit(0.0)).otherwise((x - F.col(f"_mu_{c}")) / sd).alias(c)

    return j.select(*[z(c) if c in features else F.col(c) for c in df.columns])


def standard_scale(df: DataFrame, features: list[str], by: list[str]) -> DataFrame:
    return apply_scaler(df, fit_scaler(df, features, by), features, by)


def hash_rank(df: DataFrame, keys: list[str], seed: int, id_col: str = "ID") -> DataFrame:
    """Add ``_rank`` (1-based, by seeded hash of the ID) and ``_n`` (group size)."""
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    staged = df.withColumn("_h", h)
    ranked = blocked_row_number(
        staged, keys, [F.col("_h"), F.col(id_col)],
        {"_b_hash": F.shiftright(F.col("_h"), 64 - HASH_BLOCK_BITS)}, "_rank")
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_n")
    cond = F.lit(True)
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_key{i}"))
    out = ranked.join(F.broadcast(sizes), cond, "inner")
    return out.select(*[c for c in ranked.columns if c != "_h"], "_n")


def split_sides(df: DataFrame, keys: list[str], seed: int = 42, test_share: float = 0.2,
                id_col: str = "ID") -> DataFrame:
    """Side 'test' for the first ceil(test_share * n) hashed rows of each group."""
    r = hash_rank(df, keys, seed, id_col)
    # round first so that e.g. 15 * 0.2 counts as exactly 3
    test_rows = F.ceil(F.round(F.col("_n") * F.lit(test_share), 9))
    side = F.when(F.col("_rank") <= test_rows, F.lit("test")) \
        .otherwise(F.lit("train"))
    return r.withColumn("Side", side).drop("_rank", "_n")


def assign_folds(df: DataFrame, keys: list[str], k: int = 5, seed: int = 42,
                 id_col: str = "ID") -> DataFrame:
    """Fold = (hashed rank - 1) mod k within each group, so sizes differ by at most 1."""
    r = hash_rank(df, keys, seed, id_col)
    return r.withColumn("Fold", F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop("_rank", "_n")
