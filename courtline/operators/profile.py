"""Profiling operators: nulls, numeric summaries, histograms, densities, defects.

Every summary is a single grouped aggregate.  Where a computation needs a
grid (histogram bins, density points) the grid is a fixed-size range and the
data side is first reduced to per-value counts, whose size is bounded by the
value domain (scores are at most 200), so the cross product stays small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.keys import VENUES, clean_venue
from courtline.operators.quantiles import exact_quantiles


def _stack(cols: list[str], value_type: str) -> Column:
    """``stack`` expression turning columns into (ColumnName, x) rows."""
    parts = ", ".join(f"'{c}', CAST(`{c}` AS {value_type})" for c in cols)
    return F.expr(f"stack({len(cols)}, {parts}) AS (ColumnName, x)")


def null_profile(raw: DataFrame) -> DataFrame:
    """Rows, NULL count and NULL share of every column, in one pass."""
    cols = raw.columns
    agg = raw.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    parts = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    long = agg.select("_rows", F.expr(f"stack({len(cols)}, {parts}) AS (ColumnName, Nulls)"))
    return long.select("ColumnName", F.col("_rows").alias("Rows"), "Nulls",
                       (F.col("Nulls") / F.col("_rows")).alias("NullShare"))


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column.

    Quartiles are exact (linear interpolation between order statistics) and
    come from :func:`courtline.operators.quantiles.exact_quantiles`.
    """
    long = df.select(_stack(cols, "DOUBLE")).filter(F.col("x").isNotNull())
    agg = long.groupBy("ColumnName").agg(
        F.count(F.lit(1)).alias("Count"), F.avg("x").alias("Mean"),
        F.stddev_samp("x").alias("Std"), F.min("x").alias("Min"), F.max("x").alias("Max"))
    q = exact_quantiles(df, cols, [], [0.25, 0.5, 0.75])
    quartiles = q.groupBy(F.col("Feature").alias("ColumnName")).pivot("P", [0.25, 0.5, 0.75]) \
        .agg(F.first("Value"))
    quartiles = quartiles.toDF("ColumnName", "Q25", "Q50", "Q75")
    return agg.join(quartiles, "ColumnName", "left").select(
        "ColumnName", "Count", "Mean", "Std", "Min", "Q25", "Q50", "Q75", "Max")


def location_counts(games: DataFrame) -> DataFrame:
    """Games per (League, cleaned WLoc), most common first within a league."""
    v = games.select("League", clean_venue("WLoc").alias("WLoc")).filter(F.col("WLoc").isNotNull())
    counts = v.groupBy("League", "WLoc").agg(F.count(F.lit(1)).alias("Games"))
    return counts.orderBy("League", F.desc("Games"), "WLoc")


def histogram(values: DataFrame, variable: str, bins: int = 30) -> DataFrame:
    """Equal-width bins of column ``x`` over [min, max]; the top bin is closed.

    The bin of a value is min(bins, 1 + floor(bins (x - lo) / (hi - lo))).
    Empty bins appear with Count 0.
    """
    spark = values.sparkSession
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = F.col("hi") - F.col("lo")
    binned = values.crossJoin(F.broadcast(bounds)).select(
        F.when(width == 0, F.lit(1)).otherwise(
            F.least(F.lit(bins), 1 + F.floor(bins * (F.col("x") - F.col("lo")) / width))
        ).cast("int").alias("Bin"))
    counts = binned.groupBy("Bin").agg(F.count(F.lit(1)).alias("Count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("Bin"))
    edges = grid.crossJoin(F.broadcast(bounds)).select(
        "Bin",
        (F.col("lo") + (F.col("Bin") - 1) * (F.col("hi") - F.col("lo")) / bins).alias("Lo"),
        (F.col("lo") + F.col("Bin") * (F.col("hi") - F.col("lo")) / bins).alias("Hi"))
    return (edges.join(counts, "Bin", "left")
            .select(F.lit(variable).alias("Variable"), "Bin", "Lo", "Hi",
                    F.coalesce(F.col("Count"), F.lit(0)).cast("bigint").alias("Count")))


def density_curve(values: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of column ``x`` on an evenly spaced grid.

    Bandwidth h = s * n^(-1/5) with s the sample standard deviation.  The data
    side is reduced to (value, count) first, so the grid cross product is
    bounded by the number of distinct values times the grid size.
    """
    spark = values.sparkSession
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"),
                       F.min("x").alias("lo"), F.max("x").alias("hi"))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n"), F.lit(-0.2)))
    counts = values.groupBy(F.col("x").alias("_v")).agg(F.count(F.lit(1)).alias("c"))
    step = (F.col("hi") - F.col("lo")) / (points - 1)
    grid = spark.range(1, points + 1).select(F.col("id").cast("int").alias("Point")) \
        .crossJoin(F.broadcast(stats)).select(
            "Point", (F.col("lo") + (F.col("Point") - 1) * step).alias("X"), "n", "h")
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    contrib = grid.crossJoin(F.broadcast(counts)).select(
        "Point", "X",
        (F.col("c") * F.exp(-F.pow(F.col("X") - F.col("_v"), 2) / (2 * F.pow(F.col("h"), 2))) / norm)
        .alias("d"))
    return contrib.groupBy("Point", "X").agg(F.sum("d").alias("Density"))


def quality_report(raw: DataFrame, teams: DataFrame) -> DataFrame:
    """Counts of each defect kind per (League, Season) of the raw feed."""
    all_cols = raw.columns
    distinct_rows = raw.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("_copies"))
    latest = raw.groupBy("GameSeq").agg(F.max("LoadedAt").alias("_latest"))
    listed = teams.select(F.col("TeamID").alias("_tid")).distinct()
    w_listed = listed.select(F.col("_tid").alias("WTeamID"), F.lit(True).alias("_w_ok"))
    l_listed = listed.select(F.col("_tid").alias("LTeamID"), F.lit(True).alias("_l_ok"))
    rows = (distinct_rows.join(latest, "GameSeq", "left")
            .join(w_listed, "WTeamID", "left")
            .join(l_listed, "LTeamID", "left"))
    w, l = F.col("WScore"), F.col("LScore")
    both = w.isNotNull() & l.isNotNull()
    bad_score = both & ~((l >= 0) & (l < w) & (w <= 200))
    return rows.groupBy("League", "Season").agg(
        F.sum("_copies").cast("bigint").alias("RawRows"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("RepeatedRows"),
        F.count_if(F.col("LoadedAt") < F.col("_latest")).alias("Superseded"),
        F.count_if(w.isNull() | l.isNull()).alias("NullScore"),
        F.count_if(bad_score).alias("BadScore"),
        F.count_if(F.col("WTeamID") == F.col("LTeamID")).alias("SameTeam"),
        F.count_if(F.col("WLoc").isNull()).alias("NullWLoc"),
        F.count_if(F.col("WLoc").isNotNull() & ~F.col("WLoc").isin(*VENUES)).alias("BadWLoc"),
        F.count_if(F.col("_w_ok").isNull() | F.col("_l_ok").isNull()).alias("Unlisted"),
    )


def arrival_delays(raw: DataFrame, seasons: DataFrame) -> DataFrame:
    """Distinct raw rows with GameDate and Delay (days from game-date midnight UTC)."""
    days = seasons.select("League", "Season", "DayZero").dropDuplicates(["League", "Season"])
    rows = raw.distinct().join(F.broadcast(days), ["League", "Season"], "left")
    game_date = F.date_add(F.col("DayZero"), F.col("DayNum"))
    micros_per_day = 86400 * 1_000_000
    delay = (F.unix_micros(F.col("LoadedAt"))
             - F.unix_date(game_date).cast("bigint") * micros_per_day) / F.lit(float(micros_per_day))
    return rows.withColumns({"GameDate": game_date, "Delay": delay})


def late_arrivals(raw: DataFrame, seasons: DataFrame, late_days: float = 3) -> DataFrame:
    """Per (League, Season): rows, rows later than ``late_days``, longest delay."""
    d = arrival_delays(raw, seasons)
    agg = d.groupBy("League", "Season").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count_if(F.col("Delay") > late_days).alias("LateRows"),
        F.max("Delay").alias("MaxDelayDays"))
    return agg.withColumn("LateShare", F.col("LateRows") / F.col("Rows"))
