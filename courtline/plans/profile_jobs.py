"""Profiling and monitoring jobs over the raw feed and the clean games."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.operators import games as G
from courtline.operators import profile as P
from courtline.plans.inputs import valid_games, with_games
from courtline.sources import tables

log = logging.getLogger(__name__)

NUMERIC_GAME_COLUMNS = ["Season", "DayNum", "WScore", "LScore", "NumOT"]


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw results feed."""
    return P.null_profile(tables.game_results(spark, data_dir))


NULL_PROFILE_SQL = """
WITH n AS (
  SELECT count(*) AS r, count(*) - count(GameSeq) AS GameSeq, count(*) - count(League) AS League,
         count(*) - count(Stage) AS Stage, count(*) - count(Season) AS Season,
         count(*) - count(DayNum) AS DayNum, count(*) - count(WTeamID) AS WTeamID,
         count(*) - count(WScore) AS WScore, count(*) - count(LTeamID) AS LTeamID,
         count(*) - count(LScore) AS LScore, count(*) - count(WLoc) AS WLoc,
         count(*) - count(NumOT) AS NumOT, count(*) - count(LoadedAt) AS LoadedAt
  FROM game_results)
SELECT ColumnName, r::BIGINT AS Rows, Nulls::BIGINT AS Nulls, Nulls / r AS NullShare
FROM n UNPIVOT (Nulls FOR ColumnName IN (GameSeq, League, Stage, Season, DayNum, WTeamID, WScore,
                                         LTeamID, LScore, WLoc, NumOT, LoadedAt))
"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric game column."""
    return P.describe_numeric(valid_games(spark, data_dir), NUMERIC_GAME_COLUMNS)


DESCRIBE_NUMERIC_SQL = with_games("""
l AS (SELECT ColumnName, x::DOUBLE AS x
      FROM (SELECT Season, DayNum, WScore, LScore, NumOT FROM games)
      UNPIVOT (x FOR ColumnName IN (Season, DayNum, WScore, LScore, NumOT)))
SELECT ColumnName, count(*)::BIGINT AS Count, avg(x) AS Mean, stddev_samp(x) AS Std,
       min(x) AS Min, quantile_cont(x, 0.25) AS Q25, quantile_cont(x, 0.5) AS Q50,
       quantile_cont(x, 0.75) AS Q75, max(x) AS Max
FROM l GROUP BY ColumnName
""")


def location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games per winner venue (H, A, N) per league, most common first."""
    return P.location_counts(valid_games(spark, data_dir))


LOCATION_COUNTS_SQL = with_games("""
SELECT League, upper(trim(WLoc)) AS WLoc, count(*)::BIGINT AS Games FROM games
WHERE upper(trim(WLoc)) IN ('H', 'A', 'N')
GROUP BY ALL ORDER BY League, Games DESC, WLoc
""")


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width bins of winning score and of winning margin, empty bins included."""
    games = valid_games(spark, data_dir)
    score = P.histogram(games.select(F.col("WScore").cast("double").alias("x")), "WScore", bins)
    margin = P.histogram(games.select((F.col("WScore") - F.col("LScore")).cast("double").alias("x")),
                         "Margin", bins)
    return score.unionByName(margin)


SCORE_HISTOGRAM_SQL = with_games("""
v AS (SELECT 'WScore' AS Variable, WScore::DOUBLE AS x FROM games
      UNION ALL SELECT 'Margin', (WScore - LScore)::DOUBLE FROM games),
b AS (SELECT Variable, min(x) AS lo, max(x) AS hi FROM v GROUP BY Variable),
c AS (SELECT v.Variable, CASE WHEN hi = lo THEN 1
                              ELSE least(30, 1 + floor(30 * (x - lo) / (hi - lo)))::INTEGER END AS Bin,
             count(*) AS n
      FROM v JOIN b USING (Variable) GROUP BY ALL),
g AS (SELECT Variable, lo, hi, range::INTEGER AS Bin FROM b, range(1, 31))
SELECT g.Variable, g.Bin, lo + (g.Bin - 1) * (hi - lo) / 30 AS Lo, lo + g.Bin * (hi - lo) / 30 AS Hi,
       coalesce(n, 0)::BIGINT AS Count
FROM g LEFT JOIN c ON c.Variable = g.Variable AND c.Bin = g.Bin
""")


def density_curve(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of winning scores on a 200-point grid."""
    values = valid_games(spark, data_dir).select(F.col("WScore").cast("double").alias("x"))
    return P.density_curve(values, points)


DENSITY_CURVE_SQL = with_games("""
s AS (SELECT count(*) AS n, stddev_samp(WScore) AS sd, min(WScore)::DOUBLE AS lo,
             max(WScore)::DOUBLE AS hi FROM games),
p AS (SELECT range::INTEGER AS Point, lo + (range - 1) * (hi - lo) / 199 AS X, n,
             sd * pow(n, -0.2) AS h FROM s, range(1, 201))
SELECT Point, X, sum(exp(-pow(X - WScore, 2) / (2 * h * h)) / (n * h * sqrt(2 * pi()))) AS Density
FROM p, games GROUP BY Point, X
""")


def approx_score_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of total points per league-season.

    ``percentile_approx`` returns values that occur in the data, within a
    rank error of n / accuracy, with bounded memory per group.
    """
    games = valid_games(spark, data_dir).select(
        "League", "Season", (F.col("WScore") + F.col("LScore")).alias("total"))
    q = F.percentile_approx("total", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = games.groupBy("League", "Season").agg(q.alias("_q"))
    return agg.select("League", "Season", *[F.col("_q")[i].cast("int").alias(n)
                                            for i, n in enumerate(["P25", "P50", "P75", "P90"])])


def approx_distinct_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct opponents, games and seasons of every team.

    A sketch's error bound holds only with high probability, and one collision
    breaks 5% for a team with few opponents.  Games are first counted per
    opponent and season, which leaves few rows, so the exact counts cost little.
    """
    tg = G.team_games(valid_games(spark, data_dir), venue=False)
    met = tg.groupBy("League", "TeamID", "OppID", "Season").agg(F.count(F.lit(1)).alias("_games"))
    opponents = met.groupBy("League", "TeamID", "OppID").agg(F.sum("_games").alias("_games"), F.collect_set("Season").alias("_seasons"))
    return opponents.groupBy("League", "TeamID").agg(
        F.count(F.lit(1)).alias("Opponents"), F.sum("_games").alias("Games"),
        F.size(F.array_distinct(F.flatten(F.collect_set("_seasons")))).cast("bigint").alias("Seasons"))


def results_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts per league-season of the raw feed, for monitoring."""
    return P.quality_report(tables.game_results(spark, data_dir), tables.teams(spark, data_dir))


RESULTS_QUALITY_REPORT_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM game_results GROUP BY ALL),
m AS (SELECT GameSeq, max(LoadedAt) AS latest FROM game_results GROUP BY GameSeq),
t AS (SELECT DISTINCT TeamID FROM teams)
SELECT League, Season, sum(copies)::BIGINT AS RawRows, sum(copies - 1)::BIGINT AS RepeatedRows,
       count(*) FILTER (WHERE d.LoadedAt < m.latest)::BIGINT AS Superseded,
       count(*) FILTER (WHERE WScore IS NULL OR LScore IS NULL)::BIGINT AS NullScore,
       count(*) FILTER (WHERE WScore IS NOT NULL AND LScore IS NOT NULL
                        AND NOT (LScore >= 0 AND LScore < WScore AND WScore <= 200))::BIGINT AS BadScore,
       count(*) FILTER (WHERE WTeamID = LTeamID)::BIGINT AS SameTeam,
       count(*) FILTER (WHERE WLoc IS NULL)::BIGINT AS NullWLoc,
       count(*) FILTER (WHERE WLoc IS NOT NULL AND WLoc NOT IN ('H', 'A', 'N'))::BIGINT AS BadWLoc,
       count(*) FILTER (WHERE WTeamID NOT IN (SELECT TeamID FROM t)
                           OR LTeamID NOT IN (SELECT TeamID FROM t))::BIGINT AS Unlisted
FROM d JOIN m USING (GameSeq)
GROUP BY League, Season
"""


def late_arrival_report(spark: SparkSession, data_dir: str, late_days: float = 3) -> DataFrame:
    """Per league-season, rows that arrived more than ``late_days`` after the game date."""
    return P.late_arrivals(tables.game_results(spark, data_dir), tables.seasons(spark, data_dir),
                           late_days)


LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM game_results),
x AS (SELECT d.League, d.Season,
             (epoch_us(d.LoadedAt) - epoch_us(CAST(s.DayZero + d.DayNum AS TIMESTAMP))) / 86400e6 AS Delay
      FROM d LEFT JOIN (SELECT DISTINCT League, Season, DayZero FROM seasons) s USING (League, Season))
SELECT League, Season, count(*)::BIGINT AS Rows, count(*) FILTER (WHERE Delay > 3)::BIGINT AS LateRows,
       max(Delay) AS MaxDelayDays, count(*) FILTER (WHERE Delay > 3) / count(*) AS LateShare
FROM x GROUP BY League, Season
"""


# --- catalog and bundle checks --------------------------------------------------

# Catalog entries: dataset name -> (table, stage or None), resolved per league.
CATALOG = {
    "regular_results": ("game_results", "regular"),
    "tourney_results": ("game_results", "tourney"),
    "teams": ("teams", None),
    "seeds": ("tourney_seeds", None),
    "seasons": ("seasons", None),
}
LEAGUES = ("M", "W")


def resolve_dataset(spark: SparkSession, data_dir: str, dataset: str, league: str | None) -> DataFrame:
    """The slice of a named dataset for one league (requests have no league)."""
    if dataset == "requests":
        return tables.matchup_requests(spark, data_dir).withColumn("League", F.lit(None).cast("string"))
    table, stage = CATALOG[dataset]
    df = tables.read_table(spark, data_dir, table).filter(F.col("League") == F.lit(league))
    return df.filter(F.col("Stage") == stage) if stage is not None else df


def dataset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of every (dataset, league) slice, empty slices included.

    Each table is scanned once with a grouped count; the fixed list of catalog
    entries supplies the rows for empty slices.
    """
    games = tables.game_results(spark, data_dir).groupBy("League", "Stage").count().select(
        F.concat(F.col("Stage"), F.lit("_results")).alias("Dataset"), "League", "count")
    others = [tables.read_table(spark, data_dir, t).groupBy("League").count()
              .select(F.lit(name).alias("Dataset"), "League", "count")
              for name, t in (("teams", "teams"), ("seeds", "tourney_seeds"), ("seasons", "seasons"))]
    requests = tables.matchup_requests(spark, data_dir).agg(F.count(F.lit(1)).alias("count")) \
        .select(F.lit("requests").alias("Dataset"), F.lit(None).cast("string").alias("League"), "count")
    counts = games
    for o in others + [requests]:
        counts = counts.unionByName(o)
    widths = {name: len(tables.SCHEMAS[t].fields) for name, (t, _) in CATALOG.items()}
    entries = [(name, lg, widths[name]) for name in CATALOG for lg in LEAGUES]
    entries.append(("requests", None, len(tables.REQUESTS_SCHEMA.fields) + 1))
    grid = spark.createDataFrame(entries, "Dataset string, League string, Columns int")
    return grid.join(counts, grid["Dataset"].eqNullSafe(counts["Dataset"])
                     & grid["League"].eqNullSafe(counts["League"]), "left").select(
        grid["Dataset"], grid["League"], F.coalesce(counts["count"], F.lit(0)).alias("Rows"),
        grid["Columns"])


DATASET_CATALOG_SQL = """
WITH grid(Dataset, League, Columns) AS (VALUES
  ('regular_results', 'M', 12), ('regular_results', 'W', 12),
  ('tourney_results', 'M', 12), ('tourney_results', 'W', 12),
  ('teams', 'M', 5), ('teams', 'W', 5), ('seeds', 'M', 4), ('seeds', 'W', 4),
  ('seasons', 'M', 7), ('seasons', 'W', 7), ('requests', NULL, 2)),
c AS (
  SELECT Stage || '_results' AS Dataset, League, count(*) AS n FROM game_results GROUP BY ALL
  UNION ALL SELECT 'teams', League, count(*) FROM teams GROUP BY League
  UNION ALL SELECT 'seeds', League, count(*) FROM tourney_seeds GROUP BY League
  UNION ALL SELECT 'seasons', League, count(*) FROM seasons GROUP BY League
  UNION ALL SELECT 'requests', NULL, count(*) FROM matchup_requests)
SELECT g.Dataset, g.League, coalesce(c.n, 0)::BIGINT AS Rows, g.Columns::INTEGER AS Columns
FROM grid g LEFT JOIN c ON g.Dataset = c.Dataset AND g.League IS NOT DISTINCT FROM c.League
"""


class BundleError(ValueError):
    """A league's tournament tables failed to load all or nothing."""


# Tournament bundle: name -> (table, stage or None, required columns).
BUNDLE_TABLES = {
    "results": ("game_results", "tourney", ()),
    "seeds": ("tourney_seeds", None, ("Season", "TeamID")),
}


def tournament_bundle_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league and tournament table: raw rows, validity, and all-or-nothing status."""
    parts = []
    for name, (table, stage, required) in BUNDLE_TABLES.items():
        df = tables.read_table(spark, data_dir, table)
        if stage is not None:
            df = df.filter(F.col("Stage") == stage)
        has_cols = set(required) <= set(tables.stored_columns(spark, data_dir, table))
        parts.append(df.groupBy("League").count().select(
            "League", F.lit(name).alias("TableName"), F.col("count").alias("Rows"),
            F.lit(has_cols).alias("_cols")))
    counts = parts[0].unionByName(parts[1])
    grid = spark.createDataFrame([(lg, n) for lg in LEAGUES for n in BUNDLE_TABLES],
                                 "League string, TableName string")
    rows = grid.join(counts, ["League", "TableName"], "left").select(
        "League", "TableName", F.coalesce("Rows", F.lit(0)).alias("Rows"),
        ((F.coalesce("Rows", F.lit(0)) > 0) & F.coalesce("_cols", F.lit(True))).alias("Ok"))
    return rows.withColumn("BundleOk", F.min(F.col("Ok").cast("int")).over(
        Window.partitionBy("League")) == 1)


TOURNAMENT_BUNDLE_CHECK_SQL = """
WITH grid(League, TableName) AS (VALUES ('M', 'results'), ('M', 'seeds'), ('W', 'results'), ('W', 'seeds')),
c AS (SELECT League, 'results' AS TableName, count(*) AS n FROM game_results WHERE Stage = 'tourney' GROUP BY League
      UNION ALL SELECT League, 'seeds', count(*) FROM tourney_seeds GROUP BY League),
r AS (SELECT g.League, g.TableName, coalesce(n, 0)::BIGINT AS Rows, coalesce(n, 0) > 0 AS Ok
      FROM grid g LEFT JOIN c USING (League, TableName))
SELECT *, bool_and(Ok) OVER (PARTITION BY League) AS BundleOk FROM r
"""


def load_tournament_bundle(spark: SparkSession, data_dir: str, league: str) -> dict[str, DataFrame]:
    """Load one league's tournament tables, all or nothing.

    Raises :class:`BundleError` when a table is missing, empty, or lacks its
    required columns; otherwise returns the DataFrames by name.
    """
    bundle = {}
    for name, (table, stage, required) in BUNDLE_TABLES.items():
        try:
            df = tables.read_table(spark, data_dir, table)
            columns = tables.stored_columns(spark, data_dir, table)
        except Exception as exc:
            raise BundleError(f"{league}: table {name} cannot be read") from exc
        missing = [c for c in required if c not in columns]
        if missing:
            raise BundleError(f"{league}: table {name} lacks columns {missing}")
        df = df.filter(F.col("League") == league)
        if stage is not None:
            df = df.filter(F.col("Stage") == stage)
        if df.isEmpty():
            raise BundleError(f"{league}: table {name} is empty")
        bundle[name] = df
    log.info("loaded tournament bundle for league %s", league)
    return bundle
