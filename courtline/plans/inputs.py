"""Shared inputs of the jobs: the clean games and the team-season table.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the tables as
``<name>.parquet``.  The helpers here build the common first steps lazily;
Spark plans each job as one DAG and reuses exchanges it can share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import games as G
from courtline.operators import matchups as M
from courtline.operators import stats as S
from courtline.session import checkpoint_root
from courtline.sources import tables

# SQL shared by the reference queries: the latest version of every game,
# kept when valid.  DuckDB dialect, over views named after the tables.
VALID_GAMES_CTE = """
latest AS (
  SELECT * FROM game_results
  QUALIFY row_number() OVER (PARTITION BY GameSeq ORDER BY LoadedAt DESC) = 1),
games AS (
  SELECT * FROM latest
  WHERE WScore IS NOT NULL AND LScore IS NOT NULL AND LScore >= 0
    AND LScore < WScore AND WScore <= 200 AND WTeamID <> LTeamID),
regular AS (SELECT * FROM games WHERE Stage = 'regular'),
team_games AS (
  SELECT GameSeq, League, Season, DayNum, Stage, NumOT, WTeamID AS TeamID, LTeamID AS OppID,
         1 AS WinFlag, WScore AS PointsScored, LScore AS PointsAllowed
  FROM games
  UNION ALL
  SELECT GameSeq, League, Season, DayNum, Stage, NumOT, LTeamID, WTeamID, 0, LScore, WScore
  FROM games),
team_season_stats AS (
  SELECT League, Season, TeamID, sum(WinFlag)::BIGINT AS Wins,
         (count(*) - sum(WinFlag))::BIGINT AS Losses, count(*)::BIGINT AS GamesPlayed,
         sum(WinFlag) / count(*) AS WinPct, avg(PointsScored) AS AvgPointsScored,
         avg(PointsAllowed) AS AvgPointsAllowed,
         avg(PointsScored) - avg(PointsAllowed) AS PointDiff
  FROM team_games WHERE Stage = 'regular' GROUP BY League, Season, TeamID),
one_seed AS (
  SELECT League, Season, TeamID, min(Seed) AS Seed
  FROM tourney_seeds GROUP BY League, Season, TeamID),
team_season_table AS (
  SELECT s.*, o.Seed,
         CASE WHEN regexp_matches(trim(substr(o.Seed, 2, 2)), '^[+-]?[0-9]+$')
              THEN TRY_CAST(trim(substr(o.Seed, 2, 2)) AS INTEGER) END AS SeedNumber
  FROM team_season_stats s
  LEFT JOIN one_seed o USING (League, Season, TeamID)
  WHERE EXISTS (SELECT 1 FROM teams t WHERE t.TeamID = s.TeamID AND t.League = s.League))
"""


def with_games(sql: str) -> str:
    """Prefix a reference query with the shared CTEs.

    ``sql`` is either a final SELECT or further CTEs followed by the SELECT.
    """
    body = sql.strip()
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return "WITH " + VALID_GAMES_CTE.strip() + joiner + body


def raw_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.game_results(spark, data_dir)


def latest_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every game, valid or not, from the feed as it is now."""
    return G.latest_versions(tables.game_results(spark, data_dir))


def valid_games(spark: SparkSession, data_dir: str, stages: tuple[str, ...] | None = None) -> DataFrame:
    """Latest valid version of every game, optionally of some stages only."""
    games = latest_games(spark, data_dir).filter(G.valid_game())
    if stages is not None:
        games = games.filter(F.col("Stage").isin(*stages))
    return games


def requested_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid games of the seasons that matchups are requested for; no others bear on a request."""
    seasons = M.requested_pairs(tables.matchup_requests(spark, data_dir)).select("Season").distinct()
    games = valid_games(spark, data_dir).join(F.broadcast(seasons), "Season", "left_semi")
    return games.select("GameSeq", "League", "Season", "Stage", "DayNum", "WTeamID", "WScore", "LTeamID", "LScore")


def regular_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_games(spark, data_dir, ("regular",))


def team_season_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.team_season_table(regular_games(spark, data_dir),
                               tables.teams(spark, data_dir),
                               tables.tourney_seeds(spark, data_dir))


def regular_team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.team_games(regular_games(spark, data_dir)).drop("Stage", "NumOT", "OppID", "Loc")


def reused(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in the shared folder when a plan reads it several times.

    Exact quantiles read their input twice and the imputation a third time;
    for a derived table such as the matchup features, writing it once is
    cheaper than recomputing its joins, and the checkpoint survives executor
    loss.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ordered(df: DataFrame, *cols: str) -> DataFrame:
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
