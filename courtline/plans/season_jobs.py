"""Jobs over games and team-seasons: statistics, splits, seeds, running form.

Each job reads the tables of ``data_dir`` and returns a lazy DataFrame.  The
``*_SQL`` constants state the same result in DuckDB SQL over views named after
the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import form
from courtline.operators import games as G
from courtline.operators import stats as S
from courtline.operators.windows import block_of, blocked_row_number
from courtline.plans.inputs import ordered, regular_games, valid_games, with_games
from courtline.sources import tables


# --- team-season statistics -------------------------------------------------

def team_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season record and scoring of every team in every season."""
    return S.team_season_stats(regular_games(spark, data_dir))


TEAM_SEASON_STATS_SQL = with_games("SELECT * FROM team_season_stats")


def win_loss_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team-season, aggregates over won games and over lost games."""
    return S.win_loss_splits(regular_games(spark, data_dir))


WIN_LOSS_SPLITS_SQL = with_games("""
SELECT League, Season, TeamID, CASE WHEN WinFlag = 1 THEN 'win' ELSE 'loss' END AS Side,
       count(*)::BIGINT AS Games, avg(PointsScored) AS PointsFor,
       avg(PointsAllowed) AS PointsAgainst, coalesce(sum(NumOT), 0)::BIGINT AS OTPeriods
FROM team_games WHERE Stage = 'regular'
GROUP BY League, Season, TeamID, Side
""")


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games, win rate, mean points and overtime periods per game per team-season."""
    return S.season_summary(regular_games(spark, data_dir))


SEASON_SUMMARY_SQL = with_games("""
SELECT League, Season, TeamID, count(*)::BIGINT AS Games, sum(WinFlag) / count(*) AS WinPct,
       avg(PointsScored) AS AvgPointsScored, avg(PointsAllowed) AS AvgPointsAllowed,
       coalesce(sum(NumOT), 0) / count(*) AS OTRate
FROM team_games WHERE Stage = 'regular' GROUP BY League, Season, TeamID
""")


def combine_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-league, per-season summaries appended into one table.

    The per-slice loop becomes a grouping key: slices are disjoint in
    (League, Season), so appending the slices equals one grouped pass, and the
    summary keeps League and Season so the slices stay apart.
    """
    return S.season_summary(regular_games(spark, data_dir))


COMBINE_OUTPUTS_SQL = SEASON_SUMMARY_SQL


def team_stats_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career games, win rate and mean points of every team over all seasons."""
    return S.team_stats_long(regular_games(spark, data_dir))


TEAM_STATS_LONG_SQL = with_games("""
SELECT League, TeamID, count(*)::BIGINT AS games, sum(WinFlag) / count(*) AS win_pct,
       avg(PointsScored) AS avg_points_scored, avg(PointsAllowed) AS avg_points_allowed
FROM team_games WHERE Stage = 'regular' GROUP BY League, TeamID
""")


def win_loss_outer_join(spark: SparkSession, data_dir: str, max_day: int = 30) -> DataFrame:
    """Win and loss aggregates side by side for the games up to ``max_day``."""
    games = regular_games(spark, data_dir).filter(F.col("DayNum") <= max_day)
    return S.win_loss_outer_join(games)


WIN_LOSS_OUTER_JOIN_SQL = with_games("""
w AS (SELECT League, Season, WTeamID AS TeamID, count(*) AS Wins, avg(WScore) AS WinPointsFor,
             avg(LScore) AS WinPointsAgainst, coalesce(sum(NumOT), 0) AS WinOT
      FROM regular WHERE DayNum <= 30 GROUP BY ALL),
l AS (SELECT League, Season, LTeamID AS TeamID, count(*) AS Losses, avg(LScore) AS LossPointsFor,
             avg(WScore) AS LossPointsAgainst, coalesce(sum(NumOT), 0) AS LossOT
      FROM regular WHERE DayNum <= 30 GROUP BY ALL)
SELECT League, Season, TeamID,
       coalesce(Wins, 0)::BIGINT AS Wins, coalesce(WinPointsFor, 0.0) AS WinPointsFor,
       coalesce(WinPointsAgainst, 0.0) AS WinPointsAgainst, coalesce(WinOT, 0)::BIGINT AS WinOT,
       coalesce(Losses, 0)::BIGINT AS Losses, coalesce(LossPointsFor, 0.0) AS LossPointsFor,
       coalesce(LossPointsAgainst, 0.0) AS LossPointsAgainst, coalesce(LossOT, 0)::BIGINT AS LossOT
FROM w FULL OUTER JOIN l USING (League, Season, TeamID)
""")


def active_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed teams with at least one regular-season game per season, with counts."""
    return S.active_team_seasons(regular_games(spark, data_dir), tables.teams(spark, data_dir))


ACTIVE_TEAM_SEASONS_SQL = with_games("""
SELECT s.League, s.Season, s.TeamID, s.GamesPlayed AS Games
FROM team_season_stats s
WHERE EXISTS (SELECT 1 FROM teams t WHERE t.TeamID = s.TeamID AND t.League = s.League)
""")


def attach_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active team-seasons with their seed and seed number (NULL if unseeded)."""
    active = S.active_team_seasons(regular_games(spark, data_dir), tables.teams(spark, data_dir))
    return S.attach_seeds(active.select("League", "Season", "TeamID"),
                          tables.tourney_seeds(spark, data_dir))


ATTACH_SEEDS_SQL = with_games(
    "SELECT League, Season, TeamID, Seed, SeedNumber FROM team_season_table")


def team_season_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded regular-season statistics of every listed team in every season it played."""
    return S.team_season_table(regular_games(spark, data_dir), tables.teams(spark, data_dir),
                               tables.tourney_seeds(spark, data_dir))


TEAM_SEASON_TABLE_SQL = with_games("SELECT * FROM team_season_table")


def seed_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """One seed per team-season, both seed parsers, and a conflict flag."""
    return S.clean_seeds(tables.tourney_seeds(spark, data_dir))


SEED_CLEANING_SQL = """
WITH s AS (
  SELECT League, Season, TeamID, min(Seed) AS Seed, count(DISTINCT Seed)::BIGINT AS Seeds
  FROM tourney_seeds GROUP BY League, Season, TeamID)
SELECT League, Season, TeamID, Seed, Seeds, Seeds > 1 AS Conflict,
       CASE WHEN regexp_matches(trim(substr(Seed, 2, 2)), '^[+-]?[0-9]+$')
            THEN TRY_CAST(trim(substr(Seed, 2, 2)) AS INTEGER) END AS SeedNumber,
       TRY_CAST(NULLIF(regexp_extract(Seed, '([0-9]+)', 1), '') AS INTEGER) AS EncodedSeed
FROM s
"""


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league: distinct seasons, playing teams, listed teams and seeded teams."""
    return S.distinct_keys(valid_games(spark, data_dir), tables.teams(spark, data_dir),
                           tables.tourney_seeds(spark, data_dir))


DISTINCT_KEYS_SQL = with_games("""
g AS (SELECT League, count(DISTINCT Season) AS Seasons,
             count(DISTINCT TeamID) AS PlayingTeams FROM team_games GROUP BY League),
t AS (SELECT League, count(DISTINCT TeamID) AS ListedTeams FROM teams GROUP BY League),
s AS (SELECT League, count(DISTINCT TeamID) AS SeededTeams FROM tourney_seeds GROUP BY League),
k AS (SELECT League FROM g UNION SELECT League FROM t)
SELECT k.League, coalesce(Seasons, 0)::BIGINT AS Seasons,
       coalesce(PlayingTeams, 0)::BIGINT AS PlayingTeams,
       coalesce(ListedTeams, 0)::BIGINT AS ListedTeams,
       coalesce(SeededTeams, 0)::BIGINT AS SeededTeams
FROM k LEFT JOIN g USING (League) LEFT JOIN t USING (League) LEFT JOIN s USING (League)
""")


def preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """The first team-season statistic rows in key order (a top-k, not a full sort)."""
    stats = S.team_season_stats(regular_games(spark, data_dir))
    return ordered(stats, "League", "Season", "TeamID").limit(rows)


PREVIEW_SQL = with_games(
    "SELECT * FROM team_season_stats ORDER BY League, Season, TeamID LIMIT 5")


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean regular-season record of each team-season's opponents."""
    return S.strength_of_schedule(regular_games(spark, data_dir))


STRENGTH_OF_SCHEDULE_SQL = with_games("""
SELECT g.League, g.Season, g.TeamID, count(*)::BIGINT AS Games, avg(o.WinPct) AS OppWinPct,
       avg(o.PointDiff) AS OppPointDiff
FROM team_games g
JOIN team_season_stats o ON o.League = g.League AND o.Season = g.Season AND o.TeamID = g.OppID
WHERE g.Stage = 'regular'
GROUP BY g.League, g.Season, g.TeamID
""")


def seed_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tournament win rate and mean margin by seed number per league."""
    return S.seed_performance(valid_games(spark, data_dir, ("tourney",)),
                              tables.tourney_seeds(spark, data_dir))


SEED_PERFORMANCE_SQL = with_games("""
s AS (SELECT League, Season, TeamID, min(Seed) AS Seed FROM tourney_seeds GROUP BY ALL),
n AS (SELECT League, Season, TeamID,
             CASE WHEN regexp_matches(trim(substr(Seed, 2, 2)), '^[+-]?[0-9]+$')
                  THEN TRY_CAST(trim(substr(Seed, 2, 2)) AS INTEGER) END AS SeedNumber FROM s)
SELECT g.League, n.SeedNumber, count(*)::BIGINT AS Games, sum(g.WinFlag)::BIGINT AS Wins,
       sum(g.WinFlag) / count(*) AS WinPct, avg(g.PointsScored - g.PointsAllowed) AS AvgMargin
FROM team_games g JOIN n USING (League, Season, TeamID)
WHERE g.Stage = 'tourney' AND n.SeedNumber IS NOT NULL
GROUP BY g.League, n.SeedNumber
""")


# --- games ------------------------------------------------------------------

def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid game from both sides: one row per team per game."""
    tg = G.team_games(valid_games(spark, data_dir))
    return tg.select("GameSeq", "TeamID", "League", "Season", "DayNum", "Stage", "OppID",
                     "WinFlag", "PointsScored", "PointsAllowed", "Loc")


TEAM_GAMES_SQL = with_games("""
v AS (SELECT *, CASE WHEN upper(trim(WLoc)) IN ('H', 'A', 'N') THEN upper(trim(WLoc)) END AS L
      FROM games)
SELECT GameSeq, WTeamID AS TeamID, League, Season, DayNum, Stage, LTeamID AS OppID, 1 AS WinFlag,
       WScore AS PointsScored, LScore AS PointsAllowed, L AS Loc FROM v
UNION ALL
SELECT GameSeq, LTeamID, League, Season, DayNum, Stage, WTeamID, 0, LScore, WScore,
       CASE L WHEN 'H' THEN 'A' WHEN 'A' THEN 'H' ELSE L END FROM v
""")


def all_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular and tournament games in one sequence per league-season.

    EventOrder is a row number per (League, Season) in (stage, day, GameSeq)
    order, computed in blocks of (stage, day, GameSeq range) so no single task
    sorts a whole league-season.
    """
    games = valid_games(spark, data_dir).select(
        "GameSeq", "League", "Season", "DayNum", G.stage_rank("Stage").alias("StageRank"))
    numbered = blocked_row_number(
        games, ["League", "Season"],
        [F.col("StageRank"), F.col("DayNum"), F.col("GameSeq")],
        {"_b_stage": F.col("StageRank"), "_b_day": F.col("DayNum"), "_b_seq": block_of("GameSeq")},
        "EventOrder")
    return numbered.select("GameSeq", "League", "Season", "StageRank", "EventOrder")


ALL_GAMES_SQL = with_games("""
SELECT GameSeq, League, Season, CASE WHEN Stage = 'regular' THEN 0 ELSE 1 END AS StageRank,
       row_number() OVER (PARTITION BY League, Season
                          ORDER BY CASE WHEN Stage = 'regular' THEN 0 ELSE 1 END, DayNum, GameSeq)
         AS EventOrder
FROM games
""")


def win_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning margin of every valid game."""
    return G.win_margin(valid_games(spark, data_dir))


WIN_MARGIN_SQL = with_games(
    "SELECT GameSeq, League, Season, Stage, WScore - LScore AS Margin FROM games")


def key_filter(spark: SparkSession, data_dir: str, league: str = "W", season: int = 2020) -> DataFrame:
    """Valid games of one league and season, both stages."""
    return G.key_filter(valid_games(spark, data_dir), league, season).select(
        "GameSeq", "Stage", "DayNum", "WTeamID", "WScore", "LTeamID", "LScore", "WLoc", "NumOT")


KEY_FILTER_SQL = with_games("""
SELECT GameSeq, Stage, DayNum, WTeamID, WScore, LTeamID, LScore, WLoc, NumOT
FROM games WHERE League = 'W' AND Season = 2020
""")


def team_games_filter(spark: SparkSession, data_dir: str, season: int = 2024,
                      team_id: int = 101004) -> DataFrame:
    """Regular-season games of one team in one season, won or lost."""
    return G.team_games_filter(valid_games(spark, data_dir), season, team_id).select(
        "GameSeq", "League", "Season", "DayNum", "WTeamID", "WScore", "LTeamID", "LScore",
        "WLoc", "NumOT")


TEAM_GAMES_FILTER_SQL = with_games("""
SELECT GameSeq, League, Season, DayNum, WTeamID, WScore, LTeamID, LScore, WLoc, NumOT
FROM games WHERE Stage = 'regular' AND Season = 2024 AND (WTeamID = 101004 OR LTeamID = 101004)
""")


# --- running form -----------------------------------------------------------

def chronological_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season team-game rows numbered and sorted chronologically."""
    tg = G.team_games(regular_games(spark, data_dir)).select(
        "GameSeq", "TeamID", "League", "Season", "DayNum", "WinFlag", "PointsScored",
        "PointsAllowed")
    return form.chronological_order(tg)


CHRONOLOGICAL_SORT_SQL = with_games("""
SELECT GameSeq, TeamID, League, Season, DayNum, WinFlag, PointsScored, PointsAllowed,
       row_number() OVER (ORDER BY League, Season, DayNum, TeamID, GameSeq) AS Position
FROM team_games WHERE Stage = 'regular'
ORDER BY Position
""")


def cumulative_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running wins and games played through each regular-season game."""
    tg = G.team_games(regular_games(spark, data_dir))
    return form.cumulative_record(tg).select(
        "GameSeq", "TeamID", "League", "Season", "DayNum", "WinFlag", "cumulative_wins",
        "cumulative_games")


CUMULATIVE_RECORD_SQL = with_games("""
SELECT GameSeq, TeamID, League, Season, DayNum, WinFlag,
       sum(WinFlag) OVER w AS cumulative_wins, row_number() OVER w AS cumulative_games
FROM team_games WHERE Stage = 'regular'
WINDOW w AS (PARTITION BY League, Season, TeamID ORDER BY DayNum, GameSeq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""")


def momentum(spark: SparkSession, data_dir: str, include_current: bool = True) -> DataFrame:
    """Running wins minus losses through each regular-season game."""
    tg = G.team_games(regular_games(spark, data_dir))
    return form.momentum(tg, include_current).select(
        "GameSeq", "TeamID", "League", "Season", "DayNum", "momentum")


MOMENTUM_SQL = with_games("""
SELECT GameSeq, TeamID, League, Season, DayNum,
       2 * sum(WinFlag) OVER w - row_number() OVER w AS momentum
FROM team_games WHERE Stage = 'regular'
WINDOW w AS (PARTITION BY League, Season, TeamID ORDER BY DayNum, GameSeq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""")


def momentum_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final, highest and lowest running form per team-season, and the peak day."""
    tg = G.team_games(regular_games(spark, data_dir))
    return form.momentum_summary(form.momentum(tg, True))


MOMENTUM_SUMMARY_SQL = with_games("""
m AS (
  SELECT League, Season, TeamID, DayNum, GameSeq,
         2 * sum(WinFlag) OVER w - row_number() OVER w AS momentum
  FROM team_games WHERE Stage = 'regular'
  WINDOW w AS (PARTITION BY League, Season, TeamID ORDER BY DayNum, GameSeq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT League, Season, TeamID, count(*)::BIGINT AS Games,
       arg_max(momentum, (DayNum, GameSeq))::BIGINT AS FinalMomentum,
       max(momentum)::BIGINT AS PeakMomentum, min(momentum)::BIGINT AS LowMomentum,
       arg_min(DayNum, (-momentum, DayNum, GameSeq)) AS PeakDay
FROM m GROUP BY League, Season, TeamID
""")
