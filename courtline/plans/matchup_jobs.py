"""Jobs over team pairs: outcomes, request parsing, matchup features and labels."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.keys import LEAGUE_DIGITS, fallback_label as fallback_expr
from courtline.operators import form
from courtline.operators import games as G
from courtline.operators import matchups as M
from courtline.operators import stats as S
from courtline.plans.inputs import regular_games, requested_games, reused, team_season_table, valid_games, with_games
from courtline.session import work_dir
from courtline.sources import tables
from courtline.sources.sinks import kept_table, read_feature_tables, write_feature_tables

log = logging.getLogger(__name__)

# Parsed requests in DuckDB: trimmed, split on '_', three optionally negative
# decimal integers that fit their types.
PARSED_REQUESTS_CTE = r"""
req AS (
  SELECT ID, string_split(regexp_replace(ID, '^\s+|\s+$', '', 'g'), '_') AS p
  FROM matchup_requests),
req2 AS (
  SELECT ID, len(p) = 3 AS n3,
         CASE WHEN len(p) = 3 AND regexp_matches(p[1], '^-?[0-9]+$') THEN TRY_CAST(p[1] AS INTEGER) END AS s,
         CASE WHEN len(p) = 3 AND regexp_matches(p[2], '^-?[0-9]+$') THEN TRY_CAST(p[2] AS BIGINT) END AS a,
         CASE WHEN len(p) = 3 AND regexp_matches(p[3], '^-?[0-9]+$') THEN TRY_CAST(p[3] AS BIGINT) END AS b
  FROM req),
parsed AS (
  SELECT ID, coalesce(n3 AND s IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL, false) AS Valid,
         s AS Season, a AS Team1ID, b AS Team2ID FROM req2),
submission_features AS (
  SELECT t1.League, r.Season, r.Team1ID, r.Team2ID,
         t1.WinPct - t2.WinPct AS WinPctDiff, t1.PointDiff - t2.PointDiff AS PointDiffDiff,
         t1.AvgPointsScored - t2.AvgPointsScored AS AvgPointsScoredDiff,
         t1.AvgPointsAllowed - t2.AvgPointsAllowed AS AvgPointsAllowedDiff,
         t1.GamesPlayed - t2.GamesPlayed AS GamesPlayedDiff,
         t1.SeedNumber - t2.SeedNumber AS SeedNumberDiff,
         r.Season || '_' || r.Team1ID || '_' || r.Team2ID AS ID
  FROM (SELECT DISTINCT Season, Team1ID, Team2ID FROM parsed WHERE Valid) r
  JOIN team_season_table t1 ON t1.Season = r.Season AND t1.TeamID = r.Team1ID
  JOIN team_season_table t2 ON t2.League = t1.League AND t2.Season = r.Season
                           AND t2.TeamID = r.Team2ID),
outcomes AS (
  SELECT League, Season, least(WTeamID, LTeamID) AS LowID, greatest(WTeamID, LTeamID) AS HighID,
         arg_max(CASE WHEN WTeamID < LTeamID THEN 1 ELSE 0 END,
                 (CASE WHEN Stage = 'regular' THEN 0 ELSE 1 END, DayNum, GameSeq)) AS LowWon
  FROM games GROUP BY ALL),
labelled AS (
  SELECT f.ID, f.League, f.Season, f.Team1ID, f.Team2ID,
         CAST(CASE WHEN f.Team1ID < f.Team2ID THEN o.LowWon ELSE 1 - o.LowWon END AS INTEGER) AS Result,
         CASE WHEN o.LowWon IS NOT NULL THEN 'game' END AS LabelSource
  FROM submission_features f
  LEFT JOIN outcomes o ON o.League = f.League AND o.Season = f.Season
   AND o.LowID = least(f.Team1ID, f.Team2ID) AND o.HighID = greatest(f.Team1ID, f.Team2ID))
"""


def with_requests(sql: str) -> str:
    """Prefix a reference query with the game CTEs and the parsed-request CTEs."""
    body = sql.strip()
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return with_games(PARSED_REQUESTS_CTE.strip() + joiner + body)


# --- outcomes of meetings ---------------------------------------------------

def game_outcomes(spark: SparkSession, data_dir: str, stages: str = "both") -> DataFrame:
    """Per pair that met in a season, whether the lower ID won the last meeting.

    ``stages`` is 'both' (regular and tournament) or 'tourney'.
    """
    chosen = ("regular", "tourney") if stages == "both" else (stages,)
    return M.game_outcomes(valid_games(spark, data_dir, chosen))


GAME_OUTCOMES_SQL = with_requests("SELECT * FROM outcomes")


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season series per pair: meetings, wins per side, margin and last winner."""
    return M.head_to_head_records(valid_games(spark, data_dir))


HEAD_TO_HEAD_RECORDS_SQL = with_games("""
SELECT League, Season, least(WTeamID, LTeamID) AS LowID, greatest(WTeamID, LTeamID) AS HighID,
       count(*)::BIGINT AS Meetings,
       sum(CASE WHEN WTeamID < LTeamID THEN 1 ELSE 0 END)::BIGINT AS LowWins,
       sum(CASE WHEN WTeamID < LTeamID THEN 0 ELSE 1 END)::BIGINT AS HighWins,
       sum(CASE WHEN WTeamID < LTeamID THEN WScore - LScore ELSE LScore - WScore END)::BIGINT AS LowMargin,
       arg_max(CASE WHEN WTeamID < LTeamID THEN 1 ELSE 0 END,
               (CASE WHEN Stage = 'regular' THEN 0 ELSE 1 END, DayNum, GameSeq)) AS LastLowWon
FROM games GROUP BY ALL
""")


def canonical_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game, the order-free pair ID and whether the lower ID won."""
    return M.canonical_pairs(valid_games(spark, data_dir))


CANONICAL_PAIR_SQL = with_games("""
SELECT GameSeq, League, Season, least(WTeamID, LTeamID) AS LowID, greatest(WTeamID, LTeamID) AS HighID,
       Season || '_' || least(WTeamID, LTeamID) || '_' || greatest(WTeamID, LTeamID) AS PairID,
       CASE WHEN WTeamID < LTeamID THEN 1 ELSE 0 END AS LowWon
FROM games
""")


def matchup_id_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner-first ``Season_WTeamID_LTeamID`` of every valid game."""
    return M.matchup_ids(valid_games(spark, data_dir))


MATCHUP_ID_FORMAT_SQL = with_games(
    "SELECT GameSeq, Season || '_' || WTeamID || '_' || LTeamID AS ID FROM games")


# --- requests ---------------------------------------------------------------

def matchup_id_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request line split into season and teams, with a validity flag."""
    return M.parse_requests(tables.matchup_requests(spark, data_dir))


MATCHUP_ID_PARSE_SQL = with_requests("SELECT ID, Valid, Season, Team1ID, Team2ID FROM parsed")


def league_filter(spark: SparkSession, data_dir: str, league: str = "M") -> DataFrame:
    """Parsed requests whose first team is in ``league`` by its ID digit."""
    return M.league_requests(tables.matchup_requests(spark, data_dir), LEAGUE_DIGITS[league])


LEAGUE_FILTER_SQL = with_requests("""
SELECT ID, Season, Team1ID, Team2ID FROM parsed
WHERE Valid AND (floor(Team1ID / 100000)::BIGINT % 10) = 1
""")


def submission_features(spark: SparkSession, data_dir: str, games: DataFrame | None = None) -> DataFrame:
    """Team-minus-team statistic differences for every distinct requested matchup.

    ``games`` are the requested seasons' valid games, for jobs that have written them.
    """
    games = requested_games(spark, data_dir) if games is None else games
    table = S.team_season_table(games.filter("Stage = 'regular'"), tables.teams(spark, data_dir), tables.tourney_seeds(spark, data_dir))
    return M.submission_features(tables.matchup_requests(spark, data_dir), table)


SUBMISSION_FEATURES_SQL = with_requests("SELECT * FROM submission_features")


def generate_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The feature-generation job: write per-league feature tables and quarantine bad IDs.

    Features go to ``out_dir/features/League=*`` as CSV with a header
    (overwriting); request IDs that do not parse go to
    ``out_dir/rejected_requests`` with a reason.  Returns the written tables.
    """
    out_dir = out_dir or work_dir(spark, "features")
    requests = tables.matchup_requests(spark, data_dir)
    feats = submission_features(spark, data_dir)
    write_feature_tables(feats, M.rejected_requests(requests), out_dir)
    return read_feature_tables(spark, out_dir)


def matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season statistic differences for every tournament game, winner as Team1."""
    return M.matchup_features(valid_games(spark, data_dir, ("tourney",)),
                              team_season_table(spark, data_dir))


MATCHUP_FEATURES_SQL = with_games("""
SELECT g.GameSeq, g.League, g.Season, g.WTeamID AS Team1ID, g.LTeamID AS Team2ID,
       a.WinPct - b.WinPct AS WinPctDiff, a.PointDiff - b.PointDiff AS PointDiffDiff,
       a.AvgPointsScored - b.AvgPointsScored AS AvgPointsScoredDiff,
       a.AvgPointsAllowed - b.AvgPointsAllowed AS AvgPointsAllowedDiff,
       a.GamesPlayed - b.GamesPlayed AS GamesPlayedDiff, a.SeedNumber - b.SeedNumber AS SeedNumberDiff
FROM games g
JOIN team_season_table a ON a.League = g.League AND a.Season = g.Season AND a.TeamID = g.WTeamID
JOIN team_season_table b ON b.League = g.League AND b.Season = g.Season AND b.TeamID = g.LTeamID
WHERE g.Stage = 'tourney'
""")


def matchup_basic_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career win rate and scoring differences for every tournament game."""
    career = S.team_stats_long(regular_games(spark, data_dir))
    return M.matchup_basic_diffs(valid_games(spark, data_dir, ("tourney",)), career)


MATCHUP_BASIC_DIFFS_SQL = with_games("""
c AS (SELECT League, TeamID, sum(WinFlag) / count(*) AS win_pct,
             avg(PointsScored) AS avg_points_scored, avg(PointsAllowed) AS avg_points_allowed
      FROM team_games WHERE Stage = 'regular' GROUP BY League, TeamID)
SELECT g.GameSeq, g.League, g.WTeamID AS Team1ID, g.LTeamID AS Team2ID,
       a.win_pct - b.win_pct AS win_pct_diff,
       a.avg_points_scored - b.avg_points_scored AS avg_points_scored_diff,
       a.avg_points_allowed - b.avg_points_allowed AS avg_points_allowed_diff
FROM games g
LEFT JOIN c a ON a.League = g.League AND a.TeamID = g.WTeamID
LEFT JOIN c b ON b.League = g.League AND b.TeamID = g.LTeamID
WHERE g.Stage = 'tourney'
""")


# --- labels -----------------------------------------------------------------

def labelled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission features with Result (oriented to Team1) and LabelSource."""
    games = kept_table(requested_games(spark, data_dir), "games")
    feats = submission_features(spark, data_dir, games)
    outcomes = M.game_outcomes(games)
    return M.attach_labels(feats, outcomes)


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested matchup with its last meeting's outcome, or NULL if none."""
    return labelled_requests(spark, data_dir).select(
        "ID", "League", "Season", "Team1ID", "Team2ID", "Result", "LabelSource")


ATTACH_LABELS_SQL = with_requests("SELECT * FROM labelled")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested matchups per label (NULL = never met), with each label's share."""
    counts = labelled_requests(spark, data_dir).groupBy("League", "Result").agg(
        F.count(F.lit(1)).alias("Rows"))
    league_total = F.sum("Rows").over(Window.partitionBy("League"))
    return counts.withColumn("Share", F.col("Rows") / league_total)


LABEL_DISTRIBUTION_SQL = with_requests("""
SELECT League, Result, count(*)::BIGINT AS Rows,
       count(*) / sum(count(*)) OVER (PARTITION BY League) AS Share
FROM labelled GROUP BY League, Result
""")


def fallback_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels where known, else a repeatable stand-in tagged 'fallback'."""
    lab = labelled_requests(spark, data_dir)
    known = F.col("Result").isNotNull()
    return lab.select(
        "ID",
        F.when(known, F.col("Result"))
        .otherwise(fallback_expr("Season", "Team1ID", "Team2ID")).cast("int").alias("Result"),
        F.when(known, F.lit("game")).otherwise(F.lit("fallback")).alias("LabelSource"))


FALLBACK_LABEL_SQL = with_requests("""
SELECT ID,
       CAST(coalesce(Result, CASE WHEN substr(md5(CAST(Season::BIGINT + Team1ID + Team2ID AS VARCHAR)), 1, 1)
                                   IN ('0','1','2','3','4','5','6','7') THEN 1 ELSE 0 END) AS INTEGER) AS Result,
       CASE WHEN Result IS NOT NULL THEN 'game' ELSE 'fallback' END AS LabelSource
FROM labelled
""")


def submission_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matchups per league in the submission, plus a total row with League NULL."""
    feats = submission_features(spark, data_dir)
    return feats.rollup("League").agg(F.count(F.lit(1)).alias("Predictions"))


SUBMISSION_COUNTS_SQL = with_requests("""
SELECT League, count(*)::BIGINT AS Predictions FROM submission_features GROUP BY ROLLUP (League)
""")


# --- tournament fields --------------------------------------------------------

def all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unordered pair of distinct teams in each league-season field."""
    return M.all_pairs(M.field_teams(tables.tourney_seeds(spark, data_dir)))


ALL_PAIRS_SQL = """
WITH f AS (SELECT DISTINCT League, Season, TeamID FROM tourney_seeds)
SELECT a.League, a.Season, a.TeamID AS LowID, b.TeamID AS HighID
FROM f a JOIN f b ON a.League = b.League AND a.Season = b.Season AND a.TeamID < b.TeamID
"""


def pair_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each field pair's feature row in either order (low-first preferred).

    Pairs with no feature row keep NULL MatchedID; their number is logged.
    """
    field = M.field_teams(tables.tourney_seeds(spark, data_dir))
    found = reused(M.field_features(field, submission_features(spark, data_dir)))
    log_missing_pairs(field, found, log)
    return M.pair_feature_lookup(field, found)


PAIR_FEATURE_LOOKUP_SQL = with_requests("""
f AS (SELECT DISTINCT League, Season, TeamID FROM tourney_seeds),
pairs AS (SELECT a.League, a.Season, a.TeamID AS LowID, b.TeamID AS HighID
          FROM f a JOIN f b ON a.League = b.League AND a.Season = b.Season AND a.TeamID < b.TeamID),
cand AS (SELECT League, Season, least(Team1ID, Team2ID) AS LowID, greatest(Team1ID, Team2ID) AS HighID,
                ID, Team1ID > Team2ID AS Flipped FROM submission_features),
best AS (SELECT League, Season, LowID, HighID, arg_min(ID, (Flipped, ID)) AS MatchedID,
                arg_min(Flipped, (Flipped, ID)) AS Flipped
         FROM cand GROUP BY ALL)
SELECT p.League, p.Season, p.LowID, p.HighID, b.MatchedID, b.Flipped
FROM pairs p LEFT JOIN best b USING (League, Season, LowID, HighID)
""")


def matchup_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested matchup: the season series from Team1's side and both teams' form.

    Meetings, Team1Wins, Team2Wins and Team1Margin (Team1's points minus
    Team2's, summed over the meetings of that season, both stages; zeros when
    they never met), and each team's final regular-season running form
    (wins minus losses).
    """
    feats = submission_features(spark, data_dir).select("ID", "League", "Season", "Team1ID", "Team2ID")
    h2h = M.head_to_head_records(valid_games(spark, data_dir))
    keyed = feats.withColumns({"LowID": F.least("Team1ID", "Team2ID"),
                               "HighID": F.greatest("Team1ID", "Team2ID")})
    j = keyed.join(h2h, M.PAIR, "left")
    low_first = F.col("Team1ID") < F.col("Team2ID")
    series = j.select(
        "ID", "League", "Season", "Team1ID", "Team2ID",
        F.coalesce("Meetings", F.lit(0)).cast("bigint").alias("Meetings"),
        F.coalesce(F.when(low_first, F.col("LowWins")).otherwise(F.col("HighWins")), F.lit(0))
        .cast("bigint").alias("Team1Wins"),
        F.coalesce(F.when(low_first, F.col("HighWins")).otherwise(F.col("LowWins")), F.lit(0))
        .cast("bigint").alias("Team2Wins"),
        F.coalesce(F.when(low_first, F.col("LowMargin")).otherwise(-F.col("LowMargin")), F.lit(0))
        .cast("bigint").alias("Team1Margin"))
    tg = G.team_games(regular_games(spark, data_dir), venue=False)
    final = form.momentum_summary(form.momentum(tg, True)).select(
        "League", "Season", "TeamID", "FinalMomentum")
    a = final.select("League", "Season", F.col("TeamID").alias("Team1ID"),
                     F.col("FinalMomentum").alias("Team1Form"))
    b = final.select("League", "Season", F.col("TeamID").alias("Team2ID"),
                     F.col("FinalMomentum").alias("Team2Form"))
    return (series.join(a, ["League", "Season", "Team1ID"], "left")
            .join(b, ["League", "Season", "Team2ID"], "left")
            .select("ID", "League", "Season", "Team1ID", "Team2ID", "Meetings", "Team1Wins",
                    "Team2Wins", "Team1Margin", "Team1Form", "Team2Form"))


MATCHUP_FORM_SQL = with_requests("""
h AS (SELECT League, Season, least(WTeamID, LTeamID) AS LowID, greatest(WTeamID, LTeamID) AS HighID,
             count(*) AS Meetings, sum(CASE WHEN WTeamID < LTeamID THEN 1 ELSE 0 END) AS LowWins,
             sum(CASE WHEN WTeamID < LTeamID THEN 0 ELSE 1 END) AS HighWins,
             sum(CASE WHEN WTeamID < LTeamID THEN WScore - LScore ELSE LScore - WScore END) AS LowMargin
      FROM games GROUP BY ALL),
f AS (SELECT League, Season, TeamID, 2 * sum(WinFlag) - count(*) AS Form
      FROM team_games WHERE Stage = 'regular' GROUP BY ALL)
SELECT s.ID, s.League, s.Season, s.Team1ID, s.Team2ID, coalesce(h.Meetings, 0)::BIGINT AS Meetings,
       coalesce(CASE WHEN s.Team1ID < s.Team2ID THEN h.LowWins ELSE h.HighWins END, 0)::BIGINT AS Team1Wins,
       coalesce(CASE WHEN s.Team1ID < s.Team2ID THEN h.HighWins ELSE h.LowWins END, 0)::BIGINT AS Team2Wins,
       coalesce(CASE WHEN s.Team1ID < s.Team2ID THEN h.LowMargin ELSE -h.LowMargin END, 0)::BIGINT
         AS Team1Margin,
       f1.Form::BIGINT AS Team1Form, f2.Form::BIGINT AS Team2Form
FROM submission_features s
LEFT JOIN h ON h.League = s.League AND h.Season = s.Season
           AND h.LowID = least(s.Team1ID, s.Team2ID) AND h.HighID = greatest(s.Team1ID, s.Team2ID)
LEFT JOIN f f1 ON f1.League = s.League AND f1.Season = s.Season AND f1.TeamID = s.Team1ID
LEFT JOIN f f2 ON f2.League = s.League AND f2.Season = s.Season AND f2.TeamID = s.Team2ID
""")


def log_missing_pairs(field: DataFrame, found: DataFrame, logger) -> int:
    """Log per league-season how many pairs of ``field`` teams have no row in ``found``.

    A field of n teams has n (n - 1) / 2 pairs, so none need be formed to count them.
    """
    by = ["League", "Season"]
    teams = field.groupBy(*by).agg(F.count("TeamID").alias("n"))
    have = found.groupBy(*by).agg(F.count(F.lit(1)).alias("found"))
    missing = teams.join(have, by, "left").select(
        *by, F.expr("n * (n - 1) div 2 - coalesce(found, 0)").alias("missing")).filter("missing > 0").collect()
    for r in missing:
        logger.warning("%s %d: %d field pairs have no feature row", r.League, r.Season, r.missing)
    return sum(r.missing for r in missing)
