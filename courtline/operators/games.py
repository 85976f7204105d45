"""Game-level operators: latest versions, validity, team-game unpivot, filters.

The raw feed is an append log: a game can arrive several times (exact
repeats and later corrections).  ``latest_versions`` keeps, per GameSeq, the
row with the latest LoadedAt; ``valid_games`` then drops games whose latest
version is invalid.  Validity is judged after choosing the latest version, so
an older valid version never resurrects a game that was corrected into an
invalid one.

Scale: choosing the latest version is one shuffle keyed by GameSeq, a key with
a handful of rows at most, so it never skews.  ``row_number() == 1`` lets
Spark insert a partial group-limit before the shuffle, so exact repeats are
dropped map-side.  Column pruning passes through the window, so the scan reads
only the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.keys import clean_venue, loser_venue

MAX_SCORE = 200
STAGE_RANK = {"regular": 0, "tourney": 1}


def latest_versions(raw: DataFrame) -> DataFrame:
    """One row per GameSeq: the row with the latest LoadedAt.

    Rows equal in (GameSeq, LoadedAt) are copies, so the choice is unique.
    """
    w = Window.partitionBy("GameSeq").orderBy(F.col("LoadedAt").desc())
    return (raw.withColumn("_version", F.row_number().over(w))
            .filter(F.col("_version") == 1)
            .drop("_version"))


def valid_game() -> Column:
    """Both scores present, 0 <= LScore < WScore <= 200, two distinct teams."""
    w, l = F.col("WScore"), F.col("LScore")
    return (w.isNotNull() & l.isNotNull() & (l >= 0) & (l < w)
            & (w <= MAX_SCORE) & (F.col("WTeamID") != F.col("LTeamID")))


def invalid_reason() -> Column:
    """Why a latest version is quarantined; NULL when it is valid."""
    w, l = F.col("WScore"), F.col("LScore")
    return (F.when(w.isNull() | l.isNull(), F.lit("null_score"))
            .when((l < 0) | (w > MAX_SCORE), F.lit("score_out_of_range"))
            .when(l >= w, F.lit("winner_not_ahead"))
            .when(F.col("WTeamID") == F.col("LTeamID"), F.lit("same_team")))


def valid_games(raw: DataFrame, stages: tuple[str, ...] | None = None) -> DataFrame:
    """Latest version of every game, kept only when valid (optionally by stage)."""
    games = latest_versions(raw).filter(valid_game())
    if stages is not None:
        games = games.filter(F.col("Stage").isin(*stages))
    return games


def regular_games(raw: DataFrame) -> DataFrame:
    return valid_games(raw, ("regular",))


def stage_rank(stage="Stage") -> Column:
    """0 for the regular season, 1 for the tournament (which comes after)."""
    s = F.col(stage) if isinstance(stage, str) else stage
    return (F.when(s == "regular", F.lit(STAGE_RANK["regular"]))
            .when(s == "tourney", F.lit(STAGE_RANK["tourney"])))


def with_clean_venue(games: DataFrame) -> DataFrame:
    return games.withColumn("WLoc", clean_venue("WLoc"))


def team_games(games: DataFrame, venue: bool = True) -> DataFrame:
    """Each game from both sides, in a single pass over the games.

    One row per (GameSeq, TeamID): TeamID, OppID, WinFlag, PointsScored,
    PointsAllowed and, with ``venue``, the team's venue (cleaned; H and A swap
    for the loser).  Without it WLoc is not read at all.
    """
    venue = clean_venue("WLoc") if venue else F.lit(None).cast("string")
    sides = F.array(
        F.struct(F.col("WTeamID").alias("TeamID"), F.col("LTeamID").alias("OppID"),
                 F.lit(1).alias("WinFlag"), F.col("WScore").alias("PointsScored"),
                 F.col("LScore").alias("PointsAllowed"), venue.alias("Loc")),
        F.struct(F.col("LTeamID").alias("TeamID"), F.col("WTeamID").alias("OppID"),
                 F.lit(0).alias("WinFlag"), F.col("LScore").alias("PointsScored"),
                 F.col("WScore").alias("PointsAllowed"), loser_venue(venue).alias("Loc")),
    )
    carry = [c for c in ("GameSeq", "League", "Season", "DayNum", "Stage", "NumOT")
             if c in games.columns]
    return games.select(*carry, F.inline(sides))


def key_filter(games: DataFrame, league: str | None = None, season: int | None = None) -> DataFrame:
    """Equality selection by league and/or season (exact, case-sensitive)."""
    if league is not None:
        games = games.filter(F.col("League") == F.lit(league))
    if season is not None:
        games = games.filter(F.col("Season") == F.lit(season))
    return games


def team_games_filter(games: DataFrame, season: int, team_id: int) -> DataFrame:
    """Regular-season games of one team in one season, as winner or loser."""
    t = F.lit(team_id).cast("bigint")
    return games.filter((F.col("Stage") == "regular") & (F.col("Season") == season)
                        & ((F.col("WTeamID") == t) | (F.col("LTeamID") == t)))


def win_margin(games: DataFrame) -> DataFrame:
    return games.select("GameSeq", "League", "Season", "Stage",
                        (F.col("WScore") - F.col("LScore")).alias("Margin"))
