"""Conference membership and the strength of conferences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.games import team_games

SEASON = ["League", "Season"]
TEAM = [*SEASON, "TeamID"]


def membership(conferences: DataFrame) -> DataFrame:
    """(League, Season, TeamID, Conference): one conference per team and season.

    Codes are trimmed and lower-cased; a team listed in several belongs to the
    first in code-point order, and rows without a code are ignored.
    """
    return conferences.filter("Conference IS NOT NULL").groupBy(*TEAM).agg(F.min(F.lower(F.trim("Conference"))).alias("Conference"))


def conference_strength(conferences: DataFrame, games: DataFrame, seeds: DataFrame) -> DataFrame:
    """Per conference and season: members, results against other teams, schedule and tournament teams.

    A game counts as outside if the opponent is in another conference, or in
    none.  ``ScheduleStrength`` is the opponents' season win rate, averaged over
    all games of all members; the mean over a team's games is taken first.
    """
    members = membership(conferences)
    met = team_games(games, venue=False).groupBy(*TEAM, "OppID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("WinFlag").alias("won"), F.sum(F.col("PointsScored") - F.col("PointsAllowed")).alias("margin"))
    # what there is to know of a team as an opponent: its win rate and conference
    rivals = met.groupBy(*TEAM).agg((F.sum("won") / F.sum("n")).alias("pct")).join(members, TEAM, "left").select(
        *SEASON, F.col("TeamID").alias("OppID"), "pct", F.col("Conference").alias("other"))
    joined = met.join(members, TEAM).join(rivals, [*SEASON, "OppID"])
    outside = ~F.col("Conference").eqNullSafe(F.col("other"))
    total = lambda c, name: F.sum(F.when(outside, F.col(c)).otherwise(0)).alias(name)
    results = joined.groupBy(*SEASON, "Conference").agg(
        total("n", "games"), total("won", "wins"), total("margin", "margin"), (F.sum(F.col("pct") * F.col("n")) / F.sum("n")).alias("ScheduleStrength"))
    seeded = seeds.select(*TEAM).distinct().withColumn("seeded", F.lit(1))
    teams = members.join(seeded, TEAM, "left").groupBy(*SEASON, "Conference").agg(
        F.count(F.lit(1)).alias("Teams"), F.count("seeded").alias("TourneyTeams"))
    games_played = F.coalesce("games", F.lit(0))
    return teams.join(results, [*SEASON, "Conference"], "left").select(
        *SEASON, "Conference", "Teams", games_played.alias("OutsideGames"), F.coalesce("wins", F.lit(0)).alias("OutsideWins"),
        (F.col("wins") / F.nullif(games_played, F.lit(0))).alias("OutsideWinPct"),
        (F.col("margin") / F.nullif(games_played, F.lit(0))).alias("OutsideMargin"), "ScheduleStrength", "TourneyTeams")
