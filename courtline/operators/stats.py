"""Team-season statistics, seeds and the team universe.

All aggregates group on (League, Season, TeamID) or coarser keys.  Spark
plans them as partial hash aggregates before the shuffle, so a team that
plays a large share of all games is combined map-side and never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.keys import encoded_seed, seed_number
from courtline.operators.games import team_games

TEAM_SEASON = ["League", "Season", "TeamID"]


def team_season_stats(games: DataFrame) -> DataFrame:
    """Wins, losses, win rate and mean points for and against per team-season.

    ``games`` are valid games of the stages to count (normally regular only).
    Every team appearing in a game gets a row, listed or not.
    """
    tg = team_games(games, venue=False)
    agg = tg.groupBy(*TEAM_SEASON).agg(
        F.sum("WinFlag").cast("bigint").alias("Wins"),
        F.count(F.lit(1)).alias("GamesPlayed"),
        F.avg("PointsScored").alias("AvgPointsScored"),
        F.avg("PointsAllowed").alias("AvgPointsAllowed"),
    )
    return agg.select(
        *TEAM_SEASON, "Wins",
        (F.col("GamesPlayed") - F.col("Wins")).alias("Losses"),
        "GamesPlayed",
        (F.col("Wins") / F.col("GamesPlayed")).alias("WinPct"),
        "AvgPointsScored", "AvgPointsAllowed",
        (F.col("AvgPointsScored") - F.col("AvgPointsAllowed")).alias("PointDiff"),
    )


def win_loss_splits(games: DataFrame) -> DataFrame:
    """Per team-season and side ('win'/'loss'): games, mean points, overtime periods."""
    tg = team_games(games, venue=False)
    return tg.groupBy(*TEAM_SEASON, F.when(F.col("WinFlag") == 1, F.lit("win"))
                      .otherwise(F.lit("loss")).alias("Side")).agg(
        F.count(F.lit(1)).alias("Games"),
        F.avg("PointsScored").alias("PointsFor"),
        F.avg("PointsAllowed").alias("PointsAgainst"),
        F.coalesce(F.sum("NumOT"), F.lit(0)).cast("bigint").alias("OTPeriods"),
    )


def win_loss_outer_join(games: DataFrame) -> DataFrame:
    """Separate win and loss aggregates joined side by side.

    The win side groups the games by the winner and the loss side by the
    loser; a full outer join keeps unbeaten and winless teams, whose missing
    side becomes zeros.
    """
    wins = games.groupBy("League", "Season", F.col("WTeamID").alias("TeamID")).agg(
        F.count(F.lit(1)).alias("Wins"),
        F.avg("WScore").alias("WinPointsFor"),
        F.avg("LScore").alias("WinPointsAgainst"),
        F.coalesce(F.sum("NumOT"), F.lit(0)).cast("bigint").alias("WinOT"))
    losses = games.groupBy("League", "Season", F.col("LTeamID").alias("TeamID")).agg(
        F.count(F.lit(1)).alias("Losses"),
        F.avg("LScore").alias("LossPointsFor"),
        F.avg("WScore").alias("LossPointsAgainst"),
        F.coalesce(F.sum("NumOT"), F.lit(0)).cast("bigint").alias("LossOT"))
    joined = wins.join(losses, TEAM_SEASON, "full_outer")
    zero_filled = {
        "Wins": 0, "WinPointsFor": 0.0, "WinPointsAgainst": 0.0, "WinOT": 0,
        "Losses": 0, "LossPointsFor": 0.0, "LossPointsAgainst": 0.0, "LossOT": 0,
    }
    return joined.fillna(zero_filled).select(*TEAM_SEASON, *zero_filled)


def season_summary(games: DataFrame) -> DataFrame:
    """Games, win rate, mean points and overtime periods per game, per team-season.

    NULL overtime counts as zero, so OTRate is total periods / games and can
    exceed 1.  Season stays in the key so appended seasons remain apart.
    """
    tg = team_games(games, venue=False)
    agg = tg.groupBy(*TEAM_SEASON).agg(
        F.count(F.lit(1)).alias("Games"),
        F.sum("WinFlag").alias("_wins"),
        F.avg("PointsScored").alias("AvgPointsScored"),
        F.avg("PointsAllowed").alias("AvgPointsAllowed"),
        F.coalesce(F.sum("NumOT"), F.lit(0)).alias("_ot"),
    )
    return agg.select(*TEAM_SEASON, "Games",
                      (F.col("_wins") / F.col("Games")).alias("WinPct"),
                      "AvgPointsScored", "AvgPointsAllowed",
                      (F.col("_ot") / F.col("Games")).alias("OTRate"))


def team_stats_long(games: DataFrame) -> DataFrame:
    """Career games, win rate and mean points per (League, TeamID), no season key."""
    tg = team_games(games, venue=False)
    agg = tg.groupBy("League", "TeamID").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("WinFlag").alias("_wins"),
        F.avg("PointsScored").alias("avg_points_scored"),
        F.avg("PointsAllowed").alias("avg_points_allowed"),
    )
    return agg.select("League", "TeamID", "games",
                      (F.col("_wins") / F.col("games")).alias("win_pct"),
                      "avg_points_scored", "avg_points_allowed")


def active_team_seasons(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Listed teams with at least one game in a season, and their game counts.

    Games against unlisted opponents still count; unlisted teams get no row.
    A left-semi join against the team list keeps it a filter, not a product.
    """
    tg = team_games(games, venue=False)
    counts = tg.groupBy(*TEAM_SEASON).agg(F.count(F.lit(1)).alias("Games"))
    listed = teams.select("League", "TeamID")
    return counts.join(listed, ["League", "TeamID"], "left_semi").select(*TEAM_SEASON, "Games")


def clean_seeds(seeds: DataFrame) -> DataFrame:
    """One row per (League, Season, TeamID) of the seeds table.

    Seed is the smallest non-null seed string by code point, as stored;
    Seeds counts distinct non-null seeds (Conflict when more than one);
    SeedNumber and EncodedSeed are the two seed parsers.
    """
    per_team = seeds.groupBy(*TEAM_SEASON).agg(
        F.min("Seed").alias("Seed"),
        F.count_distinct("Seed").alias("Seeds"),
    )
    return per_team.select(
        *TEAM_SEASON, "Seed", "Seeds",
        (F.col("Seeds") > 1).alias("Conflict"),
        seed_number("Seed").alias("SeedNumber"),
        encoded_seed("Seed").alias("EncodedSeed"),
    )


def attach_seeds(team_seasons: DataFrame, seeds: DataFrame) -> DataFrame:
    """Add Seed and SeedNumber to team-season rows; NULL for unseeded teams.

    Seeds are first reduced to one row per key, so repeated or conflicting
    seed rows never multiply the team-season rows.
    """
    one_seed = seeds.groupBy(*TEAM_SEASON).agg(F.min("Seed").alias("Seed"))
    return (team_seasons.join(one_seed, TEAM_SEASON, "left")
            .withColumn("SeedNumber", seed_number("Seed")))


def team_season_table(games: DataFrame, teams: DataFrame, seeds: DataFrame) -> DataFrame:
    """Seeded statistics of every listed team in every season it played."""
    stats = team_season_stats(games)
    listed = stats.join(teams.select("League", "TeamID"), ["League", "TeamID"], "left_semi")
    return attach_seeds(listed, seeds).select(
        *TEAM_SEASON, "Wins", "Losses", "GamesPlayed", "WinPct", "AvgPointsScored",
        "AvgPointsAllowed", "PointDiff", "Seed", "SeedNumber")


def distinct_keys(games: DataFrame, teams: DataFrame, seeds: DataFrame) -> DataFrame:
    """Per league: distinct seasons, playing teams, listed teams, seeded teams."""
    playing = (games.select("League", "Season", F.inline(F.array(
        F.struct(F.col("WTeamID").alias("TeamID")), F.struct(F.col("LTeamID").alias("TeamID"))))))
    from_games = playing.groupBy("League").agg(
        F.count_distinct("Season").alias("Seasons"),
        F.count_distinct("TeamID").alias("PlayingTeams"))
    listed = teams.groupBy("League").agg(F.count_distinct("TeamID").alias("ListedTeams"))
    seeded = seeds.groupBy("League").agg(F.count_distinct("TeamID").alias("SeededTeams"))
    leagues = from_games.join(listed, "League", "full_outer")
    out = leagues.join(seeded, "League", "left")
    return out.select("League", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                  for c in ("Seasons", "PlayingTeams", "ListedTeams", "SeededTeams")])


def strength_of_schedule(games: DataFrame) -> DataFrame:
    """Per team-season, the mean season record of the opponents it played.

    Each game counts its opponent once, so an opponent met twice weighs
    twice.  OppWinPct and OppPointDiff are the means, over the team's games,
    of the opponent's season WinPct and PointDiff in the same games.
    """
    stats = team_season_stats(games).select(
        "League", "Season", F.col("TeamID").alias("OppID"),
        F.col("WinPct").alias("_opp_win_pct"), F.col("PointDiff").alias("_opp_point_diff"))
    tg = team_games(games, venue=False).select(*TEAM_SEASON, "OppID")
    joined = tg.join(stats, ["League", "Season", "OppID"], "inner")
    return joined.groupBy(*TEAM_SEASON).agg(
        F.count(F.lit(1)).alias("Games"),
        F.avg("_opp_win_pct").alias("OppWinPct"),
        F.avg("_opp_point_diff").alias("OppPointDiff"))


def seed_performance(tourney_games: DataFrame, seeds: DataFrame) -> DataFrame:
    """Tournament record by seed number per league, across all seasons.

    Each team's seed is its one seed of that season (smallest non-null seed
    string); unseeded or unparsable seeds fall out.  Margin is points for
    minus points against, so AvgMargin is negative for losing seeds.
    """
    one_seed = seeds.groupBy(*TEAM_SEASON).agg(F.min("Seed").alias("Seed")) \
        .select(*TEAM_SEASON, seed_number("Seed").alias("SeedNumber")) \
        .filter(F.col("SeedNumber").isNotNull())
    tg = team_games(tourney_games, venue=False).select(*TEAM_SEASON, "WinFlag", "PointsScored",
                                                       "PointsAllowed")
    j = tg.join(one_seed, TEAM_SEASON, "inner")
    agg = j.groupBy("League", "SeedNumber").agg(
        F.count(F.lit(1)).alias("Games"),
        F.sum("WinFlag").cast("bigint").alias("Wins"),
        F.avg(F.col("PointsScored") - F.col("PointsAllowed")).alias("AvgMargin"))
    return agg.select("League", "SeedNumber", "Games", "Wins",
                      (F.col("Wins") / F.col("Games")).alias("WinPct"), "AvgMargin")
