"""Schedule-adjusted ratings: a least-squares fit over the graph of games.

Teams are nodes and games are links.  The fitted ratings solve one linear
equation per team: its games times its rating, minus the ratings of its
opponents, equals its summed margin.  Seasons have no game in common, so each
is a system of its own, solved by conjugate gradients.

A season of up to ``SEASON_GAMES`` games is solved by one task, many seasons at
a time.  Larger ones are solved where the tables lie: a step is then a join of
the links with the current direction, a grouped sum and a few totals.

The equations leave each connected part of the graph free to move as a whole;
every part is centred on zero at the end.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.games import team_games
from courtline.sources.sinks import kept_table

NODE = ["League", "Season", "TeamID"]
# The fit ends when no equation is off by more points a game than this.
TOLERANCE = 1e-11
MAX_STEPS = 1000
# Most games of a season that one task solves; they take some 50 bytes each.
SEASON_GAMES = 8_000_000
RATINGS = "League string, Season int, TeamID long, GamesPlayed long, MeanMargin double, ScheduleStrength double, Rating double"


def game_links(games: DataFrame) -> DataFrame:
    """(League, Season, TeamID, OppID, Games, Margin): both directions of every pair that met."""
    return team_games(games, venue=False).groupBy(*NODE, "OppID").agg(
        F.count(F.lit(1)).alias("Games"),
        F.sum(F.col("PointsScored") - F.col("PointsAllowed")).alias("Margin"))


def _from_opponents(links: DataFrame, values: DataFrame, *sums: F.Column) -> DataFrame:
    """Sums over every team's links, with the columns of ``values`` taken from the opponent."""
    theirs = values.withColumnRenamed("TeamID", "OppID")
    return links.join(theirs, ["League", "Season", "OppID"]).groupBy(*NODE).agg(*sums)


def connected_parts(links: DataFrame) -> DataFrame:
    """(League, Season, TeamID, Part): the lowest TeamID of each team's connected part.

    Every pass takes the lowest label among a team and its opponents, and then
    that label's own label, so long chains are followed in few passes.
    """
    labels = links.select(*NODE, F.col("TeamID").alias("Part")).distinct()
    before = None
    while True:
        nearby = _from_opponents(links, labels, F.min("Part").alias("_near"))
        lowest = labels.join(nearby, NODE).select(*NODE, F.least("Part", "_near").alias("Part"))
        further = lowest.select("League", "Season", F.col("TeamID").alias("Part"), F.col("Part").alias("_next"))
        labels = kept_table(lowest.join(further, ["League", "Season", "Part"]).select(*NODE, F.col("_next").alias("Part")), "parts")
        total = labels.agg(F.sum(F.col("Part").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels
        before = total


def part_numbers(won: np.ndarray, lost: np.ndarray, teams: int) -> np.ndarray:
    """For each of ``teams`` numbered teams, the lowest number in its connected part."""
    part = np.arange(teams)
    while True:
        a, b = part[won], part[lost]
        apart = a != b
        if not apart.any():
            return part
        won, lost, a, b = won[apart], lost[apart], a[apart], b[apart]
        np.minimum.at(part, np.maximum(a, b), np.minimum(a, b))
        while (part[part] != part).any():
            part = part[part]


def season_ratings(season: tuple, games: pd.DataFrame) -> pd.DataFrame:
    """The ratings of one season from its (WTeamID, LTeamID, Margin) rows."""
    teams, place = np.unique(np.concatenate([games["WTeamID"], games["LTeamID"]]), return_inverse=True)
    won, lost = np.split(place, 2)
    margin = games["Margin"].to_numpy("float64")

    def summed(winners: np.ndarray, losers: np.ndarray) -> np.ndarray:
        return np.bincount(won, winners, len(teams)) + np.bincount(lost, losers, len(teams))

    n, b = np.bincount(place, minlength=len(teams)), summed(margin, -margin)
    x, r, p = np.zeros(len(teams)), b, b / n
    for _ in range(MAX_STEPS):
        q = n * p - summed(p[lost], p[won])
        before, pq = (r * r / n).sum(), (p * q).sum()
        if np.abs(r / n).max() <= TOLERANCE or not pq:
            break
        step = before / pq
        x, r = x + step * p, r - step * q
        p = r / n + (r * r / n).sum() / before * p
    part = part_numbers(won, lost, len(teams))
    x -= (np.bincount(part, x) / np.maximum(np.bincount(part), 1))[part]
    return pd.DataFrame({"League": season[0], "Season": season[1], "TeamID": teams, "GamesPlayed": n, "MeanMargin": b / n,
                         "ScheduleStrength": summed(x[lost], x[won]) / n, "Rating": x})


def power_ratings(games: DataFrame, season_games: int = SEASON_GAMES) -> DataFrame:
    """Per team-season: games, mean margin, mean rating of the opponents, and rating.

    Ratings minimise the summed squares of (margin - rating difference) over
    the games and sum to zero among teams that are linked by games.  No games
    give no rows.  Seasons of more than ``season_games`` games are spread over
    all tasks.
    """
    season = ["League", "Season"]
    played = kept_table(games.select(*season, "WTeamID", "WScore", "LTeamID", "LScore"), "played")
    large = played.groupBy(*season).count().filter(F.col("count") > season_games).collect()
    is_large = reduce(lambda a, b: a | b, [(F.col("League") == r.League) & (F.col("Season") == r.Season) for r in large], F.lit(False))
    margins = played.filter(~is_large).select(*season, "WTeamID", "LTeamID", (F.col("WScore") - F.col("LScore")).alias("Margin"))
    ratings = margins.groupBy(*season).applyInPandas(season_ratings, RATINGS)
    return ratings.unionByName(spread_ratings(played.filter(is_large))) if large else ratings


def spread_ratings(games: DataFrame) -> DataFrame:
    """The same ratings for seasons of any size; all are solved at once."""
    links = kept_table(game_links(games), "links")
    # x: rating; r: what an equation is off by; p: direction; n: games, the diagonal of the system
    state = links.groupBy(*NODE).agg(F.sum("Games").alias("n"), F.sum("Margin").cast("double").alias("b")).select(
        *NODE, "n", "b", F.lit(0.0).alias("x"), F.col("b").alias("r"), (F.col("b") / F.col("n")).alias("p"))
    x, r, p, q, n = (F.col(c) for c in "xrpqn")
    for _ in range(MAX_STEPS):
        pulled = _from_opponents(links, state.select(*NODE, "p"), F.sum(F.col("Games") * p).alias("_pulled"))
        state = kept_table(state.join(pulled, NODE).withColumn("q", n * p - F.col("_pulled")).drop("_pulled"), "ratings")
        t = state.agg(F.sum(p * q).alias("pq"), F.sum(r * r / n).alias("rr"), F.sum(r * q / n).alias("rq"), F.sum(q * q / n).alias("qq"),
                      F.max(F.abs(r) / n).alias("off")).first()
        if not t.off or t.off <= TOLERANCE or not t.pq:
            break
        step = t.rr / t.pq
        turn = max(0.0, t.rr - 2 * step * t.rq + step * step * t.qq) / t.rr
        left = r - step * q
        state = state.select(*NODE, "n", "b", (x + step * p).alias("x"), left.alias("r"), (left / n + turn * p).alias("p"))
    centre = ["League", "Season", "Part"]
    placed = state.select(*NODE, "n", "b", "x").join(connected_parts(links), NODE)
    rated = kept_table(placed.join(placed.groupBy(*centre).agg(F.avg("x").alias("_mean")), centre)
                       .select(*NODE, "n", "b", (x - F.col("_mean")).alias("Rating")), "ratings")
    faced = _from_opponents(links, rated.select(*NODE, "Rating"), F.sum(F.col("Games") * F.col("Rating")).alias("_faced"))
    return rated.join(faced, NODE).select(
        *NODE, n.alias("GamesPlayed"), (F.col("b") / n).alias("MeanMargin"), (F.col("_faced") / n).alias("ScheduleStrength"), "Rating")
