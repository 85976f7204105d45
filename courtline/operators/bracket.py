"""Odds of a knock-out tournament before its first game.

A team's chance to survive a round is its chance to be there, times the chance
to beat each team that it may meet there, weighted by that team's own chance to
be there.  Every pair of a field can meet in one round only, so all rounds
together weigh each pair once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.keys import pair_high, pair_low, sigmoid
from courtline.operators.ratings import NODE, connected_parts
from courtline.sources.sinks import kept_table

FIELD = ["League", "Season", "Field"]
# So many points of difference in mean margin make the odds e to 1.
POINTS_PER_LOGIT = 10


def bracket_places(matchups: DataFrame, table: DataFrame) -> DataFrame:
    """Fields of teams that ``matchups`` link, with every team's place and the rounds to play.

    A field is named by its lowest TeamID.  Places go by seed number, unseeded
    teams last, then by TeamID.
    """
    both = F.array(*[F.struct(F.col(a).alias("TeamID"), F.col(b).alias("OppID")) for a, b in (("Team1ID", "Team2ID"), ("Team2ID", "Team1ID"))])
    links = kept_table(matchups.select("League", "Season", F.inline(both)).distinct(), "links")
    field = Window.partitionBy(*FIELD)
    teams = (connected_parts(links).withColumnRenamed("Part", "Field").join(table.select(*NODE, "SeedNumber", "PointDiff"), NODE)
             .withColumns({"Place": F.row_number().over(field.orderBy(F.col("SeedNumber").asc_nulls_last(), "TeamID")),
                           "_teams": F.count(F.lit(1)).over(field)}))
    # n teams need as many rounds as n - 1 has binary digits
    rounds = F.when(F.col("_teams") > 1, F.length(F.bin(F.col("_teams") - 1))).otherwise(0)
    return teams.select(*FIELD, "TeamID", "Place", "PointDiff", rounds.alias("Rounds"))


def bracket_odds(places: DataFrame, chances: DataFrame | None = None) -> DataFrame:
    """(League, Season, Field, TeamID, Place, Round, Odds): the chance to be still in after each round.

    In a round with m places, places k and m + 1 - k meet and the winner takes
    the lower one; a team without an opponent advances.  ``chances`` holds
    (Season, LowID, HighID, LowPred); pairs that it lacks, or all without it,
    are judged by the difference of their mean margins.
    """
    own = [*FIELD, "TeamID", "Place", "PointDiff", "Rounds", "Slot", "Odds"]
    now = kept_table(places.withColumns({"Slot": F.col("Place").cast("long"), "Odds": F.lit(1.0)}).select(*own), "bracket")
    rounds = []
    for number in range(1, (now.agg(F.max("Rounds")).first()[0] or 0) + 1):
        now = now.filter(F.col("Rounds") >= number)
        facing = F.pow(F.lit(2), F.col("Rounds") - number + 1).cast("long") + 1 - F.col("Slot")
        others = now.select(*FIELD, facing.alias("Slot"), F.col("TeamID").alias("OppID"), F.col("PointDiff").alias("_margin"), F.col("Odds").alias("_there"))
        met = now.join(others, [*FIELD, "Slot"], "left")
        wins = sigmoid((F.col("PointDiff") - F.col("_margin")) / POINTS_PER_LOGIT)
        if chances is not None:
            met = met.withColumns({"LowID": pair_low("TeamID", "OppID"), "HighID": pair_high("TeamID", "OppID")}).join(
                chances, ["Season", "LowID", "HighID"], "left")
            given = F.when(F.col("TeamID") == F.col("LowID"), F.col("LowPred")).otherwise(1 - F.col("LowPred"))
            wins = F.coalesce(given, wins)
        after = met.groupBy(*own).agg(F.coalesce(F.sum(F.col("_there") * wins), F.lit(1.0)).alias("_wins"))
        now = kept_table(after.withColumns({"Odds": F.col("Odds") * F.col("_wins"), "Slot": F.least(F.col("Slot"), facing)}).select(*own), "bracket")
        rounds.append(now.select(*FIELD, "TeamID", "Place", F.lit(number).alias("Round"), "Odds"))
    if not rounds:
        return now.select(*FIELD, "TeamID", "Place", F.lit(0).alias("Round"), "Odds").limit(0)
    result = rounds[0]
    for part in rounds[1:]:
        result = result.unionByName(part)
    return result
