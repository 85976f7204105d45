"""Bracket odds against a plain walk through the rounds, and a submission scored while results arrive."""

import math

import pytest
from pyspark.sql import functions as F

from courtline.operators.bracket import bracket_odds
from courtline.operators.submissions import SubmissionError, pair_chances
from courtline.plans.inputs import team_season_table
from courtline.sources.tables import GAME_RESULTS_SCHEMA
from courtline.streaming.results_stream import streaming_submission_score


def walk(margins, chance=None):
    """Odds by round for teams {TeamID: margin} in order of their places."""
    wins = chance or (lambda a, b: 1 / (1 + math.exp(-(margins[a] - margins[b]) / 10)))
    size = 1
    while size < len(margins):
        size *= 2
    places, rounds = [{t: 1.0} for t in margins] + [{}] * (size - len(margins)), []
    while len(places) > 1:
        after = []
        for one, other in zip(places[:len(places) // 2], places[::-1]):
            after.append({t: p * (sum(q * wins(t, u) for u, q in theirs.items()) if theirs else 1.0)
                          for own, theirs in ((one, other), (other, one)) for t, p in own.items()})
        places = after
        rounds.append({t: p for slot in places for t, p in slot.items()})
    return rounds


def test_given_chances_decide(spark):
    """Made-up field of three: the first advances, then meets the winner of the others."""
    places = spark.createDataFrame([("M", 2000, 1, t, t, 0.0, 2) for t in (1, 2, 3)],
                                   "League string, Season int, Field long, TeamID long, Place int, PointDiff double, Rounds int")
    given = pair_chances(spark.createDataFrame([("2000_3_2", 0.25), ("2000_1_2", 0.9), ("2000_2_1", 0.5), ("x", 0.1)], "ID string, Pred double"))
    odds = {(r.Round, r.TeamID): r.Odds for r in bracket_odds(places, given).collect()}
    assert odds == pytest.approx({(1, 1): 1, (1, 2): .75, (1, 3): .25, (2, 1): .75 * .9 + .25 * .5, (2, 2): .75 * .1, (2, 3): .25 * .5})
    assert bracket_odds(places.limit(0)).count() == 0


def test_score_follows_corrections_and_restarts(spark, scratch):
    """Made-up tournament games, one of them corrected in a second file."""
    submission = spark.createDataFrame([("2000_1_2", 0.8), ("2000_3_1", 0.4)], "ID string, Pred double")

    def arrive(*games):
        rows = spark.createDataFrame([(g, f"2000-03-0{day} 00:00:00", "M", "tourney", season, w, 70, l, 60) for g, day, season, w, l in games],
                                     "GameSeq long, LoadedAt string, League string, Stage string, Season int, WTeamID long, WScore int, LTeamID long, LScore int")
        full = rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in GAME_RESULTS_SCHEMA])
        full.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        found = streaming_submission_score(spark, f"{scratch}/in", submission, f"{scratch}/state").collect()
        assert len(found) == 1
        return tuple(found[0])[2:]

    first = arrive((1, 1, 2000, 1, 2), (2, 1, 2000, 2, 3), (3, 1, 1999, 1, 2))
    assert first == (2, 1, 1.0, pytest.approx(-math.log(.8)))
    second = arrive((1, 2, 2000, 2, 1), (4, 2, 2000, 1, 3))
    assert second == (3, 2, 0.5, pytest.approx(-(math.log(.2) + math.log(.6)) / 2))
    for bad in ([("a", 0.1), ("a", 0.2)], [("a", None)], [("a", 1.1)], [("a", math.nan)]):
        with pytest.raises(SubmissionError):
            streaming_submission_score(spark, f"{scratch}/in", spark.createDataFrame(bad, "ID string, Pred double"), f"{scratch}/bad")
