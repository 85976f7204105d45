"""Ratings against a dense solution, and the other measures against reference SQL."""

import datetime as dt

import numpy as np
import pytest
from helpers import sf_dir

from courtline.operators import ratings
from courtline.plans.inputs import regular_games, valid_games
from courtline.plans.model_jobs import training_set


def dense(games):
    """Minimum-norm least squares, which sums to zero in every connected part."""
    teams = sorted({t for w, l, _ in games for t in (w, l)})
    at = {t: i for i, t in enumerate(teams)}
    a = np.zeros((len(games), len(teams)))
    for i, (w, l, _) in enumerate(games):
        a[i, at[w]], a[i, at[l]] = 1, -1
    return dict(zip(teams, np.linalg.pinv(a) @ np.array([m for *_, m in games], float)))


def test_ratings_of_separate_parts_and_chains(spark):
    """Made-up games: a long chain of teams, a pair on its own, and one hub."""
    games = [(i + 1, i, 60 + i % 7, 60 - i % 3 - 1) for i in range(1, 40)] + [(101, 100, 70, 60), (100, 101, 70, 69)]
    games += [(200, i, 80, 41 + i % 30) for i in range(201, 260)]
    rows = [(n, "M", "regular", 2000, n, w, ws, l, ls, 0) for n, (w, l, ws, ls) in enumerate(games)]
    table = spark.createDataFrame(rows, "GameSeq long, League string, Stage string, Season int, DayNum int, WTeamID long, WScore int, "
                                        "LTeamID long, LScore int, NumOT int")
    found = {r.TeamID: r.Rating for r in ratings.power_ratings(table).collect()}
    want = dense([(w, l, ws - ls) for w, l, ws, ls in games])
    assert found.keys() == want.keys() and all(abs(found[t] - want[t]) < 1e-7 for t in want)
    parts = {r.TeamID: r.Part for r in ratings.connected_parts(ratings.game_links(table)).collect()}
    assert parts == {t: 1 if t < 100 else 100 if t < 200 else 200 for t in want}
    assert ratings.power_ratings(table.limit(0)).count() == 0


def test_seasons_are_rated_in_few_jobs(spark):
    """Seasons are solved side by side, so the steps of the fit are no Spark jobs; spread over all tasks they rate the same."""
    games = regular_games(spark, sf_dir()).filter("Season IN (2010, 2011)")
    spark.sparkContext.setJobGroup("ratings", "ratings of two seasons")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in ratings.power_ratings(games).collect()}
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("ratings")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) < 12
    spread = {tuple(r)[:4]: tuple(r)[4:] for r in ratings.power_ratings(games, season_games=0).collect()}
    assert found.keys() == spread.keys() and all(found[k] == pytest.approx(spread[k], abs=1e-7) for k in found)
