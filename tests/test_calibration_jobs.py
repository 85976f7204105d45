"""Calibrated probabilities against a plain pooling of scores, and importance of used and unused features."""

import math

import pytest
from helpers import sf_dir
from pyspark.sql import functions as F

from courtline.operators.calibration import fit_curve
from courtline.operators.matchups import DIFF_FEATURES
from courtline.operators.models import LeagueModel
from courtline.plans.calibration_jobs import calibrated_predictions, exchanged, permutation_importance
from courtline.plans.matchup_jobs import submission_features


def pooled(pairs):
    """{score: value} of the nearest never-falling curve: neighbours out of order are pooled."""
    blocks = []
    for score in sorted({s for s, _ in pairs}):
        results = [r for s, r in pairs if s == score]
        blocks.append([sum(results), len(results), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + scores]
    return {s: total / n for total, n, scores in blocks for s in scores}


def test_curve_between_and_beyond_scores(spark):
    rows = spark.createDataFrame([(0.2, 0), (0.4, 1), (0.4, 0), (0.6, 0), (0.8, 1)], "RawPred double, Result int")
    points = spark.createDataFrame([(x,) for x in (0.0, 0.2, 0.3, 0.5, 0.7, 1.0)], "RawPred double")
    found = {r.RawPred: r.Pred for r in fit_curve(rows).transform(points).collect()}
    assert found == pytest.approx({0.0: 0, 0.2: 0, 0.3: 1 / 6, 0.5: 1 / 3, 0.7: 2 / 3, 1.0: 1})


def test_calibrated_predictions(spark, scratch):
    rows = calibrated_predictions(spark, sf_dir(), scratch, num_trees=5).collect()
    assert len(rows) == len({r.ID for r in rows}) == submission_features(spark, sf_dir()).count()
    clip = lambda p: min(max(p, 2.0 ** -52), 1 - 2.0 ** -52)
    loss = lambda known, name: sum(-math.log(clip(r[name] if r.Result else 1 - r[name])) for r in known)
    for league in "MW":
        own = sorted((r for r in rows if r.League == league), key=lambda r: r.RawPred)
        known = [r for r in own if r.Result is not None]
        want = pooled([(r.RawPred, r.Result) for r in known])
        assert known and all(r.Pred == pytest.approx(want[r.RawPred], abs=1e-9) for r in known)
        assert all(a.Pred <= b.Pred + 1e-12 for a, b in zip(own, own[1:]))
        assert loss(known, "Pred") <= loss(known, "RawPred")
        saved = LeagueModel.load(spark, f"{scratch}/{league}")
        again = saved.curve.transform(spark.createDataFrame([(r.RawPred, r.Pred) for r in own], "RawPred double, want double"))
        assert again.filter(F.abs(F.col("Pred") - F.col("want")) > 1e-12).count() == 0
        assert saved.metrics["unseen_log_loss"] > 0 and saved.metrics["unseen_calibrated_log_loss"] > 0


def test_values_are_exchanged_within_a_league(spark):
    rows = spark.createDataFrame([(f"{lg}{i}", lg, i, -i) for lg in "MW" for i in range(20)], "ID string, League string, a int, b int")
    found = exchanged(rows, ["a", "b"], 3).collect()
    assert len(found) == 40 * 3 * 2
    for league in "MW":
        for shuffle in (1, 2, 3):
            part = [r for r in found if (r.League, r.Shuffle, r.Feature) == (league, shuffle, "a")]
            assert sorted(r.a for r in part) == list(range(20)) and all(r.b == -int(r.ID[1:]) for r in part)
            assert any(r.a != int(r.ID[1:]) for r in part)


def test_importance_of_each_feature(spark):
    kinds = {"logistic": {"impute": None, "C": 1.0}, "random_forest": {"num_trees": 3, "max_depth": 1, "seed": 42}}
    rows = permutation_importance(spark, sf_dir(), kinds=kinds).collect()
    assert len(rows) == 2 * 2 * len(DIFF_FEATURES)
    for league in "MW":
        for kind in kinds:
            own = sorted((r for r in rows if (r.League, r.Kind) == (league, kind)), key=lambda r: r.Rank)
            assert [r.Rank for r in own] == [1, 2, 3, 4, 5, 6] and len({r.BaseLogLoss for r in own}) == 1
            assert own == sorted(own, key=lambda r: (-r.Importance, r.Feature))
            assert all(r.ShuffledLogLoss == pytest.approx(r.BaseLogLoss + r.Importance) for r in own)
        # three trees of one split use three features at most
        assert sum(r.Importance == 0 for r in rows if r.League == league and r.Kind == "random_forest") >= 3
