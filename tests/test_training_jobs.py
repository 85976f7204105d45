"""Model jobs: laws of the outputs, a brute-force logistic fit, and persistence."""

import math

import numpy as np
import pytest
from helpers import sf_dir

from courtline.operators.matchups import DIFF_FEATURES
from courtline.plans import model_jobs as MJ
from courtline.plans import training_jobs as J


@pytest.fixture(scope="module")
def d():
    return sf_dir("sf0.01")


def _auc(rows):
    pos = [p for r, p in rows if r == 1]
    neg = [p for r, p in rows if r == 0]
    return sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))


def test_random_forest_scores_the_test_side(spark, d):
    out = J.random_forest(spark, d)
    split = MJ.stratified_split(spark, d).filter("Side = 'test'")
    assert sorted(r.ID for r in out.select("ID").collect()) == sorted(r.ID for r in split.select("ID").collect())
    rows = out.collect()
    assert all(0 <= r.Pred <= 1 for r in rows)
    for lg in ("M", "W"):
        assert _auc([(r.Result, r.Pred) for r in rows if r.League == lg]) > 0.5


def test_gradient_boosting_beats_chance(spark, d):
    rows = J.gradient_boosting(spark, d).collect()
    assert all(0 <= r.Pred <= 1 for r in rows)
    for lg in ("M", "W"):
        assert _auc([(r.Result, r.Pred) for r in rows if r.League == lg]) > 0.5


def _newton_logistic(x, y, c=1.0, iters=100):
    """Brute-force minimiser of sum log loss + |w|^2 / (2C), intercept free."""
    n, k = x.shape
    xb = np.hstack([np.ones((n, 1)), x])
    beta = np.zeros(k + 1)
    reg = np.eye(k + 1) / c
    reg[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = xb.T @ (p - y) + reg @ beta
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + reg
        beta -= np.linalg.solve(hess, grad)
    return 1 / (1 + np.exp(-xb @ beta))


def test_logistic_regression_matches_newton_solution(spark, d):
    ts = MJ.training_set(spark, d).toPandas()
    got = J.logistic_regression(spark, d).toPandas().set_index("ID")["Pred"]
    for lg in ("M", "W"):
        part = ts[ts.League == lg]
        cols = [c for c in DIFF_FEATURES if part[c].notna().any()]
        want = _newton_logistic(part[cols].to_numpy(float), part.Result.to_numpy(float))
        assert np.allclose(got.loc[part.ID].to_numpy(), want, atol=1e-4)


def test_predict_proba_agrees_with_logistic_regression(spark, d):
    pp = J.predict_proba(spark, d).toPandas().set_index("ID")
    lr = J.logistic_regression(spark, d).toPandas().set_index("ID")
    feats = MJ.impute_median(spark, d).count()
    assert len(pp) == feats and pp.index.is_unique
    assert np.allclose(pp.loc[lr.index, "Pred"], lr.Pred, atol=1e-9)
    assert ((pp.Pred > 0.5).astype(int) == pp.PredBinary).all()


def test_train_and_evaluate_laws(spark, d):
    out = {r.League: r for r in J.train_and_evaluate(spark, d).collect()}
    sizes = {r.League: r["count"] for r in MJ.training_set(spark, d).groupBy("League").count().collect()}
    for lg, r in out.items():
        assert r.TrainRows + r.TestRows == sizes[lg]
        assert 0 <= r.Accuracy <= 1 and r.LogLoss >= 0 and r.AUC > 0.5


def test_importances_and_top_features(spark, d):
    imp = J.feature_importance(spark, d).collect()
    for lg in ("M", "W"):
        vals = [r.Importance for r in imp if r.League == lg]
        assert len(vals) == 6 and all(v >= 0 for v in vals) and math.isclose(sum(vals), 1.0, abs_tol=1e-9)
    top = J.top_features(spark, d).collect()
    for lg in ("M", "W"):
        ranked = sorted((r.Rank, r.Importance) for r in top if r.League == lg)
        assert [k for k, _ in ranked] == list(range(1, len(ranked) + 1))
        assert all(a[1] >= b[1] for a, b in zip(ranked, ranked[1:]))


def test_model_roundtrip_scores_identically(spark, d):
    rows = J.model_roundtrip(spark, d).collect()
    assert rows and all(r.Pred == r.PredReloaded for r in rows)
    assert {r.Features for r in rows} == {",".join(DIFF_FEATURES)}


def test_cross_validate_laws(spark, d):
    rows = J.cross_validate(spark, d).collect()
    sizes = {r.League: r["count"] for r in MJ.training_set(spark, d).groupBy("League").count().collect()}
    for lg in ("M", "W"):
        mine = [r for r in rows if r.League == lg]
        assert len(mine) == 10
        assert sum(r.Rows for r in mine if r.Side == "validation") == sizes[lg]
        assert all(0 <= r.Accuracy <= 1 and r.LogLoss >= 0 and 0 <= r.AUC <= 1 for r in mine)


def test_grid_search_laws(spark):
    rows = J.grid_search(spark, sf_dir("sf0.001")).collect()
    for lg in ("M", "W"):
        mine = [r for r in rows if r.League == lg]
        assert len(mine) == 12 and sum(r.Best for r in mine) == 1
        best = [r for r in mine if r.Best][0]
        assert best.Rank == 1 and best.MeanLogLoss == min(r.MeanLogLoss for r in mine)


def test_later_run_finds_the_models_of_an_earlier_one(spark, d, monkeypatch):
    train = J.train_league_model
    monkeypatch.setattr(J, "train_league_model", lambda *args: train(*args, num_trees=3))
    first = {r.ID: r.Pred for r in J.submission_build(spark, d).collect()}

    def failing(*args):
        raise RuntimeError("made-up failure for the test")

    monkeypatch.setattr(J, "train_league_model", failing)
    assert {r.ID: r.Pred for r in J.submission_build(spark, d).collect()} == first


def test_empty_tables_are_refused(spark, d, scratch):
    rows = MJ.training_set(spark, d)
    with pytest.raises(MJ.FeatureTableError):
        J.labelled_by_league(rows.limit(0))
    rows.limit(0).write.parquet(f"{scratch}/features")
    with pytest.raises(MJ.FeatureTableError):
        J.stored_model_predictions(spark, d, scratch)


def test_fitted_model_report_describes_the_holdout(spark, d, scratch):
    rows = J.fitted_model_report(spark, d, scratch).collect()
    assert len(rows) == 16
    for model in ("standard", "quick"):
        for lg in ("M", "W"):
            by = {r.Class: r for r in rows if (r.League, r.Model) == (lg, model)}
            saved = J.LeagueModel.load(spark, f"{scratch}/{model}/{lg}").metrics
            assert by["0"].Support + by["1"].Support == by["macro avg"].Support == saved["test_rows"]
            assert by["weighted avg"].Recall == pytest.approx(saved["accuracy"])
            assert spark.read.parquet(f"{scratch}/{model}/{lg}/roc_curve").count() > 2


def test_tournament_predictions_laws(spark, d):
    out = J.tournament_predictions(spark, d).collect()
    ids = [r.ID for r in out]
    assert ids and len(ids) == len(set(ids))
    assert all(0 <= r.Pred <= 1 for r in out)
    for r in out:
        season, low, high = map(int, r.ID.split("_"))
        assert season == 2025 and low < high


def test_season_holdout_backtest_laws(spark, d):
    out = J.season_holdout_backtest(spark, d).collect()
    assert {r.League for r in out} == {"M", "W"}
    for r in out:
        assert r.TrainRows > 0 and r.TestRows > 0 and r.AUC > 0.5


def test_one_class_training_input_is_rejected(spark):
    from courtline.operators.models import TrainingInputError, fit_league_model
    df = spark.createDataFrame([(0.1 * i, 1) for i in range(10)], "WinPctDiff double, Result int")
    with pytest.raises(TrainingInputError):
        fit_league_model(df, "M", features=["WinPctDiff"])
    with pytest.raises(TrainingInputError):
        fit_league_model(df.filter("Result = 0"), "M", features=["WinPctDiff"])
