"""Training set, preparation and metric jobs against reference SQL and invariants."""

import math

import pytest
from helpers import assert_same, sf_dir

from courtline.plans import model_jobs as J

CASES = [
    (J.training_set, J.TRAINING_SET_SQL),
    (J.feature_columns, J.FEATURE_COLUMNS_SQL),
    (J.feature_table_validate, J.FEATURE_TABLE_VALIDATE_SQL),
    (J.impute_mean, J.IMPUTE_MEAN_SQL),
    (J.impute_median, J.IMPUTE_MEDIAN_SQL),
    (J.standard_scale, J.STANDARD_SCALE_SQL),
    (J.threshold_predictions, J.THRESHOLD_PREDICTIONS_SQL),
    (J.orient_probability, J.ORIENT_PROBABILITY_SQL),
    (J.accuracy, J.ACCURACY_SQL),
    (J.log_loss, J.LOG_LOSS_SQL),
    (J.roc_auc, J.ROC_AUC_SQL),
    (J.roc_curve, J.ROC_CURVE_SQL),
    (J.classification_report, J.CLASSIFICATION_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    d = sf_dir(folder)
    assert_same(job(spark, d), d, sql)


def _example(spark):
    # the worked example of five (Result, Pred) rows
    rows = [("M", 1, 0.9), ("M", 1, 0.6), ("M", 0, 0.6), ("M", 1, 0.5), ("M", 0, 0.2)]
    return spark.createDataFrame(rows, "League string, Result int, Pred double")


def test_metric_worked_example(spark):
    from courtline.operators import metrics as X
    df = _example(spark)
    assert X.accuracy(df, ["League"]).first().Accuracy == pytest.approx(0.6)
    assert X.log_loss(df, ["League"]).first().LogLoss == pytest.approx(0.489754, abs=1e-6)
    assert X.roc_auc(df, ["League"]).first().AUC == pytest.approx(0.75)
    rep = {r.Class: r for r in X.classification_report(df, ["League"]).collect()}
    assert rep["1"].Precision == pytest.approx(2 / 3) and rep["1"].Recall == pytest.approx(2 / 3)
    assert rep["0"].Precision == pytest.approx(1 / 2) and rep["0"].Recall == pytest.approx(1 / 2)


def test_roc_curve_area_equals_auc(spark):
    from courtline.operators import metrics as X
    df = _example(spark)
    pts = sorted((r.Step, r.Fpr, r.Tpr) for r in X.roc_curve(df, ["League"]).collect())
    assert pts[0] == (0, 0.0, 0.0) and pts[-1][1:] == (1.0, 1.0)
    area = sum((b[1] - a[1]) * (a[2] + b[2]) / 2 for a, b in zip(pts, pts[1:]))
    assert area == pytest.approx(0.75)


def test_auc_matches_brute_force_pairs(spark):
    import random
    from courtline.operators import metrics as X
    rng = random.Random(7)
    rows = [("W", rng.randint(0, 1), round(rng.random(), 2)) for _ in range(300)]
    df = spark.createDataFrame(rows, "League string, Result int, Pred double")
    pos = [p for _, r, p in rows if r == 1]
    neg = [p for _, r, p in rows if r == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert X.roc_auc(df, ["League"]).first().AUC == pytest.approx(want)


def test_splits_and_folds_sizes_and_repeatability(spark):
    from pyspark.sql import functions as F
    d = sf_dir("sf0.01")
    split = J.stratified_split(spark, d)
    per = split.groupBy("League", "Result").agg(
        F.count("*").alias("m"), F.count_if(F.col("Side") == "test").alias("t")).collect()
    for r in per:
        assert r.t == math.ceil(round(0.2 * r.m, 9))
    again = J.stratified_split(spark, d).withColumnRenamed("Side", "Side2")
    assert split.join(again, "ID").filter("Side <> Side2").count() == 0
    other = J.stratified_split(spark, d, seed=7).withColumnRenamed("Side", "Side3")
    assert split.join(other, "ID").filter("Side <> Side3").count() > 0
    rs = J.random_split(spark, d)
    for r in rs.groupBy("League").agg(F.count("*").alias("n"),
                                      F.count_if(F.col("Side") == "test").alias("t")).collect():
        assert r.t == math.ceil(round(0.2 * r.n, 9))
    folds = J.stratified_folds(spark, d)
    sizes = folds.groupBy("League", "Result", "Fold").count().groupBy("League", "Result").agg(
        (F.max("count") - F.min("count")).alias("spread"), F.count("*").alias("k")).collect()
    assert all(r.spread <= 1 and r.k == 5 for r in sizes)


def test_split_does_not_depend_on_partitioning(spark):
    from courtline.operators import prepare as P
    d = sf_dir("sf0.01")
    ts = J.training_set(spark, d).select("ID", "League", "Result")
    a = P.split_sides(ts, ["League", "Result"]).withColumnRenamed("Side", "A")
    b = P.split_sides(ts.repartition(13).orderBy("Result"), ["League", "Result"]).withColumnRenamed("Side", "B")
    assert a.join(b, "ID").filter("A <> B").count() == 0


def test_feature_table_validation_rejects_and_warns(spark, caplog):
    import logging
    d = sf_dir("sf0.001")
    ts = J.training_set(spark, d)
    with caplog.at_level(logging.WARNING):
        if ts.filter("League = 'M'").count() > 0:
            J.validate_feature_table(ts, "M", warn_below=10**9)
            assert "labelled rows" in caplog.text
    with pytest.raises(J.FeatureTableError):
        J.validate_feature_table(ts.drop("Result"), "M")
    renamed = ts.withColumnRenamed("Team1ID", "TeamID1").withColumnRenamed("Team2ID", "TeamID2")
    assert J.feature_table_report(renamed).filter("HasColumns").count() == 2
