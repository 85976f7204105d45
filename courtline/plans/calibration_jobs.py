"""How far a league model's probabilities can be trusted, and what they rest on."""

from __future__ import annotations

import logging
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.operators import prepare as P
from courtline.operators.calibration import fit_curve
from courtline.operators.matchups import DIFF_FEATURES
from courtline.operators.metrics import row_loss
from courtline.operators.models import LeagueModel, fit_league_model
from courtline.plans.inputs import reused
from courtline.plans.model_jobs import features_and_training_set, training_set
from courtline.plans.training_jobs import _parallel, _stratified, _union, fit_input, labelled_by_league
from courtline.session import work_dir

log = logging.getLogger(__name__)

RAW = "ID string, League string, Result int, RawPred double"


# --- calibrated probabilities ---------------------------------------------------------

def calibrated_predictions(spark: SparkSession, data_dir: str, model_dir: str | None = None, folds: int = 5,
                           num_trees: int = 50) -> DataFrame:
    """Every request's win probability, as its forest gives it and corrected by the league's curve.

    Labelled matchups are scored by a forest that has not seen their fold, all
    others by one fitted on every labelled row.  The curve comes from the
    former.  Each league's model is saved with its curve under
    ``model_dir/<League>``.  Its metrics hold the log loss before and after
    correction on the first fold, from a model and a curve made without it.
    """
    model_dir = model_dir or work_dir(spark, "calibrated")
    feats, known_rows = features_and_training_set(spark, data_dir)
    labelled = fit_input(P.assign_folds(known_rows, ["League", "Result"], folds, 42))
    leagues = labelled_by_league(labelled)

    def fit(task: tuple[str, tuple[int, ...]]) -> LeagueModel:
        league, left_out = task
        rows = leagues[league]
        return fit_league_model(rows.filter(~F.col("Fold").isin(*left_out)) if left_out else rows, league, num_trees=num_trees, seed=42)

    # without nothing, without each fold, and without the first fold and one other
    left_out = [(), *((k,) for k in range(folds)), *((0, k) for k in range(1, folds))]
    tasks = list(product(leagues, left_out))
    models = dict(zip(tasks, _parallel(fit, tasks)))

    def raw(league: str, without: tuple[int, ...], rows: DataFrame) -> DataFrame:
        return models[league, without].score(rows, "RawPred").select("ID", "League", "Result", "RawPred")

    def unseen(league: str, first: tuple[int, ...], numbers: range) -> DataFrame:
        return _union([raw(league, (*first, k), leagues[league].filter(F.col("Fold") == k)) for k in numbers], RAW, spark)

    others = reused(feats.join(labelled.select("ID"), "ID", "left_anti").withColumn("Result", F.lit(None).cast("int")))

    def calibrate(league: str) -> DataFrame:
        known = reused(unseen(league, (), range(folds)))
        model, curve = models[league, ()], fit_curve(known)
        test = known.join(leagues[league].filter("Fold = 0").select("ID"), "ID", "left_semi")
        early = fit_curve(unseen(league, (0,), range(1, folds)))
        before, after = early.transform(test).agg(F.avg(row_loss("RawPred")), F.avg(row_loss())).first()
        log.info("league %s: log loss %.4f before and %.4f after calibration on unseen matchups", league, before, after)
        model.curve = curve
        model.metrics |= {"unseen_log_loss": before, "unseen_calibrated_log_loss": after}
        model.save(spark, f"{model_dir}/{league}")
        return curve.transform(known.unionByName(raw(league, (), others.filter(F.col("League") == league))))

    return _union(_parallel(calibrate, list(leagues)), RAW, spark).select("ID", "League", "Result", "RawPred", "Pred")


# --- what a model relies on -----------------------------------------------------------

KINDS = {"random_forest": {"num_trees": 100, "seed": 42},
         "gradient_boosting": {"stages": 100, "max_depth": 3, "rate": 0.1, "seed": 42},
         "logistic": {"impute": None, "C": 1.0}}


def exchanged(rows: DataFrame, features: list[str], shuffles: int) -> DataFrame:
    """Every row once per shuffle and feature, with that feature's value taken from another row of its league.

    Rows are ordered by a hash of shuffle number and ID.  The n-th row of a
    shuffle takes the value of the n-th row of shuffle 0, so values are
    exchanged and none is lost or repeated.
    """
    copies = rows.withColumn("Shuffle", F.explode(F.sequence(F.lit(0), F.lit(shuffles)))).withColumn(
        "_draw", F.concat_ws("_", "Shuffle", "ID"))
    ranked = reused(P.hash_rank(copies, ["League", "Shuffle"], 42, "_draw").drop("_n", "_draw"))
    givers = ranked.filter("Shuffle = 0").select("League", "_rank", F.struct(*features).alias("_given"))
    pairs = ranked.filter("Shuffle > 0").join(givers, ["League", "_rank"])
    each = pairs.withColumn("Feature", F.explode(F.array(*[F.lit(f) for f in features])))
    return each.withColumns({f: F.when(F.col("Feature") == f, F.col(f"_given.{f}")).otherwise(F.col(f)) for f in features}).drop("_rank", "_given")


def permutation_importance(spark: SparkSession, data_dir: str, shuffles: int = 5, kinds: dict[str, dict] = KINDS) -> DataFrame:
    """Rise of each model's holdout log loss when one feature's values are exchanged between matchups.

    Nothing is refitted.  The rise is averaged row by row, so a feature that a
    model does not use has an importance of exactly zero.
    """
    sides = fit_input(_stratified(training_set(spark, data_dir)))
    leagues = labelled_by_league(sides.filter("Side = 'train'"))
    test = sides.filter("Side = 'test'").select("ID", "League", "Result", *DIFF_FEATURES)
    mixed = reused(exchanged(test, DIFF_FEATURES, shuffles))
    tasks = list(product(leagues, kinds))
    models = dict(zip(tasks, _parallel(lambda t: fit_league_model(leagues[t[0]], *t, **kinds[t[1]]), tasks)))

    def measured(league: str, kind: str) -> DataFrame:
        model, own = models[league, kind], F.col("League") == league
        base = model.score(test.filter(own)).select("ID", row_loss().alias("_base"))
        rise = model.score(mixed.filter(own)).join(base, "ID").groupBy("League", "Feature").agg(
            F.avg("_base").alias("BaseLogLoss"), F.avg(row_loss() - F.col("_base")).alias("Importance"))
        return rise.withColumn("Kind", F.lit(kind))

    found = _union([measured(*t) for t in tasks], "League string, Feature string, BaseLogLoss double, Importance double, Kind string", spark)
    # sums of one model's base losses may differ in the last digit between features
    one = Window.partitionBy("League", "Kind")
    base = F.min("BaseLogLoss").over(one)
    rank = F.row_number().over(one.orderBy(F.desc("Importance"), "Feature")).cast("int")
    return found.select("League", "Kind", "Feature", base.alias("BaseLogLoss"), (base + F.col("Importance")).alias("ShuffledLogLoss"),
                        "Importance", rank.alias("Rank"))
