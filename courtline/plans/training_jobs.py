"""Model jobs: fit, evaluate, tune, persist and score one model per league.

Models are MLlib estimators; data stays in DataFrames end to end.  Only
fitted statistics, model parameters and metric rows (a few per league) come
back to the Spark driver, where small result DataFrames are assembled.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.keys import canonical_pair_id
from courtline.operators import matchups as M
from courtline.operators import metrics as X
from courtline.operators import prepare as P
from courtline.operators.forests import smaller_forests
from courtline.operators.matchups import DIFF_FEATURES
from courtline.operators.models import (
    MAX_TREE_DEPTH,
    LeagueModel,
    FIT_MEMORY_MB,
    check_training_input,
    fit_league_model,
    usable_features,
)
from courtline.plans.inputs import reused, team_season_table, valid_games
from courtline.plans.matchup_jobs import log_missing_pairs
from courtline.plans.model_jobs import (
    FeatureTableError,
    features_and_training_set,
    impute_median,
    training_set,
    validate_feature_table,
)
from courtline.session import checkpoint_root, work_dir
from courtline.sources import tables

log = logging.getLogger(__name__)

HOLDOUT_SCHEMA = ("League string, TrainRows bigint, TestRows bigint, Accuracy double, "
                  "LogLoss double, AUC double")


# Concurrent model fits; Spark runs the jobs of several driver threads at once.
FIT_THREADS = 8


LEAGUES = ("M", "W")


def fit_input(df: DataFrame, key: str = "ID", partitions: int | None = None) -> DataFrame:
    """Write the rows a model is fitted on to the shared checkpoint folder.

    Fitting runs many jobs over the same rows; a reliable checkpoint keeps each
    plan small and survives the loss of executors.  Forests draw their samples
    partition by partition, so rows are placed and sorted by ``key``.  Spark
    sizes the partitions; give ``partitions`` to get the same forest whatever
    the cluster's settings.
    """
    placed = df.repartition(key) if partitions is None else df.repartition(partitions, key)
    return reused(placed.sortWithinPartitions(key))


def labelled_by_league(rows: DataFrame) -> dict[str, DataFrame]:
    """Each league's training rows; unusable tables are refused, small ones logged."""
    leagues = _leagues(rows)
    if not leagues:
        raise FeatureTableError("no labelled rows to train on")
    return {lg: validate_feature_table(rows, lg) for lg in leagues}


def _parallel(fn: Callable, items: list, threads: int = FIT_THREADS) -> list:
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(threads, len(items))) as pool:
        return list(pool.map(fn, items))


def _leagues(df: DataFrame) -> list[str]:
    return sorted(r[0] for r in df.select("League").distinct().collect() if r[0] is not None)


def _holdout_metrics(scored: DataFrame) -> dict[str, dict]:
    """Accuracy, log loss and AUC per League of (League, Result, Pred) rows."""
    acc = X.accuracy(scored, ["League"]).select("League", "Rows", "Accuracy")
    ll = X.log_loss(scored, ["League"]).select("League", "LogLoss")
    auc = X.roc_auc(scored, ["League"]).select("League", "AUC")
    rows = acc.join(ll, "League").join(auc, "League").collect()
    return {r.League: r.asDict() for r in rows}


def _stratified(ts: DataFrame, seed: int = 42) -> DataFrame:
    return P.split_sides(ts, ["League", "Result"], seed, 0.2)


# --- single-model jobs --------------------------------------------------------------

def _fit_per_league(train: DataFrame, kind: str, **params) -> dict[str, LeagueModel]:
    rows = labelled_by_league(train)
    models = _parallel(lambda lg: fit_league_model(rows[lg], lg, kind, **params), list(rows))
    return dict(zip(rows, models))


def _score_side(spark: SparkSession, data_dir: str, kind: str, **params) -> DataFrame:
    ts = fit_input(_stratified(training_set(spark, data_dir)))
    models = _fit_per_league(ts.filter(F.col("Side") == "train"), kind, **params)
    test = ts.filter(F.col("Side") == "test")
    parts = [m.score(test.filter(F.col("League") == lg)).select("ID", "League", "Result", "Pred")
             for lg, m in models.items()]
    return _union(parts, "ID string, League string, Result int, Pred double", spark)


def _union(parts: Iterable[DataFrame], schema: str, spark: SparkSession) -> DataFrame:
    parts = list(parts)
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-side win probabilities of a 100-tree forest fitted per league."""
    return _score_side(spark, data_dir, "random_forest", num_trees=100, seed=42)


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-side win probabilities of boosted trees (100 stages, depth 3, rate 0.1)."""
    return _score_side(spark, data_dir, "gradient_boosting", stages=100, max_depth=3, rate=0.1, seed=42)


def logistic_models(ts: DataFrame) -> dict[str, LeagueModel]:
    """L2 logistic regression (C = 1, intercept unpenalised) per league, no scaling."""
    return _fit_per_league(ts, "logistic", impute=None, C=1.0)


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted win probability of every labelled matchup under its league's logistic model."""
    ts = fit_input(training_set(spark, data_dir))
    models = logistic_models(ts)
    parts = [m.score(ts.filter(F.col("League") == lg)).select("ID", "League", "Pred")
             for lg, m in models.items()]
    return _union(parts, "ID string, League string, Pred double", spark)


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested matchup scored by its league's logistic model after median imputation."""
    models = logistic_models(fit_input(training_set(spark, data_dir)))
    rows = impute_median(spark, data_dir)
    parts = [m.score(rows.filter(F.col("League") == lg)).select(
        "ID", "League", "Pred", X.predict_binary("Pred").alias("PredBinary"))
        for lg, m in models.items()]
    return _union(parts, "ID string, League string, Pred double, PredBinary int", spark)


# --- train, evaluate, persist ---------------------------------------------------------

def evaluate_league_model(spark: SparkSession, model: LeagueModel, test: DataFrame, path: str) -> DataFrame:
    """Score a league's holdout rows and save the model with its metrics, report and ROC curve.

    Returns the classification report read back from ``path/report``.
    """
    scored = reused(model.score(test).select("League", "Result", "Pred"))
    found = _holdout_metrics(scored).get(model.league, {})
    model.metrics |= {"test_rows": found.get("Rows", 0), "accuracy": found.get("Accuracy"),
                      "log_loss": found.get("LogLoss"), "auc": found.get("AUC")}
    model.save(spark, path)
    X.roc_curve(scored, ["League"]).write.mode("overwrite").parquet(f"{path}/roc_curve")
    X.classification_report(scored, ["League"]).write.mode("overwrite").parquet(f"{path}/report")
    return spark.read.parquet(f"{path}/report")


def train_league_model(spark: SparkSession, sides: DataFrame, league: str, path: str,
                       num_trees: int = 50, seed: int = 42) -> LeagueModel:
    """Fit a league's forest on the 'train' side, test it on the other and save it under ``path``."""
    rows = validate_feature_table(sides, league)
    train = rows.filter(F.col("Side") == "train")
    model = fit_league_model(train, league, "random_forest", num_trees=num_trees, seed=seed)
    evaluate_league_model(spark, model, rows.filter(F.col("Side") == "test"), path)
    top = sorted(model.importances(), key=lambda t: (-t[1], t[0]))[:10]
    log.info("league %s top features: %s", league, ", ".join(f"{f}={v:.3f}" for f, v in top))
    return model


def train_league_models(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                        num_trees: int = 50, seed: int = 42,
                        labelled: DataFrame | None = None) -> tuple[dict[str, LeagueModel], DataFrame]:
    """Stratified 80/20 split, median imputation from the training side, forest per league.

    Each model is saved under ``model_dir/<League>`` with its feature list,
    training time, fill values and holdout metrics.  Returns the models and the
    per-league metric rows.  ``labelled`` is the training set, if it is made already.
    """
    model_dir = model_dir or work_dir(spark, "models")
    sides = fit_input(_stratified(training_set(spark, data_dir) if labelled is None else labelled, seed))
    leagues = list(labelled_by_league(sides))
    models = dict(zip(leagues, _parallel(
        lambda lg: train_league_model(spark, sides, lg, f"{model_dir}/{lg}", num_trees, seed), leagues)))
    names = ("train_rows", "test_rows", "accuracy", "log_loss", "auc")
    rows = [(lg, *[m.metrics[n] for n in names]) for lg, m in models.items()]
    return models, spark.createDataFrame(rows, HOLDOUT_SCHEMA)


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy, log loss and AUC of each league's 50-tree forest."""
    return train_league_models(spark, data_dir)[1]


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importances of each league's forest (they sum to 1 per league)."""
    models, _ = train_league_models(spark, data_dir)
    rows = [(lg, f, v) for lg, m in models.items() for f, v in m.importances()]
    return spark.createDataFrame(rows, "League string, Feature string, Importance double")


def top_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most important features per league, ranked."""
    imp = feature_importance(spark, data_dir)
    w = Window.partitionBy("League").orderBy(F.desc("Importance"), F.asc("Feature"))
    return imp.withColumn("Rank", F.row_number().over(w).cast("int")).filter(F.col("Rank") <= k) \
        .select("League", "Rank", "Feature", "Importance")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each league model, load it back, and score every request with both."""
    model_dir = work_dir(spark, "roundtrip")
    feats, labelled = features_and_training_set(spark, data_dir)
    models, _ = train_league_models(spark, data_dir, model_dir, labelled=labelled)
    parts = []
    for lg, model in models.items():
        loaded = LeagueModel.load(spark, f"{model_dir}/{lg}")
        rows = feats.filter(F.col("League") == lg)
        a = model.score(rows).select("ID", "League", "Pred")
        b = loaded.score(rows).select("ID", F.col("Pred").alias("PredReloaded"))
        parts.append(a.join(b, "ID").withColumn("Features", F.lit(",".join(loaded.features))))
    return _union(parts, "ID string, League string, Pred double, PredReloaded double, Features string",
                  spark)


# --- cross-validation and tuning -------------------------------------------------------

def cross_validate(spark: SparkSession, data_dir: str, k: int = 5, num_trees: int = 100) -> DataFrame:
    """Train and validation metrics of a forest on each of k stratified folds, per league."""
    ts = fit_input(P.assign_folds(training_set(spark, data_dir), ["League", "Result"], k, 42))
    leagues = labelled_by_league(ts)
    tasks = [(lg, fold) for lg in leagues for fold in range(k)]

    def run(task):
        lg, fold = task
        league_rows = leagues[lg]
        train = league_rows.filter(F.col("Fold") != fold)
        model = fit_league_model(train, lg, "random_forest", num_trees=num_trees, seed=42)
        return [model.score(rows).select("League", F.lit(fold).alias("Fold"), F.lit(side).alias("Side"),
                                         "Result", "Pred")
                for side, rows in (("train", train),
                                   ("validation", league_rows.filter(F.col("Fold") == fold)))]

    parts = [p for pair in _parallel(run, tasks) for p in pair]
    scored = reused(_union(parts, "League string, Fold int, Side string, Result int, Pred double",
                                 spark))
    by = ["League", "Fold", "Side"]
    out = (X.accuracy(scored, by).select(*by, "Rows", "Accuracy")
           .join(X.log_loss(scored, by).select(*by, "LogLoss"), by)
           .join(X.roc_auc(scored, by).select(*by, "AUC"), by))
    return out.select("League", "Fold", "Side", "Rows", "Accuracy", "LogLoss", "AUC")


# Tuning grid of the forest: trees x depth (None = unlimited) x minimum split size.
GRID_TREES = (100, 200)
GRID_DEPTHS = (None, 10, 20)
GRID_MIN_SPLIT = (2, 5)


def _scaling(rows: DataFrame) -> PipelineModel:
    """Feature vectors standardised by the statistics of ``rows``."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=usable_features(rows, DIFF_FEATURES), outputCol="features", handleInvalid="keep"),
        StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)]).fit(rows)


def _forest(trees: int, depth: int | None, min_split: int, seed: int = 42) -> RandomForestClassifier:
    # MLlib bounds the size of children, not of parents: a parent of n rows splits when n >= 2 m
    return RandomForestClassifier(
        labelCol="Result", featuresCol="scaled", numTrees=trees, seed=seed,
        maxDepth=MAX_TREE_DEPTH if depth is None else depth, minInstancesPerNode=max(1, min_split // 2),
        cacheNodeIds=True, maxMemoryInMB=FIT_MEMORY_MB,
        checkpointInterval=-1)  # a tree has few levels to repeat, and its rows are checkpointed


def _grid_losses(train: DataFrame, test: DataFrame, min_split: int) -> dict[tuple[int, int | None], float]:
    """Validation log loss for each number of trees and depth in the grid, all from one fitted forest."""
    model = _forest(GRID_TREES[-1], None, min_split).fit(train)
    depths = [MAX_TREE_DEPTH if d is None else d for d in GRID_DEPTHS]
    scored = smaller_forests(model, test.select("ID", "Result", "scaled"), "ID", list(GRID_TREES), depths)
    long = scored.select("Result", F.posexplode("Preds").alias("Place", "Pred"))
    losses = {r.Place: r.LogLoss for r in X.log_loss(long, ["Place"]).collect()}
    return {setting: losses[i] for i, setting in enumerate(product(GRID_TREES, GRID_DEPTHS))}


def grid_search(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                folds: int = 5) -> DataFrame:
    """Cross-validated log loss of every forest setting per league; the best is refitted.

    Features are standardised by the training side of each stratified fold.
    The best setting is refitted on all rows and saved under ``model_dir/<League>``.
    """
    model_dir = model_dir or work_dir(spark, "grid")
    leagues = labelled_by_league(fit_input(
        P.assign_folds(training_set(spark, data_dir), ["League", "Result"], folds, 42)))
    for rows in leagues.values():
        check_training_input(rows)

    def prepare(task: tuple[str, int]) -> tuple[DataFrame, DataFrame]:
        league, fold = task
        train = leagues[league].filter(F.col("Fold") != fold)
        scaling = _scaling(train)
        return scaling.transform(train), scaling.transform(leagues[league].filter(F.col("Fold") == fold))

    splits = [(lg, fold) for lg in leagues for fold in range(folds)]
    sides = dict(zip(splits, _parallel(prepare, splits)))
    tasks = list(product(splits, GRID_MIN_SPLIT))
    losses = dict(zip(tasks, _parallel(lambda t: _grid_losses(*sides[t[0]], t[1]), tasks)))

    def refit(league: str) -> list[tuple]:
        settings = [(n, d, m) for n in GRID_TREES for d in GRID_DEPTHS for m in GRID_MIN_SPLIT]
        mean = {(n, d, m): sum(losses[(league, fold), m][n, d] for fold in range(folds)) / folds
                for n, d, m in settings}
        order = sorted(settings, key=mean.get)
        scaling = _scaling(leagues[league])
        forest = _forest(*order[0]).fit(scaling.transform(leagues[league]))
        PipelineModel([*scaling.stages, forest]).write().overwrite().save(f"{model_dir}/{league}")
        return [(league, *s, mean[s], order.index(s) + 1, s == order[0]) for s in settings]

    rows = [r for part in _parallel(refit, list(leagues)) for r in part]
    return spark.createDataFrame(rows, "League string, NumTrees int, MaxDepth int, MinSamplesSplit int, "
                                       "MeanLogLoss double, Rank int, Best boolean")


# --- end-to-end prediction jobs ---------------------------------------------------------

def write_submission(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ID, Pred as CSV with a header, overwriting; one file only on request."""
    out = df.select("ID", "Pred")
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(path)


def train_quick_models(spark: SparkSession, labelled: DataFrame, model_dir: str) -> dict[str, LeagueModel]:
    """Per league: mean imputation, standard scaling and a 100-tree forest, tested on a fifth of the rows.

    Each is saved under ``model_dir/<League>`` with its fill values, scaling
    statistics and holdout metrics.
    """
    sides = fit_input(P.split_sides(labelled, ["League"], 42, 0.2))

    def train(item: tuple[str, DataFrame]) -> LeagueModel:
        league, rows = item
        train_rows = rows.filter(F.col("Side") == "train")
        model = fit_league_model(train_rows, league, "random_forest", impute="mean", scale=True,
                                 num_trees=100, seed=42)
        fitted = X.accuracy(model.score(train_rows), ["League"]).first()
        model.metrics["train_accuracy"] = fitted.Accuracy
        evaluate_league_model(spark, model, rows.filter(F.col("Side") == "test"), f"{model_dir}/{league}")
        log.info("league %s quick model: accuracy %.3f in training, %s on the holdout",
                 league, fitted.Accuracy, model.metrics["accuracy"])
        return model

    leagues = labelled_by_league(sides)
    return dict(zip(leagues, _parallel(train, list(leagues.items()))))


def quick_prediction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every request scored by its league's quick model; the ID, Pred table is written as CSV."""
    out_dir = out_dir or work_dir(spark, "quick")
    feats, labelled = features_and_training_set(spark, data_dir)
    models = train_quick_models(spark, labelled, f"{out_dir}/models")
    result = _union([m.score(feats.filter(F.col("League") == lg)).select("ID", "Pred")
                     for lg, m in models.items()], "ID string, Pred double", spark)
    write_submission(result, f"{out_dir}/submission")
    return spark.read.schema("ID string, Pred double").option("header", True).csv(f"{out_dir}/submission")


def fitted_model_report(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Precision, recall and F1 of each league's standard and quick model on their holdout rows.

    Report and ROC curve are saved beside each model, under
    ``model_dir/<standard or quick>/<League>``.
    """
    model_dir = model_dir or work_dir(spark, "reports")
    labelled = training_set(spark, data_dir)
    fitted = {"standard": train_league_models(spark, data_dir, f"{model_dir}/standard", labelled=labelled)[0],
              "quick": train_quick_models(spark, labelled, f"{model_dir}/quick")}
    parts = [spark.read.parquet(f"{model_dir}/{name}/{lg}/report").select(
        "League", F.lit(name).alias("Model"), "Class", "Precision", "Recall", "F1", "Support")
        for name, models in fitted.items() for lg in models]
    return reduce(DataFrame.unionByName, parts)


def submission_build(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Train and score both leagues, then write one combined ID, Pred submission.

    A league whose training fails falls back to its saved model in
    ``model_dir``; the other keeps its new one.  If a league has no requests or
    no model at all, an error is raised and nothing is written.  Unless a folder
    is given, the models of each data folder have their own under the checkpoint
    folder, where later runs find them.
    """
    if model_dir is None:
        model_dir = f"{checkpoint_root(spark)}/submission-models-{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
    out_dir = out_dir or work_dir(spark, "submission")
    feats, labelled = features_and_training_set(spark, data_dir)
    absent = set(LEAGUES) - set(_leagues(feats))
    if absent:
        raise FeatureTableError(f"no requested matchups for league {', '.join(sorted(absent))}")
    sides = fit_input(_stratified(labelled))

    def model_of(league: str) -> LeagueModel:
        try:
            return train_league_model(spark, sides, league, f"{model_dir}/{league}")
        except Exception:
            log.exception("training of league %s failed; using its saved model", league)
            return LeagueModel.load(spark, f"{model_dir}/{league}")

    parts = [model.score(feats.filter(F.col("League") == lg)).select("ID", "Pred")
             for lg, model in zip(LEAGUES, _parallel(model_of, list(LEAGUES)))]
    write_submission(_union(parts, "ID string, Pred double", spark), out_dir)
    return spark.read.schema("ID string, Pred double").option("header", True).csv(out_dir)


# --- scoring from a store of features and models ------------------------------------------

def build_model_store(spark: SparkSession, data_dir: str, store_dir: str) -> None:
    """Save the matchup features under ``store_dir/features`` and a model per league beside them."""
    feats, labelled = features_and_training_set(spark, data_dir)
    feats.write.mode("overwrite").parquet(f"{store_dir}/features")
    train_league_models(spark, data_dir, f"{store_dir}/models", labelled=labelled)


def score_stored(spark: SparkSession, store_dir: str, rows: DataFrame) -> DataFrame:
    """``rows`` of stored features with Pred = P(Team1 wins), by the store's models alone."""
    leagues = _leagues(rows)
    if not leagues:
        raise FeatureTableError(f"no stored features to score in {store_dir}")
    parts = []
    for lg in leagues:
        model = LeagueModel.load(spark, f"{store_dir}/models/{lg}")
        missing = [c for c in model.features if c not in rows.columns]
        if missing:
            raise FeatureTableError(f"league {lg}: stored features lack columns {missing}")
        parts.append(model.score(rows.filter(F.col("League") == lg)))
    return reduce(DataFrame.unionByName, parts)


def stored_model_predictions(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                             threshold: float = 0.5, out_dir: str | None = None) -> DataFrame:
    """Win probability of every stored matchup, without retraining or recomputing features.

    Without ``store_dir`` a store is first made from the tables.  The ID, Pred
    table is also written as CSV.
    """
    if store_dir is None:
        store_dir = work_dir(spark, "store")
        build_model_store(spark, data_dir, store_dir)
    scored = score_stored(spark, store_dir, spark.read.parquet(f"{store_dir}/features"))
    write_submission(scored, out_dir or work_dir(spark, "predictions"))
    return scored.select("ID", "League", "Pred", X.predict_binary("Pred", threshold).alias("PredBinary"))


def tournament_predictions(spark: SparkSession, data_dir: str, season: int = 2025,
                           leagues: tuple[str, ...] | None = None, store_dir: str | None = None) -> DataFrame:
    """P(lower ID wins) for the pairs of a league-season field that have stored features.

    The season's feature rows are looked up in the field, so pairs without one
    are never formed; their number is logged.  A row found in reversed order
    reports 1 minus its score.  Without ``store_dir`` a store is first made.
    """
    if store_dir is None:
        store_dir = work_dir(spark, "store")
        build_model_store(spark, data_dir, store_dir)
    seeds = tables.tourney_seeds(spark, data_dir).filter(F.col("Season") == season)
    feats = spark.read.parquet(f"{store_dir}/features").filter(F.col("Season") == season)
    if leagues:
        seeds, feats = (df.filter(F.col("League").isin(*leagues)) for df in (seeds, feats))
    field = M.field_teams(seeds)
    found = reused(M.field_features(field, feats))
    log_missing_pairs(field, found, log)
    if found.isEmpty():
        return spark.createDataFrame([], "League string, ID string, Pred double")
    pred = F.when(F.col("Team1ID") > F.col("Team2ID"), 1 - F.col("Pred")).otherwise(F.col("Pred"))
    return score_stored(spark, store_dir, found).select(
        "League", canonical_pair_id("Season", "LowID", "HighID").alias("ID"), pred.alias("Pred"))


def backtest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tournament-game features restated from the lower ID's side with Result = low won."""
    mf = M.matchup_features(valid_games(spark, data_dir, ("tourney",)), team_season_table(spark, data_dir))
    flip = F.col("Team1ID") > F.col("Team2ID")
    return mf.select(
        "GameSeq", "League", "Season",
        F.least("Team1ID", "Team2ID").alias("Team1ID"), F.greatest("Team1ID", "Team2ID").alias("Team2ID"),
        *[F.when(flip, -F.col(c)).otherwise(F.col(c)).cast("double").alias(c) for c in DIFF_FEATURES],
        F.when(flip, F.lit(0)).otherwise(F.lit(1)).alias("Result"))


def season_holdout_backtest(spark: SparkSession, data_dir: str, split_season: int = 2019) -> DataFrame:
    """Train on tournaments before ``split_season``, test on it and later, per league."""
    rows = fit_input(backtest_rows(spark, data_dir), "GameSeq")
    train = rows.filter(F.col("Season") < split_season)
    test = rows.filter(F.col("Season") >= split_season)
    models = _fit_per_league(train, "random_forest", num_trees=100, seed=42, impute="median")
    scored = _union([m.score(test.filter(F.col("League") == lg)).select("League", "Result", "Pred")
                     for lg, m in models.items()], "League string, Result int, Pred double", spark)
    metrics = _holdout_metrics(reused(scored))
    sizes = {r.League: (r.tr, r.te) for r in rows.groupBy("League").agg(
        F.count_if(F.col("Season") < split_season).alias("tr"),
        F.count_if(F.col("Season") >= split_season).alias("te")).collect()}
    out = []
    for lg in models:
        m = metrics.get(lg, {})
        out.append((lg, sizes[lg][0], sizes[lg][1], m.get("Accuracy"), m.get("LogLoss"), m.get("AUC")))
    return spark.createDataFrame(out, HOLDOUT_SCHEMA)

