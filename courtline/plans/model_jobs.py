"""Training data, preparation, metrics and per-league models.

The labelled training set is the requested matchups whose teams met that
season, labelled by the last meeting and median-imputed per league.  Metric
jobs score it with a fixed stand-in probability, 1 / (1 + exp(-PointDiffDiff /
10)), so that every metric has an exact, model-free reference.  Model jobs fit
MLlib classifiers, one per league.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.keys import canonical_pair_id, orient_to_low, sigmoid
from courtline.operators import matchups as M
from courtline.operators import metrics as X
from courtline.operators import prepare as P
from courtline.operators.matchups import DIFF_FEATURES
from courtline.plans.inputs import requested_games, reused
from courtline.plans.matchup_jobs import submission_features, with_requests
from courtline.sources.sinks import kept_table

log = logging.getLogger(__name__)

KEYS = ["ID", "League", "Season", "Team1ID", "Team2ID"]


# --- training set -----------------------------------------------------------

def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested matchups labelled by their last meeting, median-imputed per league.

    The medians are taken over all requested rows of the league before the
    unlabelled rows are dropped.
    """
    return features_and_training_set(spark, data_dir)[1]


def features_and_training_set(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The features of every request and the training set, both written, from one pass over the feed."""
    games = kept_table(requested_games(spark, data_dir), "games")
    feats = reused(submission_features(spark, data_dir, games))
    imputed = P.impute(feats, DIFF_FEATURES, ["League"], "median")
    labelled = M.attach_labels(imputed, M.game_outcomes(games)).filter(F.col("Result").isNotNull())
    # splits, folds and fits read the rows several times, and few of the games are in them
    return feats, reused(labelled.select(*KEYS, *[F.col(c).cast("double").alias(c) for c in DIFF_FEATURES], "Result"))


_MEDIAN_CTE = """
med AS (
  SELECT League, quantile_cont(WinPctDiff, 0.5) AS m1, quantile_cont(PointDiffDiff, 0.5) AS m2,
         quantile_cont(AvgPointsScoredDiff, 0.5) AS m3, quantile_cont(AvgPointsAllowedDiff, 0.5) AS m4,
         quantile_cont(GamesPlayedDiff, 0.5) AS m5, quantile_cont(SeedNumberDiff, 0.5) AS m6
  FROM submission_features GROUP BY League),
imputed AS (
  SELECT f.ID, f.League, f.Season, f.Team1ID, f.Team2ID,
         coalesce(f.WinPctDiff::DOUBLE, m1) AS WinPctDiff,
         coalesce(f.PointDiffDiff::DOUBLE, m2) AS PointDiffDiff,
         coalesce(f.AvgPointsScoredDiff::DOUBLE, m3) AS AvgPointsScoredDiff,
         coalesce(f.AvgPointsAllowedDiff::DOUBLE, m4) AS AvgPointsAllowedDiff,
         coalesce(f.GamesPlayedDiff::DOUBLE, m5) AS GamesPlayedDiff,
         coalesce(f.SeedNumberDiff::DOUBLE, m6) AS SeedNumberDiff
  FROM submission_features f JOIN med USING (League)),
training_set AS (
  SELECT i.*, l.Result FROM imputed i JOIN labelled l USING (ID) WHERE l.Result IS NOT NULL),
scored AS (
  SELECT *, 1 / (1 + exp(-PointDiffDiff / 10)) AS Pred FROM training_set)
"""


def with_training(sql: str) -> str:
    body = sql.strip()
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return with_requests(_MEDIAN_CTE.strip() + joiner + body)


TRAINING_SET_SQL = with_training("SELECT * FROM training_set")


def feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled matchup's ordered feature vector (as an array) and label."""
    ts = training_set(spark, data_dir)
    return ts.select("ID", F.array(*[F.col(c).cast("double") for c in DIFF_FEATURES]).alias("Features"),
                     "Result")


FEATURE_COLUMNS_SQL = with_training("""
SELECT ID, [WinPctDiff, PointDiffDiff, AvgPointsScoredDiff, AvgPointsAllowedDiff, GamesPlayedDiff,
            SeedNumberDiff]::DOUBLE[] AS Features, Result FROM training_set
""")


REQUIRED_COLUMNS = ("Season", "Team1ID", "Team2ID", "Result")
ALTERNATE_SPELLING = {"TeamID1": "Team1ID", "TeamID2": "Team2ID"}


class FeatureTableError(ValueError):
    """A labelled feature table cannot be used for training."""


def normalise_feature_table(df: DataFrame) -> DataFrame:
    """Accept the TeamID1/TeamID2 spelling as Team1ID/Team2ID."""
    for old, new in ALTERNATE_SPELLING.items():
        if old in df.columns and new not in df.columns:
            df = df.withColumnRenamed(old, new)
    return df


def feature_table_report(df: DataFrame, leagues=("M", "W"), warn_below: int = 100) -> DataFrame:
    """Per league: labelled rows, positives, required columns present, warn and ok flags."""
    spark = df.sparkSession
    df = normalise_feature_table(df)
    has_cols = all(c in df.columns for c in REQUIRED_COLUMNS)
    positives = (F.count_if(F.col("Result") == 1) if "Result" in df.columns
                 else F.lit(0).cast("bigint"))
    counts = df.groupBy("League").agg(F.count(F.lit(1)).alias("_rows"), positives.alias("_pos"))
    grid = spark.createDataFrame([(lg,) for lg in leagues], "League string")
    rows = F.coalesce(F.col("_rows"), F.lit(0))
    return grid.join(counts, "League", "left").select(
        "League", rows.alias("Rows"), F.coalesce(F.col("_pos"), F.lit(0)).alias("Positives"),
        F.lit(has_cols).alias("HasColumns"), (rows < warn_below).alias("Warn"),
        (F.lit(has_cols) & (rows > 0)).alias("Ok"))


def validate_feature_table(df: DataFrame, league: str, warn_below: int = 100) -> DataFrame:
    """Reject a league's feature table when it is unusable; warn when it is small."""
    report = feature_table_report(df, (league,), warn_below).first()
    if report.Warn:
        log.warning("league %s has only %d labelled rows", league, report.Rows)
    if not report.Ok:
        raise FeatureTableError(f"league {league}: feature table rejected "
                                f"(rows={report.Rows}, columns ok={report.HasColumns})")
    return normalise_feature_table(df).filter(F.col("League") == league)


def feature_table_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-training check of the labelled feature table, per league."""
    return feature_table_report(training_set(spark, data_dir))


FEATURE_TABLE_VALIDATE_SQL = with_training("""
g(League) AS (VALUES ('M'), ('W')),
c AS (SELECT League, count(*) AS n, count(*) FILTER (WHERE Result = 1) AS p FROM training_set GROUP BY League)
SELECT g.League, coalesce(n, 0)::BIGINT AS Rows, coalesce(p, 0)::BIGINT AS Positives, true AS HasColumns,
       coalesce(n, 0) < 100 AS Warn, coalesce(n, 0) > 0 AS Ok
FROM g LEFT JOIN c USING (League)
""")


# --- imputation, scaling, splits ----------------------------------------------

def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing matchup features filled with the league mean of that feature."""
    feats = submission_features(spark, data_dir)
    return P.impute(feats, DIFF_FEATURES, ["League"], "mean").select("ID", "League", *DIFF_FEATURES)


_MEAN_CTE = """
mu AS (SELECT League, avg(WinPctDiff) AS m1, avg(PointDiffDiff) AS m2, avg(AvgPointsScoredDiff) AS m3,
              avg(AvgPointsAllowedDiff) AS m4, avg(GamesPlayedDiff) AS m5, avg(SeedNumberDiff) AS m6
       FROM submission_features GROUP BY League),
mean_imputed AS (
  SELECT f.ID, f.League, coalesce(f.WinPctDiff::DOUBLE, m1) AS WinPctDiff,
         coalesce(f.PointDiffDiff::DOUBLE, m2) AS PointDiffDiff,
         coalesce(f.AvgPointsScoredDiff::DOUBLE, m3) AS AvgPointsScoredDiff,
         coalesce(f.AvgPointsAllowedDiff::DOUBLE, m4) AS AvgPointsAllowedDiff,
         coalesce(f.GamesPlayedDiff::DOUBLE, m5) AS GamesPlayedDiff,
         coalesce(f.SeedNumberDiff::DOUBLE, m6) AS SeedNumberDiff
  FROM submission_features f JOIN mu USING (League))
"""

IMPUTE_MEAN_SQL = with_requests(_MEAN_CTE.strip() + "\nSELECT * FROM mean_imputed")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing matchup features filled with the league median of that feature."""
    feats = reused(submission_features(spark, data_dir))
    return P.impute(feats, DIFF_FEATURES, ["League"], "median").select("ID", "League", *DIFF_FEATURES)


IMPUTE_MEDIAN_SQL = with_training(f"SELECT ID, League, {', '.join(DIFF_FEATURES)} FROM imputed")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-imputed features standardised per league (population std; constant -> 0)."""
    imputed = impute_mean(spark, data_dir)
    return P.standard_scale(imputed, DIFF_FEATURES, ["League"])


def _z(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN stddev_pop({c}) OVER w = 0 THEN 0.0 "
            f"ELSE ({c} - avg({c}) OVER w) / stddev_pop({c}) OVER w END AS {c}")


STANDARD_SCALE_SQL = with_requests(_MEAN_CTE.strip() + f"""
SELECT ID, League, {', '.join(_z(c) for c in DIFF_FEATURES)}
FROM mean_imputed WINDOW w AS (PARTITION BY League)
""")


def random_split(spark: SparkSession, data_dir: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Seeded 80/20 split of each league's labelled matchups (exactly ceil(0.2 n) test)."""
    ts = training_set(spark, data_dir).select("ID", "League")
    return P.split_sides(ts, ["League"], seed, test_share).select("ID", "League", "Side")


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42,
                     test_share: float = 0.2) -> DataFrame:
    """Seeded 80/20 split keeping each (League, Result) class's share."""
    ts = training_set(spark, data_dir).select("ID", "League", "Result")
    return P.split_sides(ts, ["League", "Result"], seed, test_share).select("ID", "League", "Result", "Side")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five class-balanced folds per league, depending only on seed and ID."""
    ts = training_set(spark, data_dir).select("ID", "League", "Result")
    return P.assign_folds(ts, ["League", "Result"], k, seed).select("ID", "League", "Result", "Fold")


# --- stand-in scores and metrics --------------------------------------------------

def stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with Pred = sigmoid(PointDiffDiff / 10), P(Team1 wins)."""
    ts = training_set(spark, data_dir)
    return ts.withColumn("Pred", sigmoid(F.col("PointDiffDiff") / 10.0))


def threshold_predictions(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """0/1 predictions from the stand-in probability with a strict threshold."""
    s = stand_in_scores(spark, data_dir)
    return s.select("ID", "Pred", X.predict_binary("Pred", threshold).alias("PredBinary"))


THRESHOLD_PREDICTIONS_SQL = with_training(
    "SELECT ID, Pred, CASE WHEN Pred IS NULL THEN NULL WHEN Pred > 0.5 THEN 1 ELSE 0 END AS PredBinary "
    "FROM scored")


def orient_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in probability and label restated from the lower team ID's side."""
    s = stand_in_scores(spark, data_dir)
    return s.select(
        "ID", canonical_pair_id("Season", "Team1ID", "Team2ID").alias("LowID"),
        orient_to_low("Team1ID", "Team2ID", "Pred", lambda p: 1 - p).alias("PredLow"),
        orient_to_low("Team1ID", "Team2ID", "Result", lambda r: 1 - r).cast("int").alias("ResultLow"))


ORIENT_PROBABILITY_SQL = with_training("""
SELECT ID, Season || '_' || least(Team1ID, Team2ID) || '_' || greatest(Team1ID, Team2ID) AS LowID,
       CASE WHEN Team1ID < Team2ID THEN Pred ELSE 1 - Pred END AS PredLow,
       CASE WHEN Team1ID < Team2ID THEN Result ELSE 1 - Result END::INTEGER AS ResultLow
FROM scored
""")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of stand-in predictions matching the outcome, per league."""
    return X.accuracy(stand_in_scores(spark, data_dir), ["League"])


ACCURACY_SQL = with_training("""
SELECT League, count(*)::BIGINT AS Rows,
       count(*) FILTER (WHERE (CASE WHEN Pred > 0.5 THEN 1 ELSE 0 END) = Result)::BIGINT AS Correct,
       count(*) FILTER (WHERE (CASE WHEN Pred > 0.5 THEN 1 ELSE 0 END) = Result) / count(*) AS Accuracy
FROM scored GROUP BY League
""")


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean negative log probability of the actual outcome, per league."""
    return X.log_loss(stand_in_scores(spark, data_dir), ["League"])


LOG_LOSS_SQL = with_training("""
p AS (SELECT League, Result,
             greatest(2.220446049250313e-16, least(1 - 2.220446049250313e-16, Pred)) AS q FROM scored)
SELECT League, count(*)::BIGINT AS Rows,
       avg(CASE WHEN Result = 1 THEN -ln(q) ELSE -ln(1 - q) END) AS LogLoss
FROM p GROUP BY League
""")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the stand-in scores, ties half, per league."""
    return X.roc_auc(stand_in_scores(spark, data_dir), ["League"])


ROC_AUC_SQL = with_training("""
c AS (SELECT League, Pred, count(*) FILTER (WHERE Result = 1) AS pos,
             count(*) FILTER (WHERE Result = 0) AS neg FROM scored GROUP BY ALL),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY League ORDER BY Pred
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM c)
SELECT League, sum(pos)::BIGINT AS Positives, sum(neg)::BIGINT AS Negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (nb + neg / 2.0)) / (sum(pos) * sum(neg)) END AS AUC
FROM r GROUP BY League
""")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ROC point of the stand-in scores per league, from the origin."""
    return X.roc_curve(stand_in_scores(spark, data_dir), ["League"])


ROC_CURVE_SQL = with_training("""
c AS (SELECT League, Pred, count(*) FILTER (WHERE Result = 1) AS pos,
             count(*) FILTER (WHERE Result = 0) AS neg FROM scored WHERE Pred IS NOT NULL GROUP BY ALL),
t AS (SELECT League, sum(pos) AS P, sum(neg) AS N FROM c GROUP BY League),
r AS (SELECT League, row_number() OVER w AS Step, Pred AS Threshold,
             sum(neg) OVER w AS fp, sum(pos) OVER w AS tp FROM c
      WINDOW w AS (PARTITION BY League ORDER BY Pred DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT League, 0::BIGINT AS Step, NULL::DOUBLE AS Threshold, 0.0 AS Fpr, 0.0 AS Tpr FROM t
UNION ALL
SELECT r.League, Step, Threshold, fp / N AS Fpr, tp / P AS Tpr FROM r JOIN t USING (League)
""")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class with macro and weighted means."""
    return X.classification_report(stand_in_scores(spark, data_dir), ["League"])


CLASSIFICATION_REPORT_SQL = with_training("""
m AS (SELECT League,
             count(*) FILTER (WHERE Result = 1 AND Pred > 0.5) AS tp,
             count(*) FILTER (WHERE Result = 0 AND Pred > 0.5) AS fp,
             count(*) FILTER (WHERE Result = 1 AND NOT Pred > 0.5) AS fn,
             count(*) FILTER (WHERE Result = 0 AND NOT Pred > 0.5) AS tn FROM scored GROUP BY League),
k AS (SELECT League, '0' AS Class, coalesce(tn / nullif(tn + fn, 0), 0.0) AS P,
             coalesce(tn / nullif(tn + fp, 0), 0.0) AS R, tn + fp AS S FROM m
      UNION ALL
      SELECT League, '1', coalesce(tp / nullif(tp + fp, 0), 0.0), coalesce(tp / nullif(tp + fn, 0), 0.0),
             tp + fn FROM m),
f AS (SELECT *, coalesce(2 * P * R / nullif(P + R, 0), 0.0) AS F FROM k)
SELECT League, Class, P AS Precision, R AS Recall, F AS F1, S::BIGINT AS Support FROM f
UNION ALL
SELECT League, 'macro avg', avg(P), avg(R), avg(F), sum(S)::BIGINT FROM f GROUP BY League
UNION ALL
SELECT League, 'weighted avg', coalesce(sum(P * S) / nullif(sum(S), 0), 0.0),
       coalesce(sum(R * S) / nullif(sum(S), 0), 0.0), coalesce(sum(F * S) / nullif(sum(S), 0), 0.0),
       sum(S)::BIGINT FROM f GROUP BY League
""")
