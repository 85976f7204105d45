"""Per-league win-probability models on MLlib.

A :class:`LeagueModel` bundles the fitted preprocessing (fill values for
missing features, optional standardisation) with a forest or, for other kinds,
an MLlib ``PipelineModel`` (``VectorAssembler`` + classifier).  Preprocessing is applied as plain column
expressions, so a whole DataFrame is scored at once; only
the fitted statistics (a handful of numbers per league) pass through the
Spark driver.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.grown_forest import GrownForest, fit_forest
from courtline.operators.matchups import DIFF_FEATURES
from courtline.operators.quantiles import exact_quantiles

# Deepest tree MLlib accepts; stands for "unlimited" depth.
MAX_TREE_DEPTH = 30
# Trees grow to full depth; leaves of fewer rows make their probabilities overconfident.
MIN_LEAF_ROWS = 20
# Statistics of so many tree nodes are gathered in one pass over the rows.
FIT_MEMORY_MB = 1024
# Boosting writes the errors of all rows after so many stages; a stage takes less time than writing them.
STAGES_PER_CHECKPOINT = 40


class TrainingInputError(ValueError):
    """Training input is empty or holds a single class."""


def check_training_input(df: DataFrame, label: str = "Result") -> dict[int, int]:
    """Class counts of the training rows; raises when empty or one-class."""
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    if not counts or sum(counts.values()) == 0:
        raise TrainingInputError("training input is empty")
    if len([c for c, n in counts.items() if n > 0]) < 2:
        raise TrainingInputError(f"training input has a single class: {sorted(counts)}")
    return counts


def usable_features(df: DataFrame, features: list[str]) -> list[str]:
    """Features with at least one non-null value (all-NULL columns are left out)."""
    row = df.agg(*[F.count(F.col(c)).alias(c) for c in features]).first()
    return [c for c in features if row[c] > 0]


def classifier(kind: str, n_rows: int | None = None, **params):
    """An MLlib classifier for ``kind``: random_forest, gradient_boosting or logistic."""
    if kind == "random_forest":
        return RandomForestClassifier(
            numTrees=params.get("num_trees", 100), maxDepth=params.get("max_depth", MAX_TREE_DEPTH),
            minInstancesPerNode=params.get("min_instances", MIN_LEAF_ROWS), seed=params.get("seed", 42),
            cacheNodeIds=True, maxMemoryInMB=FIT_MEMORY_MB,
            labelCol="Result", featuresCol="features")
    if kind == "gradient_boosting":
        return GBTClassifier(
            maxIter=params.get("stages", 100), maxDepth=params.get("max_depth", 3),
            stepSize=params.get("rate", 0.1), seed=params.get("seed", 42), checkpointInterval=STAGES_PER_CHECKPOINT,
            labelCol="Result", featuresCol="features")
    if kind == "logistic":
        c = params.get("C", 1.0)
        return LogisticRegression(
            maxIter=params.get("max_iter", 1000), regParam=1.0 / (c * max(n_rows or 1, 1)),
            elasticNetParam=0.0, standardization=False, fitIntercept=True,
            tol=params.get("tol", 1e-12), labelCol="Result", featuresCol="features")
    raise ValueError(f"unknown model kind {kind!r}")


@dataclass
class LeagueModel:
    league: str
    kind: str
    features: list[str]
    fills: dict[str, float]
    pipeline: PipelineModel | None
    scaler: dict[str, list[float]] | None = None
    trained_at: str = ""
    metrics: dict = field(default_factory=dict)
    # corrects RawPred to Pred, where the model has been calibrated
    curve: IsotonicRegressionModel | None = None
    # stands in for the pipeline of a random forest
    forest: GrownForest | None = None

    # --- preparation and scoring ------------------------------------------------
    def prepare(self, df: DataFrame) -> DataFrame:
        """Fill missing features with the fitted values and standardise if fitted."""
        cols = {}
        for c in self.features:
            x = F.col(c).cast("double")
            if self.fills.get(c) is not None:
                x = F.coalesce(x, F.lit(float(self.fills[c])))
            if self.scaler is not None:
                mu, sd = self.scaler[c]
                x = F.lit(0.0) if not sd else (x - F.lit(mu)) / F.lit(sd)
            cols[c] = x
        return df.withColumns(cols)

    def score(self, df: DataFrame, pred_col: str = "Pred") -> DataFrame:
        """Add ``pred_col`` = P(Result = 1); input columns are kept."""
        if self.forest is not None:
            # prepared values go under other names, as the input columns are kept
            ready = self.prepare(df.withColumn("_row", F.struct(*df.columns))).select("_row", *self.features)
            return self.forest.chances(ready, pred_col).select("_row.*", pred_col)
        out = self.pipeline.transform(self.prepare(df))
        prob = vector_to_array(F.col("probability"))[1]
        keep = [c for c in df.columns]
        return out.select(*keep, prob.alias(pred_col))

    def importances(self) -> list[tuple[str, float]]:
        """Tree importances, else absolute coefficients, else ones."""
        if self.forest is not None:
            return list(zip(self.features, self.forest.importances()))
        model = self.pipeline.stages[-1]
        if hasattr(model, "featureImportances"):
            vals = model.featureImportances.toArray().tolist()
        elif hasattr(model, "coefficients"):
            vals = [abs(v) for v in model.coefficients.toArray().tolist()]
        else:
            vals = [1.0] * len(self.features)
        return list(zip(self.features, [float(v) for v in vals]))

    # --- persistence ------------------------------------------------------------
    def metadata(self) -> dict:
        return {"league": self.league, "kind": self.kind, "features": self.features,
                "fills": self.fills, "scaler": self.scaler, "trained_at": self.trained_at,
                "metrics": self.metrics}

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model beside earlier ones under ``path``; it counts once its metadata row is there.

        Nothing is replaced, so a stop at any point leaves the model before.
        """
        now = dt.datetime.now(dt.timezone.utc).isoformat()
        folder = f"saved-{uuid.uuid4().hex}"
        if self.forest is not None:
            self.forest.trees.write.parquet(f"{path}/{folder}/forest")
        else:
            self.pipeline.write().save(f"{path}/{folder}/pipeline")
        if self.curve is not None:
            self.curve.write().save(f"{path}/{folder}/curve")
        row = self.metadata() | {"saved_at": now, "folder": folder, "calibrated": self.curve is not None,
                                 "edges": self.forest and self.forest.edges}
        spark.createDataFrame([(json.dumps(row),)], "metadata string").coalesce(1).write.mode("append").text(f"{path}/metadata")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LeagueModel":
        """Load the model saved last under ``path``, without retraining."""
        meta = max((json.loads(r[0]) for r in spark.read.text(f"{path}/metadata").collect()), key=lambda m: m["saved_at"])
        folder = f"{path}/{meta['folder']}"
        # models saved before forests had edges are pipelines
        forest = GrownForest(meta["features"], meta["edges"], spark.read.parquet(f"{folder}/forest")) if meta.get("edges") else None
        return cls(league=meta["league"], kind=meta["kind"], features=meta["features"], forest=forest,
                   fills=meta["fills"], pipeline=None if forest else PipelineModel.load(f"{folder}/pipeline"),
                   scaler=meta["scaler"], trained_at=meta["trained_at"], metrics=meta["metrics"],
                   curve=IsotonicRegressionModel.load(f"{folder}/curve") if meta["calibrated"] else None)


def fit_league_model(train: DataFrame, league: str, kind: str = "random_forest",
                     features: list[str] | None = None, impute: str | None = "median",
                     scale: bool = False, **params) -> LeagueModel:
    """Fit preprocessing and a classifier on one league's training rows.

    ``impute`` is 'median', 'mean' or None; statistics come from ``train``
    only.  Empty or one-class input raises :class:`TrainingInputError`.
    """
    features = usable_features(train, list(features or DIFF_FEATURES))
    counts = check_training_input(train)
    fills: dict[str, float] = {}
    if impute == "median":
        medians = exact_quantiles(train, features, [], [0.5]).collect()
        fills = {c: None for c in features}
        fills.update({r.Feature: r.Value for r in medians})
    elif impute:
        row = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in features]).first()
        fills = {c: row[c] for c in features}
    model = LeagueModel(league, kind, features, fills, pipeline=None,
                        metrics={"train_rows": sum(counts.values())})
    prepared = model.prepare(train)
    if scale:
        stats = prepared.agg(*[F.avg(c).alias(f"m_{c}") for c in features],
                             *[F.stddev_pop(c).alias(f"s_{c}") for c in features]).first()
        model.scaler = {c: [stats[f"m_{c}"], stats[f"s_{c}"]] for c in features}
        prepared = model.prepare(train)
    if kind == "random_forest":
        model.forest = fit_forest(prepared, features, sum(counts.values()), **{"max_depth": MAX_TREE_DEPTH, "min_instances": MIN_LEAF_ROWS} | params)
        model.trained_at = dt.datetime.now(dt.timezone.utc).isoformat()
        return model
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    est = classifier(kind, n_rows=sum(counts.values()), **params)
    model.pipeline = Pipeline(stages=[assembler, est]).fit(prepared)
    model.trained_at = dt.datetime.now(dt.timezone.utc).isoformat()
    return model
