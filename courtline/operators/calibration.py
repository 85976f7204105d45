"""Calibration: scores corrected by how often such scores came true."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_curve(scored: DataFrame) -> IsotonicRegressionModel:
    """The never-falling curve of RawPred nearest to the results of (RawPred, Result) rows.

    Rows of one score are counted first, so the fit sees each score once.
    """
    scores = scored.groupBy("RawPred").agg(F.avg("Result").alias("Result"), F.count(F.lit(1)).cast("double").alias("Rows"))
    return IsotonicRegression(featuresCol="RawPred", labelCol="Result", weightCol="Rows", predictionCol="Pred").fit(scores)
