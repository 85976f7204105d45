"""Classification metrics over (group..., Result, Pred) rows.

All metrics are grouped aggregates, exact, and unbinned.  AUC and the ROC
curve need running counts over the distinct scores of a group; these use the
blocked running sum with score ranges as blocks, so a group with many
distinct scores is not sorted by a single task.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.operators.windows import blocked_running

EPS = sys.float_info.epsilon
SCORE_BLOCKS = 4096


def predict_binary(pred, threshold: float = 0.5):
    """1 when the probability is strictly above the threshold; NULL stays NULL."""
    p = F.col(pred) if isinstance(pred, str) else pred
    return F.when(p.isNull(), F.lit(None).cast("int")).when(p > threshold, F.lit(1)).otherwise(F.lit(0))


def accuracy(df: DataFrame, by: list[str], threshold: float = 0.5) -> DataFrame:
    hit = (predict_binary("Pred", threshold) == F.col("Result")).cast("int")
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("Rows"),
                              F.coalesce(F.sum(hit), F.lit(0)).cast("bigint").alias("Correct"))
    return agg.withColumn("Accuracy", F.col("Correct") / F.col("Rows"))


def row_loss(pred: str = "Pred", result: str = "Result", eps: float = EPS) -> Column:
    """-ln(probability of the true class), clipped to [eps, 1 - eps]; NULL without a probability."""
    p = F.when(F.col(pred).isNotNull(), F.greatest(F.lit(eps), F.least(F.lit(1 - eps), F.col(pred))))
    return F.when(F.col(result) == 1, -F.log(p)).otherwise(-F.log(1 - p))


def log_loss(df: DataFrame, by: list[str], eps: float = EPS) -> DataFrame:
    """Mean loss of the rows; those without a probability count for nothing."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("Rows"), F.avg(row_loss(eps=eps)).alias("LogLoss"))


def _score_counts(df: DataFrame, by: list[str]) -> DataFrame:
    return df.groupBy(*by, "Pred").agg(
        F.count_if(F.col("Result") == 1).alias("pos"),
        F.count_if(F.col("Result") == 0).alias("neg"))


def roc_auc(df: DataFrame, by: list[str]) -> DataFrame:
    """Exact AUC: share of (positive, negative) pairs ranked right, ties half.

    Per distinct score, the negatives strictly below it come from a running
    sum in ascending score order; AUC = sum(pos * (neg_below + neg / 2)) / (P N).
    """
    counts = _score_counts(df, by)
    running = blocked_running(counts, by, [F.col("Pred")],
                              {"_b_score": F.floor(F.col("Pred") * SCORE_BLOCKS)},
                              {"_neg_below": F.col("neg")}, include_current=False)
    agg = running.groupBy(*by).agg(
        F.sum("pos").cast("bigint").alias("Positives"),
        F.sum("neg").cast("bigint").alias("Negatives"),
        F.sum(F.col("pos") * (F.col("_neg_below") + F.col("neg") / 2.0)).alias("_wins"))
    auc = F.when((F.col("Positives") > 0) & (F.col("Negatives") > 0),
                 F.col("_wins") / (F.col("Positives") * F.col("Negatives")))
    return agg.select(*by, "Positives", "Negatives", auc.alias("AUC"))


def roc_curve(df: DataFrame, by: list[str]) -> DataFrame:
    """Every ROC point, one per distinct threshold in descending order, from (0, 0).

    A group with one class only has no rate for the other: NULL.
    """
    counts = _score_counts(df.filter(F.col("Pred").isNotNull()), by)
    running = blocked_running(counts, by, [F.col("Pred").desc()],
                              {"_b_score": F.floor(-F.col("Pred") * SCORE_BLOCKS)},
                              {"_tp": F.col("pos"), "_fp": F.col("neg")}, count_name="Step")
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    points = running.join(totals, by, "inner").select(
        *by, "Step", F.col("Pred").alias("Threshold"),
        F.try_divide("_fp", "_N").alias("Fpr"), F.try_divide("_tp", "_P").alias("Tpr"))
    origin = totals.select(*by, F.lit(0).cast("bigint").alias("Step"),
                           F.lit(None).cast("double").alias("Threshold"),
                           F.lit(0.0).alias("Fpr"), F.lit(0.0).alias("Tpr"))
    return origin.unionByName(points)


def classification_report(df: DataFrame, by: list[str], threshold: float = 0.5) -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted means."""
    yhat = predict_binary("Pred", threshold)
    y = F.col("Result")
    cm = df.groupBy(*by).agg(
        F.count_if((y == 1) & (yhat == 1)).alias("tp"), F.count_if((y == 0) & (yhat == 1)).alias("fp"),
        F.count_if((y == 1) & (yhat == 0)).alias("fn"), F.count_if((y == 0) & (yhat == 0)).alias("tn"))

    def div(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    def f1(p, r):
        return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    cls = cm.select(*by, p1.alias("p1"), r1.alias("r1"), p0.alias("p0"), r0.alias("r0"),
                    s1.alias("s1"), s0.alias("s0"))
    cls = cls.withColumns({"f1_1": f1(F.col("p1"), F.col("r1")), "f1_0": f1(F.col("p0"), F.col("r0"))})
    n = F.col("s0") + F.col("s1")

    def wavg(a, b):
        return F.coalesce(F.try_divide(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), n.cast("double")),
                          F.lit(0.0))

    def row(name, p, r, f, support):
        return F.struct(F.lit(name).alias("Class"), p.cast("double").alias("Precision"),
                        r.cast("double").alias("Recall"), f.cast("double").alias("F1"),
                        support.cast("bigint").alias("Support"))

    c = F.col
    rows = F.array(
        row("0", c("p0"), c("r0"), c("f1_0"), c("s0")),
        row("1", c("p1"), c("r1"), c("f1_1"), c("s1")),
        row("macro avg", (c("p0") + c("p1")) / 2, (c("r0") + c("r1")) / 2,
            (c("f1_0") + c("f1_1")) / 2, n),
        row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f1_0", "f1_1"), n),
    )
    out = cls.select(*by, F.inline(rows))
    return out.withColumn("Support", F.col("Support").cast("bigint"))
