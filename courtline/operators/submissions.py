"""Submissions: a win probability for every matchup ID, checked and read by pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.keys import pair_high, pair_low
from courtline.operators.matchups import parse_requests


class SubmissionError(ValueError):
    """A submission repeats an ID or holds a Pred that is no probability."""


def checked_submission(submission: DataFrame) -> DataFrame:
    """The (ID, Pred) rows as given; refused if an ID repeats or a Pred is NULL or outside 0 to 1."""
    wrong = ~F.coalesce(F.col("Pred").between(0, 1), F.lit(False))
    found = submission.groupBy("ID").agg(F.count(F.lit(1)).alias("rows"), F.count_if(wrong).alias("wrong")).agg(
        F.count_if(F.col("rows") > 1).alias("repeated"), F.coalesce(F.sum("wrong"), F.lit(0)).alias("wrong")).first()
    if found.repeated or found.wrong:
        raise SubmissionError(f"{found.repeated} IDs are repeated and {found.wrong} values of Pred are missing or outside 0 to 1")
    return submission


def pair_chances(submission: DataFrame) -> DataFrame:
    """(Season, LowID, HighID, LowPred): the chance that the lower team ID wins, once per pair.

    Of a pair given in both orders, the row with the lower ID first counts.
    IDs that do not parse are left out.
    """
    rows = parse_requests(submission.select("ID", "Pred")).filter("Valid")
    turned = F.col("Team1ID") > F.col("Team2ID")
    return rows.groupBy("Season", pair_low("Team1ID", "Team2ID").alias("LowID"), pair_high("Team1ID", "Team2ID").alias("HighID")).agg(
        F.min_by(F.when(turned, 1 - F.col("Pred")).otherwise(F.col("Pred")), F.struct(turned, F.col("ID"))).alias("LowPred"))
