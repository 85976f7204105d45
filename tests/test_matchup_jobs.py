"""Pair, request and label jobs against their reference SQL."""

import logging

import pytest
from helpers import assert_same, sf_dir

from courtline.operators import matchups as M
from courtline.plans import matchup_jobs as J

CASES = [
    (J.game_outcomes, J.GAME_OUTCOMES_SQL),
    (J.head_to_head_records, J.HEAD_TO_HEAD_RECORDS_SQL),
    (J.canonical_pair, J.CANONICAL_PAIR_SQL),
    (J.matchup_id_format, J.MATCHUP_ID_FORMAT_SQL),
    (J.matchup_id_parse, J.MATCHUP_ID_PARSE_SQL),
    (J.league_filter, J.LEAGUE_FILTER_SQL),
    (J.submission_features, J.SUBMISSION_FEATURES_SQL),
    (J.matchup_features, J.MATCHUP_FEATURES_SQL),
    (J.matchup_basic_diffs, J.MATCHUP_BASIC_DIFFS_SQL),
    (J.attach_labels, J.ATTACH_LABELS_SQL),
    (J.label_distribution, J.LABEL_DISTRIBUTION_SQL),
    (J.fallback_label, J.FALLBACK_LABEL_SQL),
    (J.submission_counts, J.SUBMISSION_COUNTS_SQL),
    (J.all_pairs, J.ALL_PAIRS_SQL),
    (J.pair_feature_lookup, J.PAIR_FEATURE_LOOKUP_SQL),
    (J.matchup_form, J.MATCHUP_FORM_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    d = sf_dir(folder)
    assert_same(job(spark, d), d, sql)


def test_tourney_only_outcomes_are_a_subset_of_pairs(spark):
    d = sf_dir("odd")
    both = J.game_outcomes(spark, d)
    tourney = J.game_outcomes(spark, d, stages="tourney")
    keys = ["League", "Season", "LowID", "HighID"]
    assert tourney.join(both, keys, "left_anti").count() == 0


def test_reversed_request_gets_opposite_label_and_negated_diffs(spark):
    from pyspark.sql import functions as F
    d = sf_dir("odd")
    lab = J.attach_labels(spark, d)
    feats = J.submission_features(spark, d)
    a, b = lab.alias("a"), lab.alias("b")
    j = a.join(b, (F.col("a.Team1ID") == F.col("b.Team2ID")) & (F.col("a.Team2ID") == F.col("b.Team1ID"))
               & (F.col("a.Season") == F.col("b.Season")))
    assert j.filter(F.col("a.Result") + F.col("b.Result") != 1).count() == 0
    fa, fb = feats.alias("a"), feats.alias("b")
    jf = fa.join(fb, (F.col("a.Team1ID") == F.col("b.Team2ID")) & (F.col("a.Team2ID") == F.col("b.Team1ID"))
                 & (F.col("a.Season") == F.col("b.Season")))
    assert jf.filter(F.abs(F.col("a.WinPctDiff") + F.col("b.WinPctDiff")) > 1e-12).count() == 0


def test_missing_pairs_are_logged(spark, caplog):
    with caplog.at_level(logging.WARNING):
        lookup = J.pair_feature_lookup(spark, sf_dir("odd"))
    logged = [r.args for r in caplog.records if "no feature row" in r.message]
    missing = lookup.filter("MatchedID IS NULL").groupBy("League", "Season").count().collect()
    assert missing and sorted(logged) == sorted(tuple(r) for r in missing)


def test_feature_generation_writes_league_tables_and_rejects(spark, scratch):
    import os
    d = sf_dir("odd")
    out = J.generate_features(spark, d, f"{scratch}/out")
    assert_same(out, d, J.SUBMISSION_FEATURES_SQL)
    assert sorted(p for p in os.listdir(f"{scratch}/out/features") if p.startswith("League=")) == \
        ["League=M", "League=W"]
    rejected = spark.read.option("header", True).csv(f"{scratch}/out/rejected_requests")
    assert rejected.count() == J.matchup_id_parse(spark, d).filter("NOT Valid").count()
    # running again overwrites instead of appending
    again = J.generate_features(spark, d, f"{scratch}/out")
    assert again.count() == J.submission_features(spark, d).count()


def test_field_pairs_do_not_shuffle_with_the_features(spark, monkeypatch):
    """Made-up fields that span several lists: every pair comes once, and known pairs are left out before pairs are formed."""
    from courtline.operators import matchups as M

    monkeypatch.setattr(M, "LIST_TEAMS", 3)
    field = spark.createDataFrame([("M", 2000, t) for t in range(20)] + [("W", 2000, t) for t in range(5)], "League string, Season int, TeamID long")
    want = {(lg, 2000, a, b) for lg, n in (("M", 20), ("W", 5)) for a in range(n) for b in range(a + 1, n)}
    rows = [tuple(r) for r in M.all_pairs(field).collect()]
    assert len(rows) == len(want) and set(rows) == want
    known = spark.createDataFrame([("M", 2000, 3, 7), ("M", 2000, 0, 19), ("W", 2000, 1, 2)], "League string, Season int, LowID long, HighID long")
    rest = M.all_pairs(field, known)
    rows = [tuple(r) for r in rest.collect()]
    assert len(rows) == len(want) - 3 and set(rows) == want - {tuple(r) for r in known.collect()}
    assert rest.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_an_id_is_parsed_once_however_often_its_numbers_are_used(spark):
    requests = spark.createDataFrame([(" 2021_101001_101002\n",), ("2021_101001",), ("2021_1_99999999999999999999",), (None,)], "ID string")
    pairs = M.requested_pairs(requests)
    assert [tuple(r) for r in pairs.collect()] == [(2021, 101001, 101002)]
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract(") == 3
