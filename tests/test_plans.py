"""Physical plans: no Python UDFs, no unbounded cartesian products, pruned scans."""

import pytest
from helpers import sf_dir

from courtline.plans import matchup_jobs, model_jobs, profile_jobs, season_jobs

JOBS = [
    season_jobs.team_season_stats, season_jobs.team_season_table, season_jobs.momentum_summary,
    season_jobs.all_games, season_jobs.chronological_sort, season_jobs.strength_of_schedule,
    matchup_jobs.submission_features, matchup_jobs.attach_labels, matchup_jobs.pair_feature_lookup,
    matchup_jobs.all_pairs, profile_jobs.results_quality_report, profile_jobs.describe_numeric,
    profile_jobs.score_histogram, profile_jobs.density_curve, model_jobs.training_set,
    model_jobs.stratified_folds, model_jobs.roc_auc, model_jobs.roc_curve,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_and_no_cartesian_product(spark, job):
    plan = _plan(job(spark, sf_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_feed_scan_reads_only_needed_columns(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(season_jobs.team_season_stats(spark, sf_dir("sf0.001")))
    scan = plan.split("FileScan")[1]
    assert "game_results.parquet" in scan
    assert "NumOT" not in scan.split("]")[0] and "WLoc" not in scan.split("]")[0]


def test_latest_version_drops_repeats_before_the_shuffle(spark):
    from courtline.operators.games import latest_versions
    from courtline.sources import tables
    plan = _plan(latest_versions(tables.game_results(spark, sf_dir("sf0.001"))))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_positions_need_no_window(spark):
    assert "Window" not in _plan(season_jobs.chronological_sort(spark, sf_dir("sf0.001")))
