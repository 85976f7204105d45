"""Profiling jobs against reference SQL, plus error bounds of the approximate ones."""

import pytest
from helpers import assert_same, duck_rows, sf_dir

from courtline.plans import profile_jobs as J

CASES = [
    (J.null_profile, J.NULL_PROFILE_SQL),
    (J.describe_numeric, J.DESCRIBE_NUMERIC_SQL),
    (J.location_counts, J.LOCATION_COUNTS_SQL),
    (J.score_histogram, J.SCORE_HISTOGRAM_SQL),
    (J.density_curve, J.DENSITY_CURVE_SQL),
    (J.results_quality_report, J.RESULTS_QUALITY_REPORT_SQL),
    (J.late_arrival_report, J.LATE_ARRIVAL_REPORT_SQL),
    (J.dataset_catalog, J.DATASET_CATALOG_SQL),
    (J.tournament_bundle_check, J.TOURNAMENT_BUNDLE_CHECK_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    d = sf_dir(folder)
    assert_same(job(spark, d), d, sql)


def test_location_counts_order(spark):
    d = sf_dir("odd")
    assert_same(J.location_counts(spark, d), d, J.LOCATION_COUNTS_SQL, ordered=True)


def test_approx_quantiles_within_rank_error(spark):
    from courtline.plans.inputs import with_games
    d = sf_dir("odd")
    got = {(r.League, r.Season): r for r in J.approx_score_quantiles(spark, d).collect()}
    _, rows = duck_rows(d, with_games(
        "SELECT League, Season, list(WScore + LScore ORDER BY WScore + LScore) FROM games GROUP BY ALL"))
    assert len(rows) == len(got)
    for league, season, values in rows:
        r = got[(league, season)]
        n = len(values)
        prev = None
        for p, name in [(0.25, "P25"), (0.5, "P50"), (0.75, "P75"), (0.9, "P90")]:
            v = getattr(r, name)
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
            assert prev is None or prev <= v
            prev = v


def test_distinct_opponents(spark):
    from courtline.plans.inputs import with_games
    d = sf_dir("odd")
    got = {(r.League, r.TeamID): r for r in J.approx_distinct_opponents(spark, d).collect()}
    _, rows = duck_rows(d, with_games(
        "SELECT League, TeamID, count(DISTINCT OppID), count(*), count(DISTINCT Season) "
        "FROM team_games GROUP BY ALL"))
    assert len(rows) == len(got)
    for league, team, opp, games, seasons in rows:
        r = got[(league, team)]
        assert (r.Opponents, r.Games, r.Seasons) == (opp, games, seasons)


def test_bundle_load_rejects_missing_league(spark):
    d = sf_dir("sf0.001")
    bundle = J.load_tournament_bundle(spark, d, "M")
    assert set(bundle) == {"results", "seeds"}
    with pytest.raises(J.BundleError):
        J.load_tournament_bundle(spark, d, "X")


def test_bundle_with_seeds_lacking_a_column_fails(spark, scratch):
    d = sf_dir("sf0.001")
    spark.read.parquet(f"{d}/game_results.parquet").write.parquet(f"{scratch}/game_results.parquet")
    spark.read.parquet(f"{d}/tourney_seeds.parquet").drop("TeamID").write.parquet(f"{scratch}/tourney_seeds.parquet")
    rows = J.tournament_bundle_check(spark, scratch).collect()
    assert {r.TableName for r in rows if not r.Ok} == {"seeds"} and not any(r.BundleOk for r in rows)
    with pytest.raises(J.BundleError):
        J.load_tournament_bundle(spark, scratch, "M")
