"""Season and game jobs against their reference SQL, on clean and odd tables."""

import pytest
from helpers import assert_same, sf_dir

from courtline.plans import season_jobs as J

CASES = [
    (J.team_season_stats, J.TEAM_SEASON_STATS_SQL),
    (J.win_loss_splits, J.WIN_LOSS_SPLITS_SQL),
    (J.season_summary, J.SEASON_SUMMARY_SQL),
    (J.combine_outputs, J.COMBINE_OUTPUTS_SQL),
    (J.team_stats_long, J.TEAM_STATS_LONG_SQL),
    (J.win_loss_outer_join, J.WIN_LOSS_OUTER_JOIN_SQL),
    (J.active_team_seasons, J.ACTIVE_TEAM_SEASONS_SQL),
    (J.attach_seeds, J.ATTACH_SEEDS_SQL),
    (J.team_season_table, J.TEAM_SEASON_TABLE_SQL),
    (J.seed_cleaning, J.SEED_CLEANING_SQL),
    (J.distinct_keys, J.DISTINCT_KEYS_SQL),
    (J.team_games, J.TEAM_GAMES_SQL),
    (J.all_games, J.ALL_GAMES_SQL),
    (J.win_margin, J.WIN_MARGIN_SQL),
    (J.key_filter, J.KEY_FILTER_SQL),
    (J.team_games_filter, J.TEAM_GAMES_FILTER_SQL),
    (J.cumulative_record, J.CUMULATIVE_RECORD_SQL),
    (J.momentum, J.MOMENTUM_SQL),
    (J.momentum_summary, J.MOMENTUM_SUMMARY_SQL),
    (J.strength_of_schedule, J.STRENGTH_OF_SCHEDULE_SQL),
    (J.seed_performance, J.SEED_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    d = sf_dir(folder)
    assert_same(job(spark, d), d, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_preview_is_first_rows_in_key_order(spark, folder):
    d = sf_dir(folder)
    assert_same(J.preview(spark, d), d, J.PREVIEW_SQL, ordered=True)


def test_chronological_sort_is_ordered(spark):
    d = sf_dir("sf0.001")
    assert_same(J.chronological_sort(spark, d), d, J.CHRONOLOGICAL_SORT_SQL, ordered=True)


def test_wins_equal_losses_per_league_season(spark):
    from pyspark.sql import functions as F
    d = sf_dir("odd")
    stats = J.team_season_stats(spark, d)
    bad = (stats.groupBy("League", "Season")
           .agg(F.sum("Wins").alias("w"), F.sum("Losses").alias("l"))
           .filter("w <> l").count())
    assert bad == 0


def test_final_momentum_is_wins_minus_losses(spark):
    from pyspark.sql import functions as F
    d = sf_dir("odd")
    summary = J.momentum_summary(spark, d)
    stats = J.team_season_stats(spark, d)
    j = summary.join(stats, ["League", "Season", "TeamID"])
    assert j.count() == stats.count()
    assert j.filter(F.col("FinalMomentum") != F.col("Wins") - F.col("Losses")).count() == 0
    assert j.filter(~((F.col("LowMomentum") <= F.col("FinalMomentum"))
                      & (F.col("FinalMomentum") <= F.col("PeakMomentum")))).count() == 0


def test_momentum_excluding_current_starts_at_zero(spark):
    from pyspark.sql import functions as F
    d = sf_dir("sf0.001")
    inc = J.momentum(spark, d, include_current=True).alias("i")
    exc = J.momentum(spark, d, include_current=False).alias("e")
    cum = J.cumulative_record(spark, d)
    j = (inc.join(exc, ["GameSeq", "TeamID"])
         .join(cum, ["GameSeq", "TeamID"]))
    # excluded = included minus this game's own contribution (+1 win, -1 loss)
    delta = F.col("i.momentum") - F.col("e.momentum") - (2 * F.col("WinFlag") - 1)
    assert j.filter(delta != 0).count() == 0
    assert j.filter((F.col("cumulative_games") == 1) & (F.col("e.momentum") != 0)).count() == 0
