"""Tables that are written: ingest, snapshots, incremental merge, refresh, CSV, streams."""

import datetime as dt
import os

import pytest
from helpers import assert_same, sf_dir
from pyspark.sql import functions as F

from courtline.plans import store_jobs as J
from courtline.plans.season_jobs import TEAM_SEASON_STATS_SQL
from courtline.sources import results_store as R
from courtline.sources import tables
from courtline.sources.csv_results import read_csv_by_name, write_results_csv
from courtline.streaming import results_stream as S


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_matches_reference(spark, scratch, folder):
    d = sf_dir(folder)
    out = J.ingest_game_results(spark, d, f"{scratch}/games")
    assert_same(out, d, J.CLEAN_GAMES_SQL)
    n = out.count()
    # a second run replaces the table instead of appending to it
    again = J.ingest_game_results(spark, d, f"{scratch}/games")
    assert again.count() == n
    q = R.quarantine(spark, f"{scratch}/games")
    assert q.filter("Reason IS NULL").count() == 0
    assert q.join(again, "GameSeq").count() == 0


def test_partitioned_by_league_and_season(spark, scratch):
    J.ingest_game_results(spark, sf_dir("sf0.001"), f"{scratch}/games")
    leagues = sorted(p for p in os.listdir(f"{scratch}/games") if p.startswith("League="))
    assert leagues == ["League=M", "League=W"]
    assert any(p.startswith("Season=") for p in os.listdir(f"{scratch}/games/League=M"))


def test_snapshot_reuse_and_rebuild(spark, scratch):
    d = sf_dir("sf0.001")
    raw = tables.table_path(d, "game_results")
    snap = f"{scratch}/snap"
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    games, rebuilt = R.snapshot(spark, raw, snap, now=t0)
    assert rebuilt
    assert_same(games, d, J.CLEAN_GAMES_SQL)
    _, rebuilt = R.snapshot(spark, raw, snap, now=t0 + dt.timedelta(hours=23))
    assert not rebuilt
    # a reused snapshot never reads the source: point it at a missing file
    reused, rebuilt = R.snapshot(spark, f"{scratch}/no-such-source", snap, now=t0 + dt.timedelta(hours=23))
    assert not rebuilt and reused.count() == games.count()
    _, rebuilt = R.snapshot(spark, raw, snap, now=t0 + dt.timedelta(hours=25))
    assert rebuilt
    # corrupt every data file (made-up bytes for the test): the snapshot is rebuilt
    for root, _, files in os.walk(f"{snap}/data"):
        for name in files:
            if name.endswith(".parquet"):
                with open(os.path.join(root, name), "wb") as fh:
                    fh.write(b"invalid data")
    games, rebuilt = R.snapshot(spark, raw, snap, now=t0 + dt.timedelta(hours=26))
    assert rebuilt
    assert_same(games, d, J.CLEAN_GAMES_SQL)


def test_snapshot_with_a_missing_file_is_rebuilt(spark, scratch):
    d = sf_dir("sf0.001")
    raw = tables.table_path(d, "game_results")
    R.snapshot(spark, raw, f"{scratch}/snap")
    season = f"{scratch}/snap/data/League=M/Season=2001"
    for name in os.listdir(season):
        os.remove(f"{season}/{name}")
    games, rebuilt = R.snapshot(spark, raw, f"{scratch}/snap")
    assert rebuilt
    assert_same(games, d, J.CLEAN_GAMES_SQL)


def test_merge_after_a_stop_during_replacement_loses_nothing(spark, scratch, monkeypatch):
    d = sf_dir("sf0.001")
    raw = tables.game_results(spark, d)
    store, staging, write = f"{scratch}/games", f"{scratch}/staging", R._write_partitions

    def stopping(df, path, dynamic):
        if not dynamic:
            return write(df, path, dynamic)
        write(df.limit(0), path, False)
        raise RuntimeError("made-up stop for the test")

    R.merge_batch(spark, raw, store, staging)
    monkeypatch.setattr(R, "_write_partitions", stopping)
    with pytest.raises(RuntimeError):
        R.merge_batch(spark, raw, store, staging)
    monkeypatch.setattr(R, "_write_partitions", write)
    R.merge_batch(spark, raw.limit(1), store, staging)
    assert_same(R.read_store(spark, store), d, J.CLEAN_GAMES_SQL)


def test_game_that_moves_leaves_an_emptied_season(spark, scratch):
    one = tables.game_results(spark, sf_dir("sf0.001")).filter("League = 'M'").limit(1)
    moved = one.withColumns({"Season": F.col("Season") + 100, "LoadedAt": F.lit("2100-01-01").cast("timestamp")})
    for batch in (one, moved, moved):
        R.merge_batch(spark, batch, f"{scratch}/games", f"{scratch}/staging")
    stored = R.read_store(spark, f"{scratch}/games", valid_only=False).collect()
    assert sorted(r.Season for r in stored if r.GameSeq is not None) == [moved.first().Season]
    assert R.read_store(spark, f"{scratch}/games").filter("GameSeq IS NULL").count() == 0
    assert R.quarantine(spark, f"{scratch}/games").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incremental_merge_equals_full_build(spark, scratch, folder):
    d = sf_dir(folder)
    out = J.incremental_results_merge(spark, d, f"{scratch}/m10", days=3650)
    assert_same(out, d, J.CLEAN_GAMES_SQL)


def test_incremental_merge_resumes_after_stop(spark, scratch):
    d = sf_dir("sf0.001")
    raw = tables.game_results(spark, d)
    store = f"{scratch}/resume"
    R.incremental_merge(spark, raw, store, days=2900, stop_after=2)
    out = R.incremental_merge(spark, raw, store, days=1000.5)
    assert_same(out, d, J.CLEAN_GAMES_SQL)
    # replaying the whole feed over a finished store changes nothing
    R.merge_batch(spark, raw, f"{store}/games", f"{store}/_staging")
    assert_same(R.read_store(spark, f"{store}/games"), d, J.CLEAN_GAMES_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_team_season_refresh_equals_full_statistics(spark, scratch, folder):
    d = sf_dir(folder)
    out = J.team_season_refresh(spark, d, store_dir=f"{scratch}/stats")
    assert_same(out, d, TEAM_SEASON_STATS_SQL)


def test_merge_takes_rows_loaded_after_the_last_run(spark, scratch):
    d = sf_dir("sf0.001")
    raw = tables.game_results(spark, d)
    for days in (3650, 4000):  # the first run ends in the middle of a year
        store = f"{scratch}/late-{days}"
        R.incremental_merge(spark, raw.filter("LoadedAt < '2010-02-15'"), store, days)
        assert_same(R.incremental_merge(spark, raw, store, days), d, J.CLEAN_GAMES_SQL)


def test_refresh_empties_a_season_without_valid_games(spark, scratch):
    raw = tables.game_results(spark, sf_dir("sf0.001")).filter("League = 'M' AND Season IN (2000, 2001)").cache()
    J._write_stats(J._stats(raw), f"{scratch}/stats", dynamic=False)
    later = raw.filter("Season = 2000").withColumns({"LScore": F.lit(None).cast("int"), "LoadedAt": F.lit("2100-01-01").cast("timestamp")})
    J.refresh_stats(spark, raw.unionByName(later), later, f"{scratch}/stats")
    assert [r.Season for r in J.read_stats(spark, f"{scratch}/stats").select("Season").distinct().collect()] == [2001]


def test_refresh_leaves_untouched_partitions(spark, scratch):
    d = sf_dir("sf0.001")
    store = f"{scratch}/stats"
    J.team_season_refresh(spark, d, cutoff="2100-01-01 00:00:00", store_dir=store)
    before = {p: os.listdir(os.path.join(store, "League=M", p)) for p in os.listdir(f"{store}/League=M")}
    raw = tables.game_results(spark, d)
    one = raw.filter("League = 'M' AND Season = 2000")
    touched = J.refresh_stats(spark, raw, one.limit(1), store)
    assert touched == [("M", 2000)]
    after = {p: os.listdir(os.path.join(store, "League=M", p)) for p in os.listdir(f"{store}/League=M")}
    changed = [p for p in before if before[p] != after[p]]
    assert changed == ["Season=2000"]


def test_csv_read_binds_by_header_name(spark, scratch):
    d = sf_dir("odd")
    raw = tables.game_results(spark, d)
    write_results_csv(raw, f"{scratch}/full")
    cols = list(reversed(raw.columns))
    write_results_csv(raw.select(*cols), f"{scratch}/reordered")
    write_results_csv(raw.select("Season", "WTeamID", "LTeamID"), f"{scratch}/partial")
    full = read_csv_by_name(spark, f"{scratch}/full")
    assert full.exceptAll(raw).count() == 0 and raw.exceptAll(full).count() == 0
    reordered = read_csv_by_name(spark, f"{scratch}/reordered")
    assert reordered.exceptAll(full).count() == 0 and full.exceptAll(reordered).count() == 0
    partial = read_csv_by_name(spark, f"{scratch}/partial")
    assert partial.count() == raw.count()
    assert partial.filter("GameSeq IS NOT NULL OR WScore IS NOT NULL OR LoadedAt IS NOT NULL").count() == 0
    assert partial.select("Season", "WTeamID", "LTeamID").exceptAll(
        raw.select("Season", "WTeamID", "LTeamID")).count() == 0


def _stage(spark, d, landing, files=6):
    tables.game_results(spark, d).repartitionByRange(files, "LoadedAt").write.parquet(landing)


def test_streaming_standings_equal_batch_statistics(spark, scratch):
    d = sf_dir("odd")
    _stage(spark, d, f"{scratch}/landing")
    out = S.streaming_standings(spark, f"{scratch}/landing", f"{scratch}/state")
    assert_same(out, d, S.STREAMING_STANDINGS_SQL)


def test_streaming_restart_does_not_double_count(spark, scratch):
    d = sf_dir("sf0.001")
    raw = tables.game_results(spark, d)
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(f"{scratch}/landing")
    state = f"{scratch}/state"
    S.streaming_daily_results(spark, f"{scratch}/landing", tables.seasons(spark, d), state)
    second.write.mode("append").parquet(f"{scratch}/landing")
    # a new run over the same checkpoint sees only the new files
    S.streaming_daily_results(spark, f"{scratch}/landing", tables.seasons(spark, d), state)
    out = S.streaming_daily_results(spark, f"{scratch}/landing", tables.seasons(spark, d), state)
    assert_same(out, d, S.STREAMING_DAILY_RESULTS_SQL)


def test_replayed_and_late_batches_change_only_their_teams(spark, scratch):
    """Made-up feed: a correction, an older version that arrives late, and a game corrected into an invalid one."""
    row = lambda seq, loaded, w, ws, l, ls: (seq, "M", "regular", 2000, 5, w, ws, l, ls, "H", 0, dt.datetime(2000, 1, loaded))
    batches = [[row(1, 2, 10, 70, 11, 60), row(2, 2, 10, 80, 12, 70)], [row(1, 3, 10, 75, 11, 60)], [row(1, 1, 10, 99, 11, 1), row(2, 4, 10, 0, 12, 70)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, tables.GAME_RESULTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        out = S.streaming_standings(spark, f"{scratch}/landing", f"{scratch}/state")
        found = {r.TeamID: (r.Wins, r.Losses, r.AvgPointsScored) for r in out.collect()}
        assert found == [{10: (2, 0, 75.0), 11: (0, 1, 60.0), 12: (0, 1, 70.0)}, {10: (2, 0, 77.5), 11: (0, 1, 60.0), 12: (0, 1, 70.0)},
                         {10: (1, 0, 75.0), 11: (0, 1, 60.0)}][i]
    written = [spark.read.parquet(f"{scratch}/state/changes/epoch={i}").count() for i in range(3)]
    assert written == [3, 2, 2]


def test_each_block_of_a_batch_is_one_file(spark, scratch, monkeypatch):
    """However many tasks compare the versions of games, stored files grow with the games alone."""
    monkeypatch.setattr(S, "BLOCK_GAMES", 1000)
    spark.range(4000).selectExpr(
        "id AS GameSeq", "'M' AS League", "'regular' AS Stage", "2020 AS Season", "CAST(id % 100 AS int) AS DayNum", "101000 + id % 50 AS WTeamID", "80 AS WScore",
        "102000 + id % 50 AS LTeamID", "70 AS LScore", "'H' AS WLoc", "0 AS NumOT", "timestamp_seconds(id) AS LoadedAt").coalesce(1).write.parquet(f"{scratch}/landing")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert S.streaming_standings(spark, f"{scratch}/landing", f"{scratch}/state").agg({"GamesPlayed": "sum"}).first()[0] == 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(spark.read.parquet(f"{scratch}/state/versions").inputFiles()) == 4


def test_blocks_of_a_batch_are_written_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(S, "BLOCK_GAMES", 100)
    spark.range(4000).selectExpr(
        "id AS GameSeq", "'M' AS League", "'regular' AS Stage", "2020 AS Season", "CAST(id % 100 AS int) AS DayNum", "101000 + id % 50 AS WTeamID", "80 AS WScore",
        "102000 + id % 50 AS LTeamID", "70 AS LScore", "'H' AS WLoc", "0 AS NumOT", "timestamp_seconds(id) AS LoadedAt").coalesce(1).write.parquet(f"{scratch}/landing")
    S.streaming_standings(spark, f"{scratch}/landing", f"{scratch}/state")
    files = spark.read.parquet(f"{scratch}/state/versions").inputFiles()
    assert len(files) == 40 and len({f.rsplit("/", 1)[1].split("-")[1] for f in files}) > 1
