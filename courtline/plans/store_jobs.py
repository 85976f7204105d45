"""Jobs that write tables: ingest, snapshot, incremental merge, partition refresh.

Each job writes under a folder passed in, or, when none is given, under a new
folder in the session's shared checkpoint directory, and returns the written
table read back.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import games as G
from courtline.operators import stats as S
from courtline.plans.inputs import with_games
from courtline.session import checkpoint_root, work_dir
from courtline.sources import results_store as R
from courtline.sources import tables

log = logging.getLogger(__name__)

# The clean games table: latest valid version per GameSeq, WLoc cleaned.
CLEAN_GAMES_SQL = with_games("""
SELECT GameSeq, League, Stage, Season, DayNum, WTeamID, WScore, LTeamID, LScore,
       CASE WHEN upper(trim(WLoc)) IN ('H', 'A', 'N') THEN upper(trim(WLoc)) END AS WLoc,
       NumOT, LoadedAt
FROM games
""")


def ingest_game_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the raw feed with its declared schema and write the clean games table.

    The latest version of each GameSeq is kept; invalid latest versions are
    written as quarantine rows with a reason.  The table is partitioned by
    League and Season and fully replaced on every run.
    """
    out_dir = out_dir or work_dir(spark, "ingest")
    R.ingest(tables.game_results(spark, data_dir), out_dir)
    return R.read_store(spark, out_dir)


def results_snapshot(spark: SparkSession, data_dir: str, snapshot_dir: str | None = None,
                     max_age_hours: float = 24) -> DataFrame:
    """Clean games served from a staged snapshot, rebuilt when stale, missing or unreadable.

    Unless a folder is given, each source has its own under the checkpoint
    folder, so later calls find the snapshot again.
    """
    source = tables.table_path(data_dir, "game_results")
    snapshot_dir = snapshot_dir or (
        f"{checkpoint_root(spark)}/snapshot-{hashlib.sha256(source.encode()).hexdigest()[:16]}")
    games, rebuilt = R.snapshot(spark, source, snapshot_dir, max_age_hours)
    log.info("results snapshot %s", "rebuilt" if rebuilt else "reused")
    return games


def incremental_results_merge(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                              days: float = 1825) -> DataFrame:
    """Upsert the feed into the clean games table batch by batch in LoadedAt order."""
    store_dir = store_dir or work_dir(spark, "merge")
    return R.incremental_merge(spark, tables.game_results(spark, data_dir), store_dir, days)


# --- team-season statistics refreshed by partition ---------------------------------------

STATS_PARTITIONS = ["League", "Season"]


def _stats(raw: DataFrame) -> DataFrame:
    return S.team_season_stats(G.valid_games(raw, ("regular",)))


def _write_stats(stats: DataFrame, path: str, dynamic: bool) -> None:
    writer = stats.write.mode("overwrite").partitionBy(*STATS_PARTITIONS)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


STATS_SCHEMA = ("TeamID bigint, Wins bigint, Losses bigint, GamesPlayed bigint, WinPct double, "
                "AvgPointsScored double, AvgPointsAllowed double, PointDiff double, "
                "League string, Season int")
STATS_COLUMNS = ["League", "Season", "TeamID", "Wins", "Losses", "GamesPlayed", "WinPct",
                 "AvgPointsScored", "AvgPointsAllowed", "PointDiff"]


def read_stats(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATS_SCHEMA).parquet(path).select(*STATS_COLUMNS).filter("TeamID IS NOT NULL")


def refresh_stats(spark: SparkSession, raw: DataFrame, new_rows: DataFrame, path: str) -> list[tuple]:
    """Recompute the stored statistics of the league-seasons that ``new_rows`` touch.

    ``raw`` is every row known now (old and new).  A league-season is touched
    when a new row falls in it, or when a new row corrects a game stored in
    it.  Only those partitions are rewritten; the others stay as they are.
    """
    direct = new_rows.select(*STATS_PARTITIONS)
    corrected = raw.join(new_rows.select("GameSeq").distinct(), "GameSeq", "left_semi").select(
        *STATS_PARTITIONS)
    touched = [tuple(r) for r in direct.unionByName(corrected).distinct().collect()]
    if not touched:
        return []
    keys = spark.createDataFrame(touched, "League string, Season int")
    scope = raw.join(F.broadcast(keys), STATS_PARTITIONS, "left_semi")
    _write_stats(R.with_emptied(_stats(scope), keys), path, dynamic=True)
    return touched


def team_season_refresh(spark: SparkSession, data_dir: str, cutoff: str = "2024-12-31 00:00:00",
                        store_dir: str | None = None) -> DataFrame:
    """Stored team-season statistics as of ``cutoff``, refreshed with the later rows.

    The first pass stores statistics over rows loaded up to the cutoff; the
    refresh rewrites only the league-seasons the later rows touch.  The result
    equals the statistics over all rows.
    """
    store_dir = store_dir or work_dir(spark, "team-season-stats")
    raw = tables.game_results(spark, data_dir)
    cut = F.to_timestamp(F.lit(cutoff))
    _write_stats(_stats(raw.filter(F.col("LoadedAt") <= cut)), store_dir, dynamic=False)
    touched = refresh_stats(spark, raw, raw.filter(F.col("LoadedAt") > cut), store_dir)
    log.info("refreshed %d league-seasons", len(touched))
    return read_stats(spark, store_dir)
