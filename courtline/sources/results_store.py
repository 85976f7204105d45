"""The clean games table: ingest, incremental upserts, snapshots.

The store keeps the latest version of every game seen so far, partitioned by
League and Season, with a ``Reason`` column that is NULL for valid games and
names the defect otherwise (invalid latest versions are kept as quarantine
rows, so a later correction can still be compared by LoadedAt).  Readers see
the valid rows only, with WLoc cleaned.

Writes replace whole League/Season partitions through dynamic partition
overwrite, staged through a separate folder so no job reads and writes the
same files.  Every step is idempotent: re-running a batch after a stop gives
the same table, and a replacement that a stop cut short is first finished from
the staged copy.  A game's League and Season are taken as part of its
identity; a batch touching a GameSeq also rewrites the partitions where that
GameSeq was stored before.
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.keys import clean_venue
from courtline.operators.games import invalid_reason, latest_versions
from courtline.sources.tables import GAME_RESULTS_SCHEMA

log = logging.getLogger(__name__)

PARTITIONS = ["League", "Season"]
COLUMNS = [f.name for f in GAME_RESULTS_SCHEMA.fields]
STORE_SCHEMA = (", ".join(f"{f.name} {f.dataType.simpleString()}" for f in GAME_RESULTS_SCHEMA.fields)
                + ", Reason string")
# Stands in for the rows of a partition that lost all its games.
EMPTIED = "partition emptied"


def with_status(latest: DataFrame) -> DataFrame:
    """Latest versions with WLoc cleaned and the quarantine Reason (NULL when valid)."""
    return latest.withColumns({"WLoc": clean_venue("WLoc"), "Reason": invalid_reason()})


def _write_partitions(df: DataFrame, path: str, dynamic: bool) -> None:
    writer = df.select(*COLUMNS, "Reason").write.mode("overwrite").partitionBy(*PARTITIONS)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_store(spark: SparkSession, path: str, valid_only: bool = True) -> DataFrame:
    """The stored games (valid ones by default) in the declared column order."""
    df = spark.read.schema(STORE_SCHEMA).parquet(path)
    if valid_only:
        df = df.filter(F.col("Reason").isNull())
    return df.select(*COLUMNS, *([] if valid_only else ["Reason"]))


def quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Games whose latest version is invalid, with the reason."""
    return read_store(spark, path, valid_only=False).filter(F.col("Reason") != EMPTIED)


# --- full ingest ------------------------------------------------------------------

def ingest(raw: DataFrame, store_path: str) -> None:
    """Build the store from a complete feed: latest version per GameSeq, quarantined.

    The whole table is overwritten, so a run that stopped part way is simply
    run again.
    """
    _write_partitions(with_status(latest_versions(raw)), store_path, dynamic=False)


# --- incremental upserts ----------------------------------------------------------

def merge_batch(spark: SparkSession, batch: DataFrame, store_path: str, staging_path: str) -> list[tuple]:
    """Upsert one batch of raw rows into the store by GameSeq; returns touched partitions.

    A row replaces the stored version when its LoadedAt is later; exact
    repeats change nothing.  Only the touched League/Season partitions are
    rewritten.
    """
    _finish_replacement(spark, store_path, staging_path)
    # the batch's latest versions feed three actions below; keep them for the
    # duration of this merge only
    batch_latest = latest_versions(batch.select(*COLUMNS)).persist()
    try:
        return _merge_latest(spark, batch_latest, store_path, staging_path)
    finally:
        batch_latest.unpersist()


def _merge_latest(spark: SparkSession, batch_latest: DataFrame, store_path: str,
                  staging_path: str) -> list[tuple]:
    stored = _existing_store(spark, store_path)
    touched_df = batch_latest.select(*PARTITIONS)
    if stored is not None:
        # the GameSeq range of the batch prunes store files by their Parquet
        # statistics before the exact semi-join looks for earlier versions
        span = batch_latest.agg(F.min("GameSeq").alias("lo"), F.max("GameSeq").alias("hi")).first()
        if span.lo is not None:
            candidates = stored.filter(F.col("GameSeq").between(span.lo, span.hi))
            moved = candidates.select("GameSeq", *PARTITIONS).join(
                batch_latest.select("GameSeq"), "GameSeq", "left_semi").select(*PARTITIONS)
            touched_df = touched_df.unionByName(moved)
    touched = [tuple(r) for r in touched_df.distinct().collect()]
    if not touched:
        return []
    keys = spark.createDataFrame(touched, "League string, Season int")
    merged_input = batch_latest
    if stored is not None:
        old = stored.join(F.broadcast(keys), PARTITIONS, "left_semi").select(*COLUMNS)
        merged_input = old.unionByName(merged_input)
    _write_partitions(with_status(latest_versions(merged_input)), staging_path, dynamic=False)
    staged = spark.read.schema(STORE_SCHEMA).parquet(staging_path)
    emptied = keys.join(staged.select(*PARTITIONS).distinct(), PARTITIONS, "left_anti").collect()
    _write_marker(spark, _pending(staging_path), {"emptied": [list(r) for r in emptied]})
    _finish_replacement(spark, store_path, staging_path)
    return touched


def _pending(staging_path: str) -> str:
    return f"{staging_path.rstrip('/')}-pending"


def _finish_replacement(spark: SparkSession, store_path: str, staging_path: str) -> None:
    """Replace the store's partitions by the staged ones, if a complete staged copy waits."""
    pending = _read_marker(spark, _pending(staging_path))
    if not pending:
        return
    staged = spark.read.schema(STORE_SCHEMA).parquet(staging_path)
    if pending["emptied"]:
        gone = spark.createDataFrame(pending["emptied"], "League string, Season int")
        staged = staged.unionByName(gone.withColumn("Reason", F.lit(EMPTIED)), allowMissingColumns=True)
    _write_partitions(staged, store_path, dynamic=True)
    _write_marker(spark, _pending(staging_path), {})


def with_emptied(rows: DataFrame, touched: DataFrame) -> DataFrame:
    """``rows`` plus an otherwise NULL row for each touched partition that has none.

    Overwriting partitions replaces only those that receive rows, so this row
    takes the place of what a partition held before.  Readers leave it out.
    """
    empty = touched.join(rows.select(*PARTITIONS).distinct(), PARTITIONS, "left_anti")
    return rows.unionByName(empty, allowMissingColumns=True)


def _is_missing(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def _existing_store(spark: SparkSession, store_path: str) -> DataFrame | None:
    """The stored games, or None if nothing was stored yet; any other failure to read is an error."""
    try:
        stored = spark.read.schema(STORE_SCHEMA).parquet(store_path).select(*COLUMNS, "Reason")
        return stored.filter(~F.col("Reason").eqNullSafe(EMPTIED))
    except AnalysisException as error:
        if _is_missing(error):
            return None
        raise


def _read_marker(spark: SparkSession, path: str) -> dict | None:
    """The content of a marker, or None if it was never written."""
    try:
        rows = spark.read.text(path).collect()
    except AnalysisException as error:
        if _is_missing(error):
            return None
        raise
    return json.loads(rows[0][0]) if rows else None


def _write_marker(spark: SparkSession, path: str, payload: dict) -> None:
    spark.createDataFrame([(json.dumps(payload),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(path)


def incremental_merge(spark: SparkSession, raw: DataFrame, store_dir: str, days: float = 365,
                      stop_after: int | None = None) -> DataFrame:
    """Consume ``raw`` in LoadedAt order, batch by batch, upserting the store.

    A batch is the rows loaded within ``days`` days from the first one not yet
    merged.  The last LoadedAt merged is recorded under ``store_dir/_progress``
    after each batch, and a new run takes every row loaded later, so the runs'
    batches may differ in length.  ``stop_after`` stops after that many batches.
    """
    store_path, progress = f"{store_dir}/games", f"{store_dir}/_progress"
    done = _read_marker(spark, progress)
    last, merged = done["last_loaded_at"] if done else None, 0
    loaded = F.col("LoadedAt")
    while stop_after is None or merged < stop_after:
        rest = raw if last is None else raw.filter(loaded > F.timestamp_micros(F.lit(last)))
        first = rest.agg(F.unix_micros(F.min("LoadedAt"))).first()[0]
        if first is None:
            break
        end = first + int(days * 86_400_000_000)
        batch = rest.filter(loaded <= F.timestamp_micros(F.lit(end)))
        merge_batch(spark, batch, store_path, f"{store_dir}/_staging")
        last = batch.agg(F.unix_micros(F.max("LoadedAt"))).first()[0]
        _write_marker(spark, progress, {"last_loaded_at": last})
        merged += 1
        log.info("merged batch %d of results", merged)
    return read_store(spark, store_path)


# --- snapshots ----------------------------------------------------------------------

def _files_digest(spark: SparkSession, path: str) -> list:
    """Number, bytes and a hash of the data files under ``path``, from their listing alone."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.parquet").load(path))
    row = files.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0)),
                    F.coalesce(F.bit_xor(F.xxhash64("path", "modificationTime", "length")), F.lit(0))).first()
    return list(row)


def snapshot(spark: SparkSession, raw_path: str, snapshot_dir: str, max_age_hours: float = 24,
             now: dt.datetime | None = None) -> tuple[DataFrame, bool]:
    """Serve the clean games from a columnar snapshot, rebuilding when needed.

    The snapshot is reused when its marker is younger than ``max_age_hours``
    and all its files are still there as they were written; otherwise it is
    rebuilt from ``raw_path``.  Returns the games and whether it was rebuilt.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    data, marker = f"{snapshot_dir}/data", f"{snapshot_dir}/_built"
    meta = _read_marker(spark, marker)
    if meta is not None and meta.get("built_at"):
        age = now - dt.datetime.fromisoformat(meta["built_at"])
        if age <= dt.timedelta(hours=max_age_hours):
            try:
                if _files_digest(spark, data) == meta["files"]:
                    return read_store(spark, data), False
                log.warning("files of snapshot %s are missing or changed; rebuilding", snapshot_dir)
            except AnalysisException as error:
                if not _is_missing(error):
                    raise
    _write_marker(spark, marker, {"built_at": None, "state": "building"})
    raw = spark.read.schema(GAME_RESULTS_SCHEMA).parquet(raw_path)
    ingest(raw, data)
    _write_marker(spark, marker, {"built_at": now.isoformat(), "files": _files_digest(spark, data)})
    return read_store(spark, data), True
