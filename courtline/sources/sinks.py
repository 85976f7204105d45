"""Sinks for feature tables and submissions: CSV with a header, overwriting.

Feature tables are written one folder per league (``League=M``, ``League=W``)
so a league can be read on its own; the request IDs that do not parse go to a
quarantine folder beside them.  Files are written by the executors in
parallel; a single file is produced only on request.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from courtline.session import checkpoint_root
from courtline.sources.csv_results import read_csv_by_name

FEATURES_SCHEMA = T.StructType([
    T.StructField("League", T.StringType()),
    T.StructField("Season", T.IntegerType()),
    T.StructField("Team1ID", T.LongType()),
    T.StructField("Team2ID", T.LongType()),
    T.StructField("WinPctDiff", T.DoubleType()),
    T.StructField("PointDiffDiff", T.DoubleType()),
    T.StructField("AvgPointsScoredDiff", T.DoubleType()),
    T.StructField("AvgPointsAllowedDiff", T.DoubleType()),
    T.StructField("GamesPlayedDiff", T.LongType()),
    T.StructField("SeedNumberDiff", T.IntegerType()),
    T.StructField("ID", T.StringType()),
])


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
              single_file: bool = False) -> None:
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite").option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_feature_tables(features: DataFrame, rejected: DataFrame, out_dir: str) -> None:
    """One CSV feature table per league under ``out_dir/features``; rejects beside it."""
    write_csv(features, f"{out_dir}/features", partition_by=["League"])
    write_csv(rejected, f"{out_dir}/rejected_requests")


def read_feature_tables(spark: SparkSession, out_dir: str) -> DataFrame:
    """The written feature tables, typed by column name (League from the folder)."""
    return read_csv_by_name(spark, f"{out_dir}/features", FEATURES_SCHEMA)


def kept_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Steps that repeat many times so start from a table that survives lost
    executors, with a short plan and a known size.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
