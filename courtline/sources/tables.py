"""Declared schemas and readers for the competition tables.

Every table is read with an explicit schema, so a file whose physical types
drift fails loudly instead of being re-inferred.  Paths are always passed in;
``data_dir`` is a folder holding one ``<name>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GAME_RESULTS_SCHEMA = T.StructType([
    T.StructField("GameSeq", T.LongType()),
    T.StructField("League", T.StringType()),
    T.StructField("Stage", T.StringType()),
    T.StructField("Season", T.IntegerType()),
    T.StructField("DayNum", T.IntegerType()),
    T.StructField("WTeamID", T.LongType()),
    T.StructField("WScore", T.IntegerType()),
    T.StructField("LTeamID", T.LongType()),
    T.StructField("LScore", T.IntegerType()),
    T.StructField("WLoc", T.StringType()),
    T.StructField("NumOT", T.IntegerType()),
    T.StructField("LoadedAt", T.TimestampType()),
])

TEAMS_SCHEMA = T.StructType([
    T.StructField("TeamID", T.LongType()),
    T.StructField("League", T.StringType()),
    T.StructField("TeamName", T.StringType()),
    T.StructField("FirstD1Season", T.IntegerType()),
    T.StructField("LastD1Season", T.IntegerType()),
])

SEEDS_SCHEMA = T.StructType([
    T.StructField("Season", T.IntegerType()),
    T.StructField("Seed", T.StringType()),
    T.StructField("TeamID", T.LongType()),
    T.StructField("League", T.StringType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("ID", T.StringType()),
])

SEASONS_SCHEMA = T.StructType([
    T.StructField("League", T.StringType()),
    T.StructField("Season", T.IntegerType()),
    T.StructField("DayZero", T.DateType()),
    T.StructField("RegionW", T.StringType()),
    T.StructField("RegionX", T.StringType()),
    T.StructField("RegionY", T.StringType()),
    T.StructField("RegionZ", T.StringType()),
])

CONFERENCES_SCHEMA = T.StructType([
    T.StructField("TeamID", T.LongType()),
    T.StructField("League", T.StringType()),
    T.StructField("Season", T.IntegerType()),
    T.StructField("Conference", T.StringType()),
])

SCHEMAS = {
    "game_results": GAME_RESULTS_SCHEMA,
    "teams": TEAMS_SCHEMA,
    "tourney_seeds": SEEDS_SCHEMA,
    "matchup_requests": REQUESTS_SCHEMA,
    "seasons": SEASONS_SCHEMA,
    "team_conferences": CONFERENCES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stored_columns(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """The columns that the files of a table really have; reading by schema fills in absent ones."""
    return spark.read.parquet(table_path(data_dir, name)).columns


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_results")


def teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "teams")


def tourney_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tourney_seeds")


def matchup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matchup_requests")


def seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "seasons")


def team_conferences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "team_conferences")
