"""Tables kept current while game results stream in.

Result rows arrive as files.  Of every micro-batch, the games with a newer
version than any before are compared with the version that they replace: what
the old one had added is taken off and the new one is added.  Only the teams or
dates of changed games are touched, however late a row arrives, and a batch
costs as much as it brings; no row is dropped for lateness, so there is no
watermark.

Every micro-batch writes a folder of its own with its versions and one with its
changes, and reads only the folders before.  After a restart Spark replays an
uncommitted batch, which replaces its own folders, so nothing counts twice.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.games import latest_versions, valid_game
from courtline.operators.matchups import with_pair
from courtline.operators.metrics import predict_binary, row_loss
from courtline.operators.submissions import checked_submission, pair_chances
from courtline.sources.sinks import kept_table
from courtline.sources.tables import GAME_RESULTS_SCHEMA

log = logging.getLogger(__name__)

VERSION_COLUMNS = ["GameSeq", "LoadedAt", "League", "Stage", "Season", "DayNum", "WTeamID", "WScore", "LTeamID", "LScore"]
VERSION_SCHEMA = ", ".join(f"{c} {GAME_RESULTS_SCHEMA[c].dataType.simpleString()}" for c in VERSION_COLUMNS) + ", epoch long, block long"
# Versions are stored by ranges of so many games; a batch reads only the ranges that it has games in.
BLOCK_GAMES = 1 << 20
# Tasks that write a batch's ranges, for each core.
WRITERS_PER_CORE = 2


def _changed(new: DataFrame, versions: str, epoch: int) -> DataFrame:
    """The rows of ``new`` that are the first or a later version of their game, with the one before as ``old``."""
    spark = new.sparkSession
    if epoch:
        blocks = [r[0] for r in new.select("block").distinct().collect()]
        stored = spark.read.schema(VERSION_SCHEMA).parquet(versions).filter((F.col("epoch") < epoch) & F.col("block").isin(blocks))
    else:
        stored = spark.createDataFrame([], VERSION_SCHEMA)
    # few stored games come again, so the many are looked up without being sorted
    before = latest_versions(stored.select(*VERSION_COLUMNS).join(new.select("GameSeq").hint("shuffle_hash"), "GameSeq", "left_semi"))
    return (new.join(before.select("GameSeq", F.struct(*VERSION_COLUMNS).alias("old")), "GameSeq", "left")
            .filter(F.col("old").isNull() | (F.col("LoadedAt") > F.col("old.LoadedAt"))))


def run_changes_stream(spark: SparkSession, source_dir: str, state_dir: str, changes: Callable[[DataFrame], DataFrame],
                       files_per_batch: int = 1) -> str:
    """Process every file now in ``source_dir`` as micro-batches, then stop; returns the folder of changes.

    ``changes`` gets valid games with ``Sign``, 1 for those that now count and
    -1 for those that no longer do, and returns sums by key.  The sums over all
    batches are the current table.  Running again picks up only new files.
    """
    versions, out = f"{state_dir}/versions", f"{state_dir}/changes"

    def apply(batch: DataFrame, epoch: int) -> None:
        new = latest_versions(batch.select(*VERSION_COLUMNS)).withColumn("block", F.floor(F.col("GameSeq") / BLOCK_GAMES)).persist()
        try:
            changed = _changed(new, versions, epoch).persist()
            # one task writes a block, or each of them would be as many files as there are tasks; left alone, Spark gives many blocks to few tasks
            changed.drop("old").repartition(WRITERS_PER_CORE * spark.sparkContext.defaultParallelism, "block").write.mode("overwrite").partitionBy("block").parquet(f"{versions}/epoch={epoch}")
            now = F.struct(*VERSION_COLUMNS, F.lit(1).alias("Sign"))
            then = F.struct(*[F.col(f"old.{c}").alias(c) for c in VERSION_COLUMNS], F.lit(-1).alias("Sign"))
            games = changed.select(F.inline(F.array(now, then))).filter(valid_game())
            changes(games).write.mode("overwrite").parquet(f"{out}/epoch={epoch}")
            changed.unpersist()
        finally:
            new.unpersist()
        log.info("applied micro-batch %d", epoch)

    stream = (spark.readStream.schema(GAME_RESULTS_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return out


def _signed(**values: str | int) -> list:
    return [F.sum(F.col("Sign") * (F.col(v) if isinstance(v, str) else v)).alias(name) for name, v in values.items()]


def standings_changes(games: DataFrame) -> DataFrame:
    """What signed games add to every team-season's regular-season totals."""
    side = lambda own, other, won: F.struct(F.col(f"{own}TeamID").alias("TeamID"), F.lit(won).alias("won"), F.col(f"{own}Score").alias("own"),
                                            F.col(f"{other}Score").alias("other"))
    sides = games.filter("Stage = 'regular'").select("League", "Season", "Sign", F.inline(F.array(side("W", "L", 1), side("L", "W", 0))))
    return sides.groupBy("League", "Season", "TeamID").agg(*_signed(Games=1, Wins="won", Scored="own", Allowed="other"))


STANDINGS_CHANGES = "League string, Season int, TeamID long, Games long, Wins long, Scored long, Allowed long"


def streaming_standings(spark: SparkSession, source_dir: str, state_dir: str) -> DataFrame:
    """Standings kept current as result files stream in; returns the standings table."""
    changes = spark.read.schema(STANDINGS_CHANGES).parquet(run_changes_stream(spark, source_dir, state_dir, standings_changes))
    n = F.col("GamesPlayed")
    total = changes.groupBy("League", "Season", "TeamID").agg(
        F.sum("Wins").alias("Wins"), F.sum("Games").alias("GamesPlayed"), F.sum("Scored").alias("s"), F.sum("Allowed").alias("a")).filter(n > 0)
    return total.select("League", "Season", "TeamID", "Wins", (n - F.col("Wins")).alias("Losses"), "GamesPlayed", (F.col("Wins") / n).alias("WinPct"),
                        (F.col("s") / n).alias("AvgPointsScored"), (F.col("a") / n).alias("AvgPointsAllowed"),
                        (F.col("s") / n - F.col("a") / n).alias("PointDiff"))


def daily_changes(games: DataFrame, seasons: DataFrame) -> DataFrame:
    """What signed games add to every league's totals by game date (DayZero + DayNum)."""
    day_zero = seasons.select("League", "Season", "DayZero").dropDuplicates(["League", "Season"])  # one row a season
    dated = games.join(F.broadcast(day_zero), ["League", "Season"]).withColumns({
        "GameDate": F.date_add(F.col("DayZero"), F.col("DayNum")), "points": F.col("WScore") + F.col("LScore"), "margin": F.col("WScore") - F.col("LScore")})
    return dated.groupBy("League", "GameDate").agg(*_signed(Games=1, Points="points", Margin="margin"))


def streaming_daily_results(spark: SparkSession, source_dir: str, seasons: DataFrame, state_dir: str) -> DataFrame:
    """Per league and game date, games and points as result files stream in."""
    out = run_changes_stream(spark, source_dir, state_dir, lambda games: daily_changes(games, seasons))
    total = spark.read.schema("League string, GameDate date, Games long, Points long, Margin long").parquet(out).groupBy("League", "GameDate").agg(
        *[F.sum(c).alias(c) for c in ("Games", "Points", "Margin")]).filter("Games > 0")
    return total.select("League", "GameDate", "Games", "Points", (F.col("Margin") / F.col("Games")).alias("AvgMargin"))


def score_changes(games: DataFrame, chances: DataFrame) -> DataFrame:
    """What signed tournament games add to the score of a submission given as pair chances."""
    known = games.filter("Stage = 'tourney'").join(chances.select("Season").distinct(), "Season", "left_semi")
    judged = with_pair(known).join(chances, ["Season", "LowID", "HighID"], "left")
    scored = F.col("LowPred").isNotNull()
    right = F.coalesce((predict_binary("LowPred") == F.col("LowWon")).cast("int"), F.lit(0))
    return judged.withColumns({"scored": scored.cast("int"), "right": right, "loss": F.coalesce(row_loss("LowPred", "LowWon"), F.lit(0.0))}).groupBy(
        "League", "Season").agg(*_signed(Games=1, Scored="scored", Right="right", Loss="loss"))


def streaming_submission_score(spark: SparkSession, source_dir: str, submission: DataFrame, state_dir: str) -> DataFrame:
    """Accuracy and log loss of an (ID, Pred) submission as result files of its tournaments stream in.

    Only seasons of the submission count.  Games that it has no chance for are
    counted but not scored.  A submission with repeated IDs or impossible
    probabilities is refused.
    """
    chances = kept_table(pair_chances(checked_submission(submission)), "chances")
    out = run_changes_stream(spark, source_dir, state_dir, lambda games: score_changes(games, chances))
    n = F.col("Scored")
    total = spark.read.schema("League string, Season int, Games long, Scored long, Right long, Loss double").parquet(out).groupBy("League", "Season").agg(
        *[F.sum(c).alias(c) for c in ("Games", "Scored", "Right", "Loss")]).filter("Games > 0")
    return total.select("League", "Season", "Games", "Scored", F.try_divide("Right", n).alias("Accuracy"),
                        F.when(n > 0, F.col("Loss") / n).alias("LogLoss"))


# Reference results over the whole feed, in DuckDB SQL over views named after
# the tables: the final standings equal the batch statistics, and the daily
# results group the clean games by league and game date.
def _reference_sql():
    from courtline.plans.inputs import with_games
    from courtline.plans.season_jobs import TEAM_SEASON_STATS_SQL

    daily = with_games("""
SELECT g.League, s.DayZero + g.DayNum AS GameDate, count(*)::BIGINT AS Games,
       sum(g.WScore + g.LScore)::BIGINT AS Points, avg(g.WScore - g.LScore) AS AvgMargin
FROM games g JOIN (SELECT DISTINCT League, Season, DayZero FROM seasons) s USING (League, Season)
GROUP BY g.League, GameDate
""")
    return TEAM_SEASON_STATS_SQL, daily


STREAMING_STANDINGS_SQL, STREAMING_DAILY_RESULTS_SQL = _reference_sql()
