"""Run one job from the command line and write its result as Parquet.

    python -m courtline season_jobs.team_season_stats /data/tables /data/out/stats
    python -m courtline training_jobs.train_and_evaluate /data/tables /data/out/metrics \\
        --master local[8] --checkpoint-dir /shared/ckpt

The job is named as ``<module in courtline.plans>.<function>``; it is called
with the session and the tables folder, and its DataFrame is written to the
output folder (overwriting).
"""

from __future__ import annotations

import argparse
import importlib

from courtline.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="courtline", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job as module.function, e.g. season_jobs.team_season_stats")
    parser.add_argument("data_dir", help="folder with one <table>.parquet per table")
    parser.add_argument("out_dir", help="folder to write the result to (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for checkpoints, models and stores")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"courtline.plans.{module_name}"), func_name)
    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    if args.master:
        spark = build_session(args.master, args.shuffle_partitions, "courtline", extra)
    else:
        spark = _submitted_session(args.shuffle_partitions, extra)
    job(spark, args.data_dir).write.mode("overwrite").parquet(args.out_dir)


def _submitted_session(shuffle_partitions: int, extra: dict):
    from pyspark.sql import SparkSession

    from courtline.session import DEFAULT_CONF
    builder = SparkSession.builder.appName("courtline")
    for key, value in {**DEFAULT_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


if __name__ == "__main__":
    main()
