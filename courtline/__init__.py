"""courtline: head-to-head competition analytics on Spark.

Turns raw game results into team-season statistics, running form, matchup
features and labels, profiles the tables, and trains and evaluates win
probability models, all as Spark DataFrame plans.

Layout:
    sources    - declared-schema readers, catalog, CSV scan, ingest, snapshots, sinks
    functions  - column expressions (seed parsing, matchup IDs, pair keys)
    operators  - DataFrame -> DataFrame building blocks (games, stats, windows, ...)
    plans      - jobs that read a folder of tables and return a result DataFrame
    streaming  - incremental and streaming maintenance of results and standings
"""

__all__ = ["session"]
