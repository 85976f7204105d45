"""Comma-separated result files with a header, typed by column name.

Files may list the columns in any order and may lack some columns.  They are
read as text by header, then each declared column is cast by name (``try_cast``
so a malformed value becomes NULL instead of failing the job); a column the
file lacks becomes NULL.  Binding by name avoids the positional binding of an
explicit CSV schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.sources.tables import GAME_RESULTS_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_by_name(spark: SparkSession, path: str,
                     schema: T.StructType = GAME_RESULTS_SCHEMA) -> DataFrame:
    """Read one folder of CSV files sharing a header, typed by column name."""
    text = spark.read.options(**CSV_OPTIONS).csv(path)
    present = {c.lower(): c for c in text.columns}
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        value = F.col(f"`{src}`").try_cast(f.dataType) if src else F.lit(None).cast(f.dataType)
        cols.append(value.alias(f.name))
    return text.select(*cols)


def write_results_csv(df: DataFrame, path: str) -> None:
    """Write results as CSV with a header; NULL as an empty field, microsecond times."""
    (df.write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))
