"""Shared plumbing: annotate rows from Arrow batches, and cut lineage through stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.session import checkpoint_root

# Text handled at once inside a task; a longer single text is still taken whole.
SLICE_BYTES = 2 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    The written table survives lost executors and is planned with its real size.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{spark.sql('SELECT uuid()').first()[0]}"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Pieces of a batch of about ``SLICE_BYTES`` of text each, with the text column (null as empty)."""
    text = pc.fill_null(batch.column(column), "")
    ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(text):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start), text.slice(start, stop - start)
        start = stop


def annotate(docs: DataFrame, text: str, keep: list[str],
             start: Callable[[], Callable[[pa.Array], pa.StructArray]], schema: str) -> DataFrame:
    """Add to every row what a function finds in its text.

    Returns the columns ``doc`` (a struct of the ``keep`` columns, so that no
    name can clash) and ``found`` (a struct of type ``schema``).  ``start`` is
    called once in every task, so what it builds is freed with the task; the
    function it returns gets the non-null texts of a slice of rows and returns
    one struct each.  Rows never move between tasks.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"),
                         F.col(f"`{text}`").cast("string").alias("text"))
    out = T.StructType([packed.schema["doc"], T.StructField("found", T._parse_datatype_string(schema))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc"), compute(texts)], ["doc", "found"])
        pa.default_memory_pool().release_unused()  # the worker lives on

    return packed.mapInArrow(run, out)
