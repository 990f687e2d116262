"""Helpers shared by the corpus operators: running numbers and batches."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


ROW = "_row"
#: Consecutive rows of a written table that are numbered together; bounds the rows of one window.
ROWS_PER_CHUNK_BITS = 14


def importable_on_workers(spark: SparkSession) -> None:
    """Let Python workers import this package from the folder that this process loaded it from."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in paths.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [paths, root]))


def number_within(df: DataFrame, groups: list[str], name: str) -> DataFrame:
    """Add a gapless number from 0 within each group, without gathering any group in one task.

    ``df`` is a written table with the unique column ``_row`` from ``monotonically_increasing_id``.
    Rows are numbered in chunks of a bounded size; a small table of counts adds up what comes before.
    """
    rows = df.withColumn("_chunk", F.shiftright(ROW, ROWS_PER_CHUNK_BITS))
    before = Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*groups, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
              .select(*groups, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    inside = F.row_number().over(Window.partitionBy(*groups, "_chunk").orderBy(ROW)) - 1
    return (rows.withColumn("_inside", inside).join(starts, [*groups, "_chunk"])
            .withColumn(name, F.col("_start") + F.col("_inside")).drop("_chunk", "_inside", "_start"))


def text_or_empty(column: str | Column = "text") -> Column:
    """The text, or the empty text where it is null."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def portions(batches: Iterator[pa.RecordBatch], text: str = "text", most_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches into portions of about ``most_bytes`` of text, so that a worker's memory stays bounded."""
    for batch in batches:
        start, size = 0, 0
        lengths = pc.binary_length(batch.column(text)).fill_null(0).to_pylist()
        for i, n in enumerate(lengths):
            if size and size + n > most_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if start < len(lengths):
            yield batch.slice(start)
