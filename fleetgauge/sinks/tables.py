"""Tables that grow batch by batch, and tables that are written whole.

Each batch is plain Parquet in a folder named by its number, ``<table>/batch=<n>``. Nothing written
before is read or changed by it. Readers take the current rows out of all batches, with one grouping by
key. A batch that is repeated after a stop adds rows equal to those it left before, which the readers'
rules (the newest or the earliest row of a key, distinct rows) ignore.

A table written whole gets a new folder each time, and becomes the current one when its name is recorded.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType


def keep_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], newest: bool = True) -> DataFrame:
    """One row per key: the greatest (``newest``) or smallest row by ``order``.

    Rows of one key equal in ``order`` must be identical, so ties do not
    matter; the window partitions by the key, which has no hot values.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() if newest else F.col(c).asc() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def _read(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """Parquet files at ``path``; None where there are none yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def add_batch(rows: DataFrame, table_dir: str, batch: int) -> None:
    """Add rows to a table as its batch of this number."""
    rows.write.mode("append").parquet(f"{table_dir}/batch={batch}")


def read_batches(spark: SparkSession, table_dir: str, schema: StructType | str) -> DataFrame:
    """All rows ever added to a table, with the number of their ``batch``; no rows before the first batch."""
    known = StructType([*spark.createDataFrame([], schema).schema.fields]).add("batch", IntegerType())
    found = _read(spark, table_dir, known)
    return spark.createDataFrame([], known) if found is None else found


def write_snapshot(spark: SparkSession, table_dir: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as the new whole content of a table and return it, read back.

    The content goes to a new folder and becomes current when its row in
    ``<table>/_snapshots`` is appended; earlier content stays in place.
    Writing the same rows again yields a table with the same content.
    """
    folder = f"{table_dir}/v={uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(folder)
    make_current(spark, table_dir, folder)
    return spark.read.schema(df.schema).parquet(folder)


def make_current(spark: SparkSession, table_dir: str, folder: str) -> None:
    """Record the folder that holds the current content of ``table_dir``."""
    spark.createDataFrame([(folder,)], "path string").withColumn("at", F.current_timestamp()) \
        .write.mode("append").parquet(f"{table_dir}/_snapshots")


def current_folder(spark: SparkSession, table_dir: str) -> str | None:
    """The folder recorded last by ``make_current``; None before the first."""
    snapshots = _read(spark, f"{table_dir}/_snapshots")
    row = snapshots.orderBy(F.col("at").desc(), F.col("path").desc()).first() if snapshots is not None else None
    return row["path"] if row else None


def read_snapshot(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current content of a table written by ``write_snapshot``; None before the first."""
    folder = current_folder(spark, table_dir)
    return spark.read.parquet(folder) if folder else None
