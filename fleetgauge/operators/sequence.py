"""Ordered scans per key (previous value, running total) whose tasks stay even however large a key is.

A window partitioned by a key sends every row of that key to one task. ``sequence_scan`` therefore
writes the rows once, dealt into even ranges of their whole ordering (key, then order), each row with
the number of its range. A key that a cut runs through has rows in several ranges. Each range is
windowed by itself; the last row and the totals of the ranges before it complete its first row and
its running totals. The result equals that of one window for each key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.session import written


def in_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Write the rows in even ranges of their ordering by ``keys`` and ``order``; ``_range`` is each row's range.

    The rows are written as they come first, so that finding the cuts reads them back instead of
    computing them a second time.
    """
    rows = written(df, "sequence_rows")
    return written(rows.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()), "sequence_ranges")


def _carried(ranged: DataFrame, keys: list[str], order: list[str], lag_cols: list[str], sum_cols: list[str]) -> DataFrame:
    """What a range takes over from the ranges before it: one row for each range that goes on with a key, so at most one a range."""
    last = F.struct(F.struct(*order).alias("place"), *[F.col(c).alias(f"value_{c}") for c in lag_cols])
    parts = ranged.groupBy("_range", *keys).agg(F.max(last).alias("last"), *[F.sum(c).alias(f"sum_{c}") for c in sum_cols])
    ordered = Window.partitionBy(*keys).orderBy("_range")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(F.col("_range").alias("_own_range"), *[F.col(k).alias(f"_key_{k}") for k in keys], F.struct(
        F.lag("last").over(ordered).alias("last"), *[F.sum(f"sum_{c}").over(before).alias(f"sum_{c}") for c in sum_cols]).alias("_before"))
    return carried.filter("_before.last IS NOT NULL")


def scan_ranges(ranged: DataFrame, keys: Sequence[str], order: Sequence[str],
                lag_cols: Sequence[str] = (), sum_cols: Sequence[str] = ()) -> DataFrame:
    """``sequence_scan`` of a written table whose rows have their ``_range`` from ``in_ranges``.

    The ranges stay, so a second scan in the same order can use them again.
    """
    keys, order, lag_cols, sum_cols = list(keys), list(order), list(lag_cols), list(sum_cols)
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys], F.col("_range") == F.col("_own_range"))
    rows = (ranged.join(F.broadcast(_carried(ranged, keys, order, lag_cols, sum_cols)), same, "left")
            .drop("_own_range", *[f"_key_{k}" for k in keys]))
    ordered = Window.partitionBy(*keys, "_range").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = F.row_number().over(ordered) == 1
    added = {f"previous_{c}": F.when(starts, F.col("_before")["last"][f"value_{c}"]).otherwise(F.lag(c).over(ordered))
             for c in lag_cols}
    for c in sum_cols:
        here, earlier = F.sum(c).over(so_far), F.col("_before")[f"sum_{c}"]
        added[f"running_{c}"] = F.coalesce(here + earlier, here, earlier)
    added["is_first"] = starts & F.col("_before")["last"].isNull()
    return rows.withColumns(added).drop("_before")


def sequence_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  lag_cols: Sequence[str] = (), sum_cols: Sequence[str] = ()) -> DataFrame:
    """Per key, in ``order`` (ascending, NULLs first), add the previous row's values and running sums.

    For each ``c`` in ``lag_cols`` adds ``previous_<c>`` (NULL on a key's first row); for each ``c`` in
    ``sum_cols`` adds ``running_<c>``, the sum up to and including the row. Also adds ``is_first``. A
    NULL key is a key like any other. ``order`` should make rows unique within a key: the result is
    then deterministic, and a range can start at any row.
    """
    return scan_ranges(in_ranges(df, keys, order), keys, order, lag_cols, sum_cols).drop("_range")
