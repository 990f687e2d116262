"""Presentation operators for spreadsheet-style reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.sequence import sequence_scan


def suppress_repeats(df: DataFrame, group: str, labels: Sequence[str], order: Sequence[str],
                     key_col: str, number_col: str = "row_number") -> DataFrame:
    """Show label columns only on the first row of each group.

    Rows are numbered within ``group`` by ``order`` (ascending, NULLs first);
    ``key_col`` keeps the unblanked group value and ``number_col`` the
    position, so the report sorts by (key_col, number_col) and a reader sees
    each label once. Row count and content are otherwise unchanged. The number
    is a running count, so a group may hold any share of the rows.
    """
    out = (sequence_scan(df.withColumn("_one", F.lit(1)), [group], order, sum_cols=["_one"])
           .withColumn(number_col, F.col("running__one").cast("int"))
           .withColumn(key_col, F.col(group)).drop("_one", "running__one", "is_first"))
    for c in labels:
        out = out.withColumn(c, F.when(F.col(number_col) == 1, F.col(c)))
    return out
