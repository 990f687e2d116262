"""Batch ingestion: validate raw files, quarantine bad rows, de-duplicate and write clean tables.

Every loader reads with the declared schema, tags each bad row with the first
rule it fails and writes it to a quarantine table, and writes the good rows to
a clean table. Each load writes a new version of its tables and never
overwrites or deletes earlier files, so re-running a load on the same files
gives tables with the same content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions import day, month_start
from fleetgauge.sinks.tables import add_batch, keep_one_per_key, read_batches, read_snapshot, write_snapshot
from fleetgauge.sources.tables import SCHEMAS


def transfer_rules() -> list[tuple[str, Column]]:
    """Rules a raw transfer row must pass, in the order they are checked."""
    return [
        ("missing transfer_id", F.col("transfer_id").isNull()),
        ("missing transfer_date", F.col("transfer_date").isNull()),
        ("missing destination_container_id", F.col("destination_container_id").isNull()),
        ("missing quantity", F.col("quantity").isNull()),
        ("unknown transfer_type", F.col("transfer_type").isNull() | ~F.col("transfer_type").between(0, 4)),
        ("modified before transfer", F.col("modified_at") < F.col("transfer_date")),
    ]


def unit_log_rules() -> list[tuple[str, Column]]:
    """Rules a unit-log entry must pass: a known kind with its kind's field present."""
    return [
        ("unknown entry_kind", F.col("entry_kind").isNull() | ~F.col("entry_kind").isin("METER", "HOURS", "TASK")),
        ("bad meter reading", (F.col("entry_kind") == "METER") & (F.col("reading").isNull() | (F.col("reading") < 0))),
        ("bad hours", (F.col("entry_kind") == "HOURS")
         & (F.col("hours").isNull() | (F.col("hours") < 0) | (F.col("hours") > 24))),
        ("missing task_name", (F.col("entry_kind") == "TASK") & F.col("task_name").isNull()),
    ]


def labor_rules() -> list[tuple[str, Column]]:
    """Rules a time-card line must pass: no negative hours and at most 24 in total."""
    zero = F.lit(0)
    return [
        ("negative hours", (F.col("regular_hours") < 0) | (F.col("overtime_hours") < 0)
         | (F.col("double_time_hours") < 0)),
        ("over 24 hours", (F.coalesce("regular_hours", zero) + F.coalesce("overtime_hours", zero)
                       + F.coalesce("double_time_hours", zero)) > 24),
    ]


def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """The label of the first rule a row breaks, or NULL for a good row."""
    out = F.lit(None).cast("string")
    for label, broken in reversed(list(rules)):
        out = F.when(F.coalesce(broken, F.lit(False)), F.lit(label)).otherwise(out)
    return out


def split_valid(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(good rows, bad rows with a ``reason`` column)."""
    tagged = df.withColumn("reason", first_failed_rule(rules))
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def read_raw(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Raw files of one table, read with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _write(spark: SparkSession, df: DataFrame, path: str, partition: str | None = None) -> DataFrame:
    """Write a load's output as the next version of the table at ``path``; nothing is overwritten."""
    return write_snapshot(spark, path, df, partition)


def drop_repeats(df: DataFrame, id_col: str, cluster: Sequence[str] = ()) -> DataFrame:
    """Rows equal in every column but ``id_col`` collapse to the one with the smallest id.

    ``cluster`` (columns other than ``id_col``) range-partitions the rows
    first; that one shuffle also serves the de-duplication, and it keeps
    neighbouring values together so that a partitioned write produces few
    files per task.
    """
    others = [c for c in df.columns if c != id_col]
    if cluster:
        df = df.repartitionByRange(*cluster)
    return df.groupBy(*others).agg(F.min(id_col).alias(id_col)).select(*df.columns)


def clean_fuel_transfers(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated, resend-free transfer versions (with ``transfer_month``) and the quarantine."""
    good, bad = split_valid(raw, transfer_rules())
    # One range shuffle by (date, id) serves the de-duplication and keeps each
    # month's rows together for the partitioned write.
    good = good.repartitionByRange("transfer_date", "transfer_id").distinct()
    return good.withColumn("transfer_month", month_start("transfer_date")), bad


def ingest_fuel_transfers(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load raw transfer files into ``target/clean`` (by transfer_month) and ``target/quarantine``."""
    good, bad = clean_fuel_transfers(read_raw(spark, source, "fuel_transfers"))
    _write(spark, bad, f"{target}/quarantine")
    return _write(spark, good, f"{target}/clean", "transfer_month")


def clean_unit_log(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid unit-log entries without telemetry repeats (with ``log_date``) and the quarantine."""
    good, bad = split_valid(raw, unit_log_rules())
    return (drop_repeats(good, "entry_id", cluster=["logged_at", "equipment_id"])
            .withColumn("log_date", F.to_date("logged_at")), bad)


def ingest_unit_log(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load the unit field log: quarantine invalid entries, drop telemetry repeats, write by log_date."""
    good, bad = clean_unit_log(read_raw(spark, source, "unit_log"))
    _write(spark, bad, f"{target}/quarantine")
    return _write(spark, good, f"{target}/clean", "log_date")


def clean_labor_entries(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Possible time-card lines without double submissions, and the quarantine."""
    good, bad = split_valid(raw, labor_rules())
    return drop_repeats(good, "entry_id"), bad


def ingest_labor_entries(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load time-card lines: quarantine impossible hours and drop lines keyed twice."""
    good, bad = clean_labor_entries(read_raw(spark, source, "labor_entries"))
    _write(spark, bad, f"{target}/quarantine")
    return _write(spark, good, f"{target}/clean")


RECEIPT_FIELDS = ["receipt_id", "invoice_number", "reference_number", "received_qty", "line_tax",
                  "receipt_deleted"]


def split_part_issues(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(issue table, agreeing receipt lines, issue rows of disagreeing receipt lines).

    A receipt line agrees when every issue naming it carries the same receipt
    fields; the check is one aggregation per receipt line.
    """
    issues = raw.drop(*RECEIPT_FIELDS)
    named = raw.filter(F.col("receipt_line_id").isNotNull())
    lines = (named.groupBy("receipt_line_id")
             .agg(F.count_distinct(F.struct(*RECEIPT_FIELDS)).alias("_versions"),
                  F.first(F.struct(*RECEIPT_FIELDS)).alias("r"), F.count(F.lit(1)).alias("issues")))
    agreeing = (lines.filter(F.col("_versions") == 1)
                .select("receipt_line_id", *[F.col(f"r.{c}").alias(c) for c in RECEIPT_FIELDS], "issues"))
    disagreeing = lines.filter(F.col("_versions") > 1).select("receipt_line_id")
    quarantine = (named.join(disagreeing, "receipt_line_id", "left_semi")
                  .withColumn("reason", F.lit("receipt copies disagree")))
    return issues, agreeing, quarantine


def ingest_part_issues(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Split part issues into an issue table and a receipt-line table, quarantining disagreeing receipts."""
    issues, lines, bad = split_part_issues(read_raw(spark, source, "part_issues"))
    _write(spark, issues, f"{target}/issues")
    _write(spark, bad, f"{target}/quarantine")
    return _write(spark, lines, f"{target}/receipt_lines")


def work_order_lines(orders: DataFrame) -> DataFrame:
    """One row per detail line with its order's header fields; bad entity types flagged."""
    return (orders.select("work_order_id", "entity_type", "entity_id", "status_id", "status_date",
                          F.explode("lines").alias("l"))
            .select(F.col("l.line_id").alias("line_id"), "work_order_id", "entity_type", "entity_id",
                    "status_id", "status_date", F.col("l.item_code_id").alias("item_code_id"),
                    F.col("l.item_code").alias("item_code"), F.col("l.work_code").alias("work_code"),
                    F.col("l.is_deleted").alias("is_deleted"),
                    F.coalesce(F.col("entity_type").isin(0, 1, 2), F.lit(False)).alias("valid_entity")))


def ingest_work_orders(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Upsert orders by id into ``target/orders`` (a later load replaces) and write the line table.

    Each load is a batch of its own with the next number, so the latest load of an order wins.
    """
    orders, table = read_raw(spark, source, "work_orders"), f"{target}/orders"
    last = read_batches(spark, table, SCHEMAS["work_orders"]).agg(F.max("batch")).first()[0]
    add_batch(orders, table, 0 if last is None else last + 1)
    current = keep_one_per_key(read_batches(spark, table, SCHEMAS["work_orders"]), ["work_order_id"], ["batch"])
    return _write(spark, work_order_lines(current), f"{target}/lines")


TRACKED = ["accounting_code", "name", "make", "model", "description", "location_id", "job_id",
           "is_rental", "is_deleted"]


def merge_equipment_snapshot(history: DataFrame | None, snapshot: DataFrame, snapshot_date) -> DataFrame:
    """Merge one equipment snapshot into a slowly changing history of tracked attributes.

    A unit whose tracked values changed (NULL equal to NULL) has its current
    row closed at ``snapshot_date`` and a new current row opened; unchanged
    units keep their row; units missing from the snapshot are closed. A
    corrected snapshot replaces an earlier one of the same day.
    """
    valid_from = day(snapshot_date)
    snap = snapshot.select("equipment_id", *TRACKED)
    fresh = snap.select("equipment_id", valid_from.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
                        F.lit(True).alias("is_current"), *TRACKED)
    if history is None:
        return fresh
    # As the history was before any snapshot of this day.
    ended = F.when(F.col("valid_to") != valid_from, F.col("valid_to"))
    history = history.filter(F.col("valid_from") != valid_from).withColumn("valid_to", ended).withColumn("is_current", F.col("valid_to").isNull())
    closed = history.filter(~F.col("is_current"))
    current = history.filter(F.col("is_current"))
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col(f"h.{c}").eqNullSafe(F.col(f"s.{c}"))
    unchanged = (current.alias("h").join(snap.alias("s"), "equipment_id").filter(same).select("h.*"))
    ended = (current.alias("h").join(unchanged.select("equipment_id"), "equipment_id", "left_anti")
             .withColumn("valid_to", valid_from).withColumn("is_current", F.lit(False)))
    opened = fresh.join(unchanged.select("equipment_id"), "equipment_id", "left_anti")
    return closed.unionByName(unchanged).unionByName(ended).unionByName(opened)


def ingest_equipment_snapshot(spark: SparkSession, source: str, target: str, snapshot_date) -> DataFrame:
    """Merge the equipment snapshot at ``source`` into the history table at ``target``."""
    return write_snapshot(spark, target, merge_equipment_snapshot(
        read_snapshot(spark, target), read_raw(spark, source, "equipment"), snapshot_date))
