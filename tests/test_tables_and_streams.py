"""Merge laws of versioned tables, batch ingestion and streaming restarts."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import compare
from fleet_rows import row
from fleetgauge.sources import ingest
from fleetgauge.sources.tables import SCHEMAS, latest_versions, load_table
from fleetgauge.streaming import transfers as streams
from fleetgauge.streaming import warehouse as wh_streams

STATE = streams.STATE_COLUMNS


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_upsert_is_order_independent_and_idempotent(spark, data_dir, tmp_path):
    raw = load_table(spark, f"{data_dir}/odd", "fuel_transfers").select(*STATE)
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=4)
    expected = _rows(latest_versions(raw).select(*STATE))
    for name, order in (("forward", [0, 1, 2]), ("backward", [2, 1, 0])):
        target = str(tmp_path / name)
        for batch, i in enumerate(order):
            streams.upsert_transfers(spark, parts[i], target, batch)
        final = streams.upsert_transfers(spark, parts[order[0]], target, 0)  # applied twice
        ok, message = compare(_rows(final), expected)
        assert ok, message


def test_ingest_quarantines_bad_transfers_and_drops_resends(spark, data_dir, tmp_path):
    raw = load_table(spark, f"{data_dir}/odd", "fuel_transfers")
    good, bad = ingest.clean_fuel_transfers(raw)
    tagged = raw.withColumn("reason", ingest.first_failed_rule(ingest.transfer_rules()))
    # Every raw row is either quarantined or kept; kept rows are distinct and pass every rule.
    assert bad.count() == tagged.filter(F.col("reason").isNotNull()).count()
    assert good.count() == tagged.filter(F.col("reason").isNull()).drop("reason").distinct().count()
    assert good.count() == good.distinct().count()
    assert good.filter(F.col("transfer_id").isNull() | F.col("quantity").isNull()
                       | (F.col("modified_at") < F.col("transfer_date"))).count() == 0
    first = ingest.ingest_fuel_transfers(spark, f"{data_dir}/odd/fuel_transfers.parquet", str(tmp_path / "t"))
    first_rows = sorted(map(repr, first.collect()))
    again = ingest.ingest_fuel_transfers(spark, f"{data_dir}/odd/fuel_transfers.parquet", str(tmp_path / "t"))
    # Re-running the load on the same files gives the same table.
    assert sorted(map(repr, again.collect())) == first_rows
    assert len(first_rows) == good.count()
    assert bad.filter(F.col("reason").isNull()).count() == 0


def _split_files(src, folder, pieces, seed=1):
    """Write a table's rows as several arriving files, in shuffled row order."""
    table = pq.read_table(src)
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    table = table.take(idx)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // pieces)
    names = []
    for i in range(pieces):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def test_stream_upserts_survive_restarts(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001/fuel_transfers.parquet"
    staging, arriving = str(tmp_path / "staging"), str(tmp_path / "arriving")
    files = _split_files(src, staging, 4)
    os.makedirs(arriving)
    target, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    # Two runs: files arrive between them, as after a stop and a restart.
    for batch in (files[:2], files[2:]):
        for f in batch:
            os.link(f, os.path.join(arriving, os.path.basename(f)))
        state = streams.stream_transfer_upserts(spark, f"{arriving}/*.parquet", target, checkpoint,
                                                max_files_per_trigger=1)
    raw = load_table(spark, f"{data_dir}/sf0.001", "fuel_transfers")
    good, _ = ingest.clean_fuel_transfers(raw)
    expected = _rows(latest_versions(good.drop("transfer_month")).select(*STATE))
    ok, message = compare(_rows(state), expected)
    assert ok, message


def test_stream_log_load_is_exactly_once(spark, data_dir, tmp_path):
    src = f"{data_dir}/odd/wh_tran_log.parquet"
    files = _split_files(src, str(tmp_path / "staging"), 3)
    arriving = str(tmp_path / "arriving")
    os.makedirs(arriving)
    target, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    for batch in (files[:2], files[2:], []):
        for f in batch:
            os.link(f, os.path.join(arriving, os.path.basename(f)))
        out = wh_streams.stream_log_load(spark, f"{arriving}/*.parquet", target, checkpoint)
    raw = spark.read.schema(SCHEMAS["wh_tran_log"]).parquet(*files)
    good = raw.filter(F.col("tran_log_id").isNotNull() & F.col("tran_type").isNotNull())
    ok, message = compare(_rows(out.select(*raw.columns)), _rows(good))
    assert ok, message


EMPTY_JOBS = ["stream_fuel_transfers", "stream_fuel_exceptions", "stream_tank_hourly_flow", "stream_fueler_rounds", "stream_wh_log_counts",
              "upsert_fuel_transfers", "ingest_work_orders", "ingest_equipment_snapshot"]


def test_a_corrected_snapshot_of_the_same_day_replaces_the_first(spark, tmp_path):
    def load(day, *units):
        rows = [row("equipment", equipment_id=i, name=name) for i, name in units]
        source = f"{tmp_path}/{day}-{len(units)}-{units[0][1]}"
        spark.createDataFrame(rows, SCHEMAS["equipment"]).write.parquet(source)
        found = ingest.ingest_equipment_snapshot(spark, source, f"{tmp_path}/history", day)
        return sorted((r.equipment_id, str(r.valid_from), r.valid_to and str(r.valid_to), r.name, r.is_current) for r in found.collect())

    load("2024-01-01", (1, "a"), (2, "b"))
    load("2024-02-01", (1, "wrong"))
    assert load("2024-02-01", (1, "a"), (2, "c")) == [(1, "2024-01-01", None, "a", True), (2, "2024-01-01", "2024-02-01", "b", False),
                                                      (2, "2024-02-01", None, "c", True)]
