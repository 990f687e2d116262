"""Streams fed one shuffled file per micro-batch, with restarts, end where the batch answer is."""

import os
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from compare import compare, duckdb_views
from fleet_rows import row
from fleetgauge.plans.sql import reference_sql
from fleetgauge.sources.tables import SCHEMAS, load_table
from fleetgauge.streaming import transfers as streams
from fleetgauge.streaming import warehouse as wh_streams
from test_tables_and_streams import _split_files

SQL = reference_sql()


def _arrive(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        os.link(f, os.path.join(folder, os.path.basename(f)))


def _expected(data_dir, name):
    return duckdb_views(f"{data_dir}/sf0.001").execute(SQL[name]).fetchall()


def test_hourly_flow_replaces_earlier_versions(spark, data_dir, tmp_path):
    files = _split_files(f"{data_dir}/sf0.001/fuel_transfers.parquet", str(tmp_path / "staging"), 5, seed=9)
    arriving, target, checkpoint = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    for batch in (files[:3], files[3:]):
        _arrive(batch, arriving)
        out = streams.stream_hourly_flow(spark, f"{arriving}/*.parquet", target, checkpoint,
                                         max_files_per_trigger=1)
    ok, message = compare([tuple(r) for r in out.collect()], _expected(data_dir, "stream_tank_hourly_flow"))
    assert ok, message


def test_fueler_rounds_follow_late_and_corrected_transfers(spark, data_dir, tmp_path):
    files = _split_files(f"{data_dir}/sf0.001/fuel_transfers.parquet", str(tmp_path / "staging"), 4, seed=3)
    arriving, target, checkpoint = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    for batch in (files[:2], files[2:]):
        _arrive(batch, arriving)
        out = streams.stream_fueler_rounds(spark, f"{arriving}/*.parquet", target, checkpoint, max_files_per_trigger=1)
    ok, message = compare([tuple(r) for r in out.collect()], _expected(data_dir, "stream_fueler_rounds"))
    assert ok, message


def at(hour):
    return datetime(2024, 1, 1, hour)


def fuelling(i, hour, fueler, version=0):
    return row("fuel_transfers", transfer_id=i, transfer_date=at(hour), modified_at=at(version), employee_id=fueler,
               quantity=Decimal(5), destination_container_id="tank")


def test_fueler_rounds_read_each_arriving_file_once(spark, tmp_path, monkeypatch):
    # The second file resends a transfer, gives the only one of "y" to "x", and has rows without an id or a fueler.
    arrivals = [[fuelling("a", 1, "x"), fuelling("b", 2, "y"), fuelling("c", 9, "z")],
                [fuelling("a", 1, "x"), fuelling("b", 2, "x", 1), fuelling(None, 3, "x"), fuelling("d", 4, None)]]
    read, stream = spark.sparkContext.accumulator(0), streams.transfer_stream

    def counted(*source):
        seen = F.udf(lambda _: read.add(1) or True, "boolean").asNondeterministic()
        return stream(*source).filter(seen("modified_at"))

    monkeypatch.setattr(streams, "transfer_stream", counted)
    for rows in arrivals:
        spark.createDataFrame(rows, SCHEMAS["fuel_transfers"]).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        out = streams.stream_fueler_rounds(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck"))
    assert sorted(tuple(r) for r in out.collect()) == [("x", at(1), at(2), 2, Decimal(10), 1), ("z", at(9), at(9), 1, Decimal(5), 1)]
    assert read.value == 7


def test_fueler_rounds_go_on_after_a_stop_between_their_two_tables(spark, tmp_path, monkeypatch):
    run = lambda: streams.stream_fueler_rounds(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck"))
    arrive = lambda *rows: spark.createDataFrame(rows, SCHEMAS["fuel_transfers"]).write.mode("append").parquet(str(tmp_path / "in"))
    arrive(fuelling("a", 1, "x"), fuelling("b", 2, "y"))
    run()
    arrive(fuelling("b", 2, "x", 1))
    with monkeypatch.context() as stopped, pytest.raises(StreamingQueryException):
        stopped.setattr(streams, "fueler_rounds", None)
        run()
    assert [tuple(r) for r in run().collect()] == [("x", at(1), at(2), 2, Decimal(10), 1)]


def test_exception_alerts_are_raised_once_per_transfer_and_problem(spark, data_dir, tmp_path):
    files = _split_files(f"{data_dir}/sf0.001/fuel_transfers.parquet", str(tmp_path / "staging"), 4, seed=2)
    arriving, target, checkpoint = str(tmp_path / "in"), str(tmp_path / "alerts"), str(tmp_path / "ck")
    tanks = load_table(spark, f"{data_dir}/sf0.001", "fuel_containers")
    for batch in (files[:1], files[1:]):
        _arrive(batch, arriving)
        out = streams.stream_exception_alerts(spark, f"{arriving}/*.parquet", tanks, target, checkpoint,
                                              max_files_per_trigger=1)
    ok, message = compare([tuple(r) for r in out.collect()], _expected(data_dir, "stream_fuel_exceptions"))
    assert ok, message


def _arrival_files(src, folder, pieces, max_late_days=40, seed=5):
    """Files in arrival order: each row arrives up to ``max_late_days`` after its event time."""
    table = pq.read_table(src)
    rnd = random.Random(seed)
    times = table.column("end_tran_date").to_pylist()
    base = min(t for t in times if t is not None)
    arrival = [(t or base) + timedelta(days=rnd.uniform(0, max_late_days)) for t in times]
    table = table.take(pa.array(sorted(range(table.num_rows), key=lambda i: arrival[i])))
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // pieces)
    names = []
    for i in range(pieces):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def test_hourly_log_counts_equal_batch_counts(spark, data_dir, tmp_path):
    files = _arrival_files(f"{data_dir}/sf0.001/wh_tran_log.parquet", str(tmp_path / "staging"), 4)
    arriving, target, checkpoint = str(tmp_path / "in"), str(tmp_path / "counts"), str(tmp_path / "ck")
    for batch in (files[:2], files[2:]):
        _arrive(batch, arriving)
        out = wh_streams.stream_hourly_counts(spark, f"{arriving}/*.parquet", target, checkpoint,
                                              max_files_per_trigger=1)
    ok, message = compare([tuple(r) for r in out.collect()], _expected(data_dir, "stream_wh_log_counts"))
    assert ok, message
