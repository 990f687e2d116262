"""Reports over zone-less timestamps give the same answers whatever the session time zone."""

from datetime import datetime

import pytest

from compare import compare, duckdb_views
from fleetgauge.plans.sql import reference_sql


@pytest.fixture
def chicago(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_datetime_parameters_are_not_shifted(chicago):
    from fleetgauge.functions import day, ntz
    row = chicago.range(1).select(ntz(datetime(2025, 12, 31, 0, 0)).alias("t"), day(datetime(2025, 12, 31, 23, 0)).alias("d")).first()
    assert row.t == datetime(2025, 12, 31, 0, 0) and str(row.d) == "2025-12-31"


def test_hourly_log_counts_in_a_daylight_saving_zone(chicago, data_dir, tmp_path):
    from fleetgauge.streaming import warehouse as wh_streams
    folder = f"{data_dir}/sf0.01"
    out = wh_streams.stream_hourly_counts(chicago, f"{folder}/wh_tran_log*.parquet", str(tmp_path / "counts"),
                                          str(tmp_path / "ck"))
    ok, message = compare([tuple(r) for r in out.collect()],
                          duckdb_views(folder).execute(reference_sql()["stream_wh_log_counts"]).fetchall())
    assert ok, message
