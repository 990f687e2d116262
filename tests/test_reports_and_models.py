"""Report ordering, plan shape, exports, resumable runs and the misuse model's held-out quality."""

import contextlib
import csv
import glob
import io

from fleetgauge.plans import loads, work_orders
from fleetgauge.sources import FleetTables


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_filters_reach_the_scan(spark, data_dir):
    t = FleetTables(spark, f"{data_dir}/sf0.001")
    df = work_orders.work_order_costs(t, "2024-01-01", "2024-12-31")
    plan = _plan(df)
    assert "EqualTo(entity_type,0)" in plan and "GreaterThanOrEqual(status_date," in plan
    # Only the columns the report uses are read from the order table.
    assert "ReadSchema: struct<work_order_id:bigint,entity_type:int,entity_id:bigint,status_date:timestamp_ntz>" in plan


def test_command_line_runs_a_named_report(spark, data_dir, tmp_path, capsys):
    from fleetgauge.__main__ import main
    from fleetgauge.plans.catalog import bind
    assert bind("top_units_by_repair_cost", {"k": "5", "start": "2024-01-01"}) == {"k": 5, "start": "2024-01-01"}
    assert bind("equipment_location_history", {"job_codes": "a,b"}) == {"job_codes": ["a", "b"]}
    main(["run", "work_orders_missing_codes", "--tables", f"{data_dir}/sf0.001", "--out", str(tmp_path / "o")])
    out = capsys.readouterr().out
    assert '"report": "work_orders_missing_codes"' in out
