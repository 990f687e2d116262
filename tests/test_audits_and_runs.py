"""Meter replacements worked out by hand, date parameters as text, and report runs that stop and go on."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from fleet_rows import row, tables
from fleetgauge.functions import day
from fleetgauge.plans import loads
from fleetgauge.plans.audits import unit_meter_replacements


def test_replaced_meter_but_not_a_mistyped_reading(spark, many_ranges):
    t0 = datetime(2024, 1, 1)
    # Made-up odometer: one typing error (5), then a new meter at 10, and another one at 3.
    readings = [1000, 1100, 5, 1200, 1300, 10, 60, 200, 250, 3, 9]
    transfers = [row("fuel_transfers", transfer_id=f"t{i:02d}", transfer_date=t0 + timedelta(days=i), modified_at=t0,
                     transfer_type=0, destination_container_id="tank", quantity=Decimal(1), odometer_reading=Decimal(r))
                 for i, r in enumerate(readings)]
    tank = row("fuel_containers", container_id="tank", equipment_uid="unit", is_burn_tank=True, is_deleted=False)
    found = unit_meter_replacements(tables(spark, fuel_transfers=transfers, fuel_containers=[tank])).collect()
    assert sorted((r.replacement_number, r.transfer_id, r.old_reading, r.new_reading, r["offset"]) for r in found) == [
        (1, "t05", 1300, 10, 1290), (2, "t09", 250, 3, 1537)]


@pytest.mark.parametrize("text", ["3/4/2025", "03/04/2025", "2025-03-04", "2025-3-4"])
def test_dates_as_text_put_the_month_first(spark, text):
    assert spark.range(1).select(day(text).alias("d")).first().d.isoformat() == "2025-03-04"


@pytest.mark.parametrize("text", ["13/1/2025", "2/30/2025", "soon"])
def test_text_that_names_no_date_is_refused(spark, text):
    with pytest.raises(ValueError):
        day(text)


def test_stopped_run_goes_on_and_another_period_runs_in_full(spark, data_dir, tmp_path, monkeypatch):
    built = []

    def reports(t, start, end, as_of, code_from, code_to):
        def build(name):
            built.append((name, start))
            if len(built) == 2:
                raise RuntimeError("stopped")
            return spark.range(3)
        return {name: lambda name=name: build(name) for name in ("first", "second")}

    monkeypatch.setattr(loads, "scheduled_reports", reports)
    run = lambda start: loads.scheduled_report_run(spark, f"{data_dir}/sf0.001", str(tmp_path), start, "2024-12-31",
                                                   "2024-12-31", "0900", "9999").collect()
    with pytest.raises(RuntimeError):
        run("2024-01-01")
    assert [tuple(r) for r in run("2024-01-01")] == [("first", "written", 3), ("second", "written", 3)]
    run("2024-06-01")
    assert built == [("first", "2024-01-01"), ("second", "2024-01-01"), ("second", "2024-01-01"),
                     ("first", "2024-06-01"), ("second", "2024-06-01")]


def test_a_run_after_a_complete_one_reads_changed_tables(spark, tmp_path, monkeypatch):
    tables = str(tmp_path / "tables")
    monkeypatch.setattr(loads, "scheduled_reports", lambda *_: {"all": lambda: spark.read.parquet(f"{tables}/sites.parquet")})
    found = []
    for _ in range(3):
        spark.range(3).write.mode("append").parquet(f"{tables}/sites.parquet")
        found += loads.scheduled_report_run(spark, tables, str(tmp_path / "out"), "2024-01-01", "2024-12-31", "2024-12-31",
                                            "0900", "9999").collect()
    assert [tuple(r) for r in found] == [("all", "written", 3), ("all", "written", 6), ("all", "written", 9)]
