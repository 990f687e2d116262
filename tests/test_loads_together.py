"""Months that stay closed, nights that load together, and exports found from their folder; rows are made up."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from fleet_rows import row, tables
from fleetgauge.functions import day
from fleetgauge.plans import equipment, loads
from fleetgauge.plans.audits import tank_reconciliation
from fleetgauge.plans.fuel_activity import RELATIONS, orphan_references
from fleetgauge.sinks.tables import current_folder


def fuelling(modified, quantity, tank="burn", fuelled=datetime(2024, 1, 5)):
    return row("fuel_transfers", transfer_id="a", transfer_date=fuelled, modified_at=modified, transfer_type=0, destination_container_id=tank,
               quantity=Decimal(quantity))


def test_corrections_are_posted_in_the_month_they_arrive(spark, tmp_path):
    tank = [row("fuel_containers", container_id="burn", equipment_uid="unit", is_burn_tank=True), row("fuel_containers", container_id="other", is_burn_tank=False)]
    versions = [fuelling(datetime(2024, 1, 6), 10), fuelling(datetime(2024, 2, 6), 12), fuelling(datetime(2024, 3, 6), 12, "other")]
    target = str(tmp_path / "books")

    def close(rows, through):
        found = loads.fuel_month_close(tables(spark, fuel_transfers=rows, fuel_containers=tank), target, through).collect()
        return sorted((r.posted_month.month, r.fuel_month.month, r.gallons) for r in found)

    assert close(versions[:1], "2024-01-31") == [(1, 1, 10)]
    # A version that should have come in January no longer changes it.
    assert close([fuelling(datetime(2024, 1, 7), 99), *versions[:2]], "2024-02-28") == [(1, 1, 10), (2, 1, 12 - 99)]
    assert close(versions, None) == [(1, 1, 10), (2, 1, 12 - 99), (3, 1, -12)]


def test_a_stopped_night_goes_on_and_shows_all_tables_at_once(spark, data_dir, tmp_path, monkeypatch):
    target, load = str(tmp_path / "fleet"), loads.ingest.ingest_work_orders

    def stop(*_):
        raise OSError("stopped")

    monkeypatch.setattr(loads.ingest, "ingest_work_orders", stop)
    with pytest.raises(OSError):
        loads.nightly_fleet_load(spark, f"{data_dir}/odd", target, "2025-12-31")
    assert current_folder(spark, target) is None
    monkeypatch.setattr(loads.ingest, "ingest_work_orders", load)
    found = loads.nightly_fleet_load(spark, f"{data_dir}/odd", target, "2025-12-31").collect()
    assert current_folder(spark, target) == f"{target}/night=2025-12-31" and len(found) == 6
    for r in found:
        assert r.rows_read == r.rows_written + r.rows_quarantined + r.rows_dropped
        assert r.rows_read == spark.read.parquet(f"{data_dir}/odd/{r.table_name}.parquet").count()
    assert loads.nightly_fleet_load(spark, f"{data_dir}/odd", target, "2025-12-31").collect() == found


def test_every_relation_has_a_row(spark):
    assert {r.relation: (r.references, r.orphans) for r in orphan_references(tables(spark)).collect()} == dict.fromkeys(RELATIONS, (0, 0))


@pytest.mark.parametrize("text", ["2025-06-301", "6/30/2025 nonsense", "6/30/20251", "2025-06-30 25:00"])
def test_text_with_more_than_a_date_and_time_is_refused(spark, text):
    with pytest.raises(ValueError):
        day(text)


def test_odd_notes_and_repeated_job_sites(spark):
    tank = row("fuel_containers", container_id="s", equipment_uid="u", is_burn_tank=False, is_deleted=False)
    unit = row("equipment", equipment_id=1, equipment_uid="u", accounting_code="2000", is_deleted=False)
    log = [row("unit_log", entry_id=i, equipment_id=1, logged_at=datetime(2024, 1, i), entry_kind="TASK", task_name="TANK STICK", notes=note)
           for i, note in ((1, "stick 99999999999 in"), (2, "stick 5 in"))]
    log += [row("unit_log", entry_id=9, equipment_id=1, logged_at=datetime(2024, 1, 1), entry_kind="METER", reading=Decimal(1))] * 2
    sites = [row("sites", site_id=1, site_kind="LOCATION", name="J1")] + [row("sites", site_id=i, site_kind="JOB", code="J1", description="road") for i in (2, 3)]
    fuel = row("fuel_transfers", transfer_id="a", transfer_date=datetime(2024, 1, 3), modified_at=datetime(2024, 1, 3), destination_container_id="s",
               quantity=Decimal(5), location_id=1)
    t = tables(spark, fuel_containers=[tank], equipment=[unit], unit_log=log, sites=sites, fuel_transfers=[fuel])
    assert [(r.date, r.depth_inches) for r in tank_reconciliation(t).collect()] == [(date(2024, 1, 2), 5)]
    assert [(r.vehicle, r.location, r.job_description) for r in equipment.equipment_location_history(t, "1/31/2024").collect()] == [("2000", "J1", "road")]
