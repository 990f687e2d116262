"""Subtotals of costs, and quantiles out of daily sketches, on made-up rows."""

import bisect
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from fleet_rows import row, tables
from fleetgauge.plans import summaries

T0 = datetime(2024, 1, 1)


def transfer(name, at, quantity, modified=T0, fluid="DSL", to="tank", cost=None):
    layers = None if cost is None else [("d", "bulk", to, Decimal(quantity), Decimal(cost))]
    return row("fuel_transfers", transfer_id=name, transfer_date=at, modified_at=modified, transfer_type=0, fluid_code=fluid,
               destination_container_id=to, quantity=Decimal(quantity), layers=layers)


def test_costs_with_all_subtotals(spark):
    unit = lambda i, place: row("equipment", equipment_id=i, equipment_uid=f"u{i}", location_id=place, is_deleted=False)
    tank = lambda i: row("fuel_containers", container_id=f"c{i}", equipment_uid=f"u{i}", is_burn_tank=True, is_deleted=False)
    labor = lambda i, at, hours, void=False: row(
        "labor_entries", entry_id=i, time_card_id=1, work_order_id=7, work_date=at, base_rate=Decimal(10), regular_hours=Decimal(hours),
        overtime_hours=Decimal(0), double_time_hours=Decimal(0), overtime_factor=Decimal("1.5"), double_time_factor=Decimal(2), voided=void)
    t = tables(
        spark, equipment=[unit(1, 5), unit(2, None)], fuel_containers=[tank(1), tank(2)],
        fuel_transfers=[transfer("a", T0, 10, to="c1", cost=3), transfer("b", T0 + timedelta(days=40), 10, to="c2", cost=4),
                        transfer("c", T0 - timedelta(days=1), 10, to="c1", cost=5), transfer("d", T0, 10, to="c2")],
        work_orders=[row("work_orders", work_order_id=7, entity_type=0, entity_id=1, status_id=1, opened_at=T0)],
        labor_entries=[labor(1, T0 + timedelta(days=33), 2), labor(2, T0, 9, void=True)])
    found = {(r.level, r.location_id, r.equipment_id, r.month): (r.fuel_cost, r.labor_cost, r.total_cost)
             for r in summaries.cost_rollup(t, "2024-01-01", "2024-12-31").collect()}
    january, february = date(2024, 1, 1), date(2024, 2, 1)
    expected = {}
    for place, own, month, fuel, work in [(5, 1, january, 30, 0), (5, 1, february, 0, 20), (None, 2, january, 0, 0), (None, 2, february, 40, 0)]:
        for kept in range(8):
            names = [n for i, n in enumerate(summaries.ROLLUP_KEYS) if kept >> i & 1]
            key = (", ".join(names) or "all", *[v if kept >> i & 1 else None for i, v in enumerate((place, own, month))])
            before = expected.get(key, (0, 0, 0))
            expected[key] = (before[0] + fuel, before[1] + work, before[2] + fuel + work)
    assert found == expected
    assert found[("all", None, None, None)] == (70, 20, 90)
    assert found[("location_id", None, None, None)] == (40, 0, 40)


def test_quantiles_of_any_days_from_daily_sketches(spark, tmp_path):
    rnd = random.Random(5)
    values = [(rnd.randrange(60), rnd.randint(1, 100_000)) for _ in range(20_000)]
    rows = [transfer(f"t{i}", T0 + timedelta(days=d), q) for i, (d, q) in enumerate(values)]
    sketches = summaries.update_fuel_sketches(tables(spark, fuel_transfers=rows), str(tmp_path / "sketches"))
    period = sketches.filter(F.col("day").between("2024-01-11", "2024-02-19"))
    (got,) = summaries.fuel_quantiles(period).collect()
    own = sorted(q for d, q in values if 10 <= d <= 49)
    assert got.transfers == len(own)
    for rank, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        assert abs(bisect.bisect_right(own, value) / len(own) - rank) < 0.01
    months = {(r.period, r.period_start): r.transfers for r in summaries.fuel_quantiles_by_period(sketches).collect()}
    assert months == {("month", date(2024, 1, 1)): sum(d < 31 for d, _ in values), ("month", date(2024, 2, 1)): sum(d >= 31 for d, _ in values),
                      ("quarter", date(2024, 1, 1)): 20_000, ("year", date(2024, 1, 1)): 20_000}


def test_only_changed_days_are_summarised_anew(spark, tmp_path):
    target, later = str(tmp_path / "sketches"), T0 + timedelta(days=90)
    first = [transfer("a", T0, 10), transfer("b", T0, 20, fluid=None), transfer("c", T0 + timedelta(days=1), 30), transfer("d", T0 + timedelta(days=2), 40)]
    assert summaries.update_fuel_sketches(tables(spark), target).count() == 0  # leaves no rows, so the next batch is 0
    summaries.update_fuel_sketches(tables(spark, fuel_transfers=first), target)
    # Transfer c moves to the day of d, and e is new; the first day stays as it was.
    second = first + [transfer("c", T0 + timedelta(days=2), 35, modified=later), transfer("e", T0 + timedelta(days=3), 50)]
    current = summaries.update_fuel_sketches(tables(spark, fuel_transfers=second), target)
    assert {(r.day.day, r.fluid_code, r.batch) for r in current.collect()} == {
        (1, "DSL", 0), (1, None, 0), (2, None, 1), (3, "DSL", 1), (4, "DSL", 1)}
    found = {(r.day.day, r.fluid_code): (r.transfers, r.p99) for r in summaries.fuel_quantiles(current, ["day", "fluid_code"]).collect()}
    assert found == {(1, "DSL"): (1, 10), (1, None): (1, 20), (3, "DSL"): (2, 40), (4, "DSL"): (1, 50)}
