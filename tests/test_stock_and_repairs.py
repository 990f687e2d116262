"""Fuel stock and repair analyses on made-up rows, with answers worked out by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from fleet_rows import row, tables
from fleetgauge.plans import reliability

T0 = datetime(2024, 1, 1)


def transfer(i, quantity, source=None, to=None, cost=None):
    layers = None if cost is None else [("d", source, to, Decimal(quantity), Decimal(cost))]
    return row("fuel_transfers", transfer_id=f"t{i:02d}", transfer_date=T0 + timedelta(days=i), modified_at=T0, transfer_type=2,
               source_container_id=source, destination_container_id=to, quantity=Decimal(quantity), layers=layers)


def tank(name, burns=False):
    return row("fuel_containers", container_id=name, is_burn_tank=burns, is_deleted=False, equipment_uid=f"unit {name}")


def test_parts_still_in_use_count_towards_lifetimes(spark):
    fitted = {1: [0, 100], 2: [0, 200], 3: [0], 4: [50]}
    issues = [row("part_issues", issue_id=10 * u + k, work_order_id=u, part_id=7, quantity=Decimal(1), issued_at=T0 + timedelta(days=d, hours=k))
              for u, ds in fitted.items() for d in ds for k in (0, 1)]  # each issued twice a day
    t = tables(spark, part_issues=issues, work_orders=[row("work_orders", work_order_id=u, entity_type=0, entity_id=u) for u in fitted],
               equipment=[row("equipment", equipment_id=u, model=" d8 " if u % 2 else "D8") for u in fitted])
    # Replaced after 100 and 200 days. In use on day 250 for 150 (unit 1), 50 (unit 2), 250 (unit 3) and 200 days (unit 4).
    # At risk on day 100: 5, so 4/5 last longer; on day 200: 3 (200, 200, 250), so 4/5 x 2/3 = 0.53: never half.
    assert [tuple(r) for r in reliability.part_lifetimes(t, T0.date() + timedelta(days=250)).collect()] == [(7, "D8", 6, 2, None)]
    # By day 220 only 200 and 220 remain with 170 (unit 4) gone before: 4/5 x 1/2 = 0.4.
    assert [tuple(r) for r in reliability.part_lifetimes(t, T0.date() + timedelta(days=220)).collect()] == [(7, "D8", 6, 2, 200)]


def test_codes_that_share_orders(spark):
    orders = [[1, 2, 3], [1, 2, 3, 3], [1, 2], [4], [None], [], [5, 1]]
    rows = [row("work_orders", work_order_id=i, lines=[(k, c, "c", "w", c == 5) for k, c in enumerate(codes)]) for i, codes in enumerate(orders)]
    found = reliability.repairs_done_together(tables(spark, work_orders=rows), min_share=0.4).collect()
    # Five orders have codes (5 is deleted): 1 is in 4 of them, 2 in 3, 3 in 2.
    assert {tuple(r.item_code_ids): (r.orders, r.share, round(r.lift, 6)) for r in found} == {
        (1, 2): (3, 0.6, 1.25), (1, 3): (2, 0.4, 1.25), (2, 3): (2, 0.4, round(0.4 / 0.24, 6)), (1, 2, 3): (2, 0.4, round(0.4 / 0.192, 6))}
    assert reliability.repairs_done_together(tables(spark)).collect() == []


def test_overlapping_orders_hold_a_unit_once(spark):
    def order(i, start, end, status=2):
        return row("work_orders", work_order_id=i, entity_type=0, entity_id=9, status_id=status, opened_at=start, status_date=end)
    rows = [order(1, datetime(2024, 1, 30), datetime(2024, 2, 2)), order(2, datetime(2024, 1, 31), datetime(2024, 1, 31, 6)),
            order(3, datetime(2024, 2, 1, 12), datetime(2024, 2, 2, 12)), order(4, datetime(2024, 2, 28), None, 1), order(5, datetime(2024, 2, 5), None),
            order(6, datetime(2024, 2, 6), datetime(2024, 2, 9), 3), order(7, datetime(2024, 2, 9), datetime(2024, 2, 9))]
    found = reliability.unit_downtime_monthly(tables(spark, work_orders=rows), datetime(2024, 3, 1)).collect()
    assert sorted((r.month, r.down_hours, r.down_share, r.orders) for r in found) == [
        (date(2024, 1, 1), 48.0, 48 / 744, 2), (date(2024, 2, 1), 84.0, 84 / 696, 3)]


def test_names_that_are_spelled_alike(spark):
    names = ["Air Filter", "air  filtre", "AIR FILTER ", "ear filter", "belt", "bolt", "bet", "oil", "oil!", None, " "]
    rows = [row("part_issues", issue_id=i, part_id=i, part_name=n) for i, n in enumerate(names)]
    found = sorted(map(tuple, reliability.part_name_matches(tables(spark, part_issues=rows)).collect()))
    assert found == [("air filter", "air filtre", 2, 2, 1), ("air filter", "ear filter", 2, 2, 1), ("belt", "bet", 1, 1, 1), ("belt", "bolt", 1, 1, 1),
                     ("oil", "oil!", 1, 1, 1)]
