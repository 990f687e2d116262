"""Hand-computed cases for the fleet reports, on small made-up tables."""

from datetime import date, datetime
from decimal import Decimal as Dec

from fleet_rows import row, tables
from fleetgauge.plans import equipment, fuel_activity, warehouse, work_orders
from fleetgauge.operators.repairs import work_order_labor_cost

def D(x):
    return Dec(str(x))


def unit(eid, code="1000", uid=None, deleted=False, **kw):
    return row("equipment", equipment_id=eid, equipment_uid=uid or f"U{eid}", accounting_code=code,
               name=f"unit {eid}", model_year="2020", make="MK", model="MD", description="TRUCK",
               is_deleted=deleted, **kw)


def tank(cid, uid, burn=True, **kw):
    return row("fuel_containers", container_id=cid, code=f"code-{cid}", equipment_uid=uid, fluid_code="ON-ROAD",
               is_burn_tank=burn, attached_type=0, is_deleted=False, **kw)


def fuelling(tid, when, dest="T1", odo=None, meter=None, qty=10, cost=3, employee="E1", ttype=0, **kw):
    layer = ("L" + tid, "BULK", dest, D(qty), D(cost))
    return row("fuel_transfers", transfer_id=tid, transfer_date=when, modified_at=when, transfer_type=ttype,
               fluid_code="ON-ROAD", source_container_id="BULK", destination_container_id=dest,
               quantity=D(qty), odometer_reading=None if odo is None else D(odo),
               meter_reading=None if meter is None else D(meter), employee_id=employee,
               fueler_first_name="Ann", fueler_last_name="Lee", layers=[layer], **kw)


def test_c14_stale_readings_keep_time_of_day(spark):
    units = [unit(1, code="1001", meter_true_hours=D(5), meter_reading_at=datetime(2024, 2, 29, 10, 0)),
             unit(2, code="1002", meter_true_hours=D(5), meter_reading_at=datetime(2024, 2, 29, 10, 1)),
             unit(3, code="1003", meter_true_hours=D(5))]
    t = tables(spark, equipment=units, fuel_containers=[tank(f"T{i}", f"U{i}") for i in (1, 2, 3)])
    rows = equipment.stale_meter_readings(t, datetime(2024, 5, 31, 10, 0)).collect()
    assert sorted(r.vehicle for r in rows) == ["1001", "1003"]


def issue(iid, wo, qty=3, **kw):
    values = dict(issue_id=iid, transaction_id=iid, transaction_issue_id=iid, work_order_id=wo, item_code_id=7,
                  part_id=1, part_number="P1", part_name="PART", part_description="DESC", part_deleted=False,
                  quantity=D(qty), issued_at=datetime(2024, 3, 1, 9), stock_location="MAIN ", unit_price=D(10),
                  receipt_line_id=100 + iid, receipt_id=1, invoice_number="INV1", received_qty=D(8), line_tax=D(4),
                  receipt_deleted=False)
    values.update(kw)
    return row("part_issues", **values)


def order(wo, eid=1, etype=0, lines=None, **kw):
    return row("work_orders", work_order_id=wo, entity_type=etype, entity_id=eid, status_id=2,
               opened_at=datetime(2024, 2, 1), status_date=datetime(2024, 3, 2), description="fix",
               lines=[(wo * 10, 7, "IC", "WC", False)] if lines is None else lines, **kw)


SUB = row("equipment_fields", field_id=1, entity_id=1, category_id=1, field_name="SUBCONTRACTOR", entity_name="x",
          bool_value=True, is_deleted=False)


def test_c16_labor_line_cost(spark):
    lines = [row("labor_entries", entry_id=1, time_card_id=1, mechanic_id=1, work_order_id=5, work_date=datetime(2024, 3, 1),
                 regular_hours=D(8), overtime_hours=D(2), double_time_hours=D(1), base_rate=D(20),
                 overtime_factor=D("1.5"), double_time_factor=D(2), voided=False),
             row("labor_entries", entry_id=2, time_card_id=1, mechanic_id=1, work_order_id=5, work_date=datetime(2024, 3, 1),
                 regular_hours=D(8), overtime_hours=None, double_time_hours=D(1), base_rate=D(20),
                 overtime_factor=D("1.5"), double_time_factor=D(2), voided=False)]
    t = tables(spark, labor_entries=lines)
    (r,) = work_order_labor_cost(t.labor_entries).collect()
    assert (r.lines, r.labor_cost) == (2, D(260))


def test_c17_equal_hours_under_two_item_codes_show_once(spark):
    lines = [row("labor_entries", entry_id=i, time_card_id=1, mechanic_id=1, mechanic_first_name="Ann",
                 mechanic_last_name="Lee", work_order_id=5, item_code_id=i, work_date=datetime(2024, 3, 1),
                 regular_hours=D(4), voided=False) for i in (1, 2)]
    t = tables(spark, equipment=[unit(1)], work_orders=[order(5)], labor_entries=lines, equipment_fields=[SUB])
    rows = work_orders.work_order_labor(t, datetime(2024, 1, 1), datetime(2024, 12, 31)).collect()
    assert [(r.mechanic, r.labor_hours) for r in rows] == [("AnnLee", D("4.00"))]


def test_c18_equal_issues_collapse_before_summing(spark):
    t = tables(spark, equipment=[unit(1)], work_orders=[order(5)], equipment_fields=[SUB],
               part_issues=[issue(1, 5, qty=1), issue(2, 5, qty=1), issue(3, 5, qty=2)])
    rows = work_orders.work_order_parts(t, datetime(2024, 1, 1), datetime(2024, 12, 31)).collect()
    # Two issues of 1 sum to 2, the issue of 2 sums to 2: the equal rows collapse to one.
    assert [(r.quantity, r.parts_cost) for r in rows] == [(D("2.00"), D("21.000000"))]


def test_c19_null_invoice_gives_no_row(spark):
    t = tables(spark, equipment=[unit(1)], work_orders=[order(5)],
               part_issues=[issue(1, 5, invoice_number=None, reference_number="REF9")])
    assert work_orders.work_order_invoice_costs(t, datetime(2024, 1, 1), datetime(2024, 12, 31)).count() == 0


def test_c20_missing_codes(spark):
    t = tables(spark, work_orders=[order(1, lines=[]), order(2, lines=[(21, 7, "IC", "WC", False), (22, None, None, "W2", True)]),
                                   order(3, lines=[(31, 7, "IC", "WC", False)])])
    rows = work_orders.work_orders_missing_codes(t).collect()
    assert sorted((r.work_order_id, r.line_id, r.status) for r in rows) == [(1, None, "Closed"), (2, 22, "Closed")]


def test_c21_door_load_audit_keeps_empty_loads(spark):
    loads = [row("wh_loads", load_master_id=1, load_id="DOOR1-1", wh_id="W1", handling_units=[("HU1", None)]),
             row("wh_loads", load_master_id=2, load_id="door2-2", wh_id="W1", handling_units=[])]
    log = [row("wh_tran_log", tran_log_id=i, tran_type="322", wh_id="W9", hu_id="HU1", employee_id=f"E{i}")
           for i in (1, 2)]
    t = tables(spark, wh_loads=loads, wh_tran_log=log)
    rows = warehouse.virtual_load_audit(t, "w1 ").collect()
    assert sorted((r.load_master_id, r.tran_log_id, r.hu_id) for r in rows) == \
        [(1, 1, "HU1"), (1, 2, "HU1"), (2, None, None)]


def test_c22_parcel_limits(spark):
    items = [row("wh_items", item_number="A", length=D(49), width=D(20), height=D(20), unit_weight=D(150),
                 freight_class_id=1, stocked_in=["W1"]),
             row("wh_items", item_number="B", length=None, width=D(1), height=D(1), unit_weight=None,
                 freight_class_id=1, stocked_in=["W1"])]
    loads = [row("wh_loads", load_master_id=1, load_id="L1", wh_id="W1", handling_units=[("HU1", None)])]
    log = [row("wh_tran_log", tran_log_id=i, tran_type="341", wh_id="W1", hu_id="HU1", item_number=n,
               control_number_2="LD1") for i, n in ((1, "A"), (2, "B"))]
    t = tables(spark, wh_items=items, wh_loads=loads, wh_tran_log=log)
    out = {r.item_number: r for r in warehouse.small_parcel_eligibility(t, "W1", "LD1").collect()}
    assert (out["A"].girth_text, out["A"].girth_verdict, out["A"].weight_verdict) == \
        ('129.00"', warehouse.GIRTH_PASS, warehouse.WEIGHT_FAIL)
    assert (out["B"].girth_text, out["B"].girth_verdict, out["B"].weight_verdict) == \
        ('"', warehouse.GIRTH_FAIL, warehouse.WEIGHT_PASS)


def test_stick_reading_sees_transfers_up_to_its_instant(spark):
    supply = row("fuel_containers", container_id="S1", code="S1", equipment_uid="U1", fluid_code="ON-ROAD",
                 is_burn_tank=False, attached_type=1, is_deleted=False)
    at = datetime(2024, 2, 1, 8)
    moves = [row("fuel_transfers", transfer_id="in", transfer_date=datetime(2024, 2, 1, 7), modified_at=at,
                 transfer_type=2, destination_container_id="S1", quantity=D(100), layers=[]),
             row("fuel_transfers", transfer_id="same", transfer_date=at, modified_at=at, transfer_type=0,
                 source_container_id="S1", destination_container_id="T1", quantity=D(30), layers=[]),
             row("fuel_transfers", transfer_id="later", transfer_date=datetime(2024, 2, 1, 9), modified_at=at,
                 transfer_type=0, source_container_id="S1", destination_container_id="T1", quantity=D(5), layers=[])]
    # Made-up field notes: one stick reading and one note without a depth.
    notes = [row("unit_log", entry_id=1, equipment_id=1, logged_at=at, entry_kind="TASK", task_name=" tank stick",
                 notes="Stick 42.5 in, topped"),
             row("unit_log", entry_id=2, equipment_id=1, logged_at=at, entry_kind="TASK", task_name="TANK STICK",
                 notes="gauge broken")]
    t = tables(spark, equipment=[unit(1)], fuel_containers=[supply], fuel_transfers=moves, unit_log=notes)
    (r,) = fuel_activity.tank_stick_readings(t).collect()
    assert (r.entry_id, r.stick_inches, r.book_balance, r.transfers_before) == (1, D("42.50"), D("70.00"), 2)


def test_filled_operator_ignores_unassigned_descriptions(spark):
    from fleetgauge.operators.fields import shown_operators

    rows = [(1, "Operator", "Ann", False), (1, "Unassigned Description", "x", False), (1, "Unassigned Description", "y", False),
            (2, "operator ", " ", False), (2, "Unassigned Description", "x", False), (2, "Unassigned Description", "x", False),
            (3, "Unassigned Description", "x", False), (4, "Operator", None, False), (5, "Operator", "", False)]
    fields = spark.createDataFrame(rows, "entity_id long, field_name string, string_value string, is_deleted boolean")
    assert sorted(map(tuple, shown_operators(fields).collect())) == [(1, "Ann"), (2, "x"), (4, None), (5, None)]


def test_chain_of_many_tanks_is_one_network(spark):
    from fleetgauge.operators.graph import connected_components

    n = 300
    nodes = spark.range(n + 1).select("id")
    edges = spark.range(n - 1).selectExpr("id + 1 as src", "id as dst")
    found = {r["id"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert found == dict.fromkeys(range(n), 0) | {n: n}
