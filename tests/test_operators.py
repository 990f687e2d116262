"""Row-level operators: labels, repeats, parcel checks, rules, layer costs and fields."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from fleetgauge.functions import long_label, short_label
from fleetgauge.operators.display import suppress_repeats
from fleetgauge.operators.fields import operator_assignment
from fleetgauge.operators.fuel import daily_flow, transfer_layer_cost
from fleetgauge.operators.parts import parcel_checks
from fleetgauge.sources.tables import SCHEMAS


def test_labels_drop_null_parts_and_cut(spark):
    df = spark.createDataFrame([("2020", None, "X", "d" * 130), ("", "Make", None, None)],
                               "model_year string, make string, model string, description string")
    out = df.select(short_label().alias("s"), long_label().alias("l")).collect()
    assert out[0].s == "2020 X " + "d" * 80
    assert out[0].l == ("2020 X " + "d" * 130 + " ")[:120]
    assert out[1].s == " Make "
    assert out[1].l == " Make "


def test_suppress_repeats_keeps_rows_and_one_label_per_group(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 2), (None, 5), (None, 4)], "g string, v int")
    out = suppress_repeats(df, "g", ["g"], ["v"], key_col="k").collect()
    assert len(out) == 5
    labelled = [r for r in out if r.g is not None]
    assert sorted((r.k, r.v) for r in labelled) == [("a", 1), ("b", 2)]
    assert {(r.k, r.row_number) for r in out if r.k == "a"} == {("a", 1), ("a", 2)}


def test_parcel_checks_limits_and_nulls(spark):
    rows = [("AT", Decimal("29"), Decimal("25"), Decimal("25"), Decimal("150"), 1),
            ("UNDER", Decimal("10"), Decimal("10"), Decimal("10"), Decimal("149.99"), 1),
            ("NODIM", None, Decimal("1"), Decimal("1"), None, None)]
    df = spark.createDataFrame(rows, "item_number string, length decimal(12,2), width decimal(12,2), "
                                     "height decimal(12,2), unit_weight decimal(12,2), freight_class_id int")
    out = {r.item_number: r for r in parcel_checks(df).collect()}
    assert out["AT"].girth == Decimal("129.00") and out["AT"].girth_ok and not out["AT"].weight_ok
    assert out["UNDER"].eligible
    assert not out["NODIM"].girth_ok and out["NODIM"].weight_ok and not out["NODIM"].class_ok


def _transfers(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["fuel_transfers"])


def _transfer(tid, src, dst, qty, layers, day=1):
    return (tid, datetime(2024, 1, day, 8), datetime(2024, 1, day, 9), 0, "ON-ROAD", src, dst, Decimal(qty),
            None, None, None, None, None, None, "E1", "A", "B", None, 1, layers, None)


def test_layer_cost_signs_and_ignores_unrelated_layers(spark):
    layers = [("d1", "S", "T", Decimal("10"), Decimal("2")),   # into T: +20
              ("d2", "T", "X", Decimal("3"), Decimal("2")),    # out of T: -6
              ("d3", "Q", "R", Decimal("99"), Decimal("9"))]   # not touching T
    df = _transfers(spark, [_transfer("t1", "S", "T", "10", layers), _transfer("t2", "S", "T", "5", [])])
    out = {r.transfer_id: (r.layers, r.cost) for r in transfer_layer_cost(df).collect()}
    assert out == {"t1": (2, Decimal("14.000000"))}


def test_daily_flow_counts_self_transfer_on_both_sides_once(spark):
    df = _transfers(spark, [_transfer("t1", "A", "A", "5", []), _transfer("t2", None, "A", "2", [])])
    (row,) = daily_flow(df).collect()
    assert (row.outflow, row.inflow, row.transfers) == (Decimal("5.00"), Decimal("7.00"), 2)


def test_daily_flow_keeps_no_transfer_ids_in_memory(spark):
    df = _transfers(spark, [_transfer("t1", "A", "A", "5", []), _transfer("t2", "A", "B", "2", [])])
    flow = daily_flow(df)
    assert {(r.container_id, r.transfers) for r in flow.collect()} == {("A", 2), ("B", 1)}
    # One sum before the shuffle and one after it; counting distinct ids would add two with a group for each transfer.
    assert flow._jdf.queryExecution().sparkPlan().toString().count("HashAggregate") == 2


def test_operator_fallback_fires_on_blank_not_missing(spark):
    eq = spark.createDataFrame([(1,), (2,), (3,)], "equipment_id long")
    # Made-up names for the test.
    fields = spark.createDataFrame([
        (1, 1, 1, "operator ", "x", "  ", None, False), (2, 1, 1, "Unassigned Description", "x", "Pool", None, False),
        (3, 2, 1, "Unassigned Description", "x", "Spare", None, False),
        (4, 3, 1, "Operator", "x", "Ana", None, False), (5, 3, 1, "Operator", "x", "Ben", None, True),
    ], SCHEMAS["equipment_fields"])
    out = sorted((r.equipment_id, r.operator) for r in operator_assignment(eq, fields).collect())
    assert out == [(1, "Pool"), (2, None), (3, "Ana")]


def test_efficiency_label_cases(spark):
    from fleetgauge.operators.fuel import efficiency_label
    df = spark.createDataFrame([(None, 5, Decimal(10)), (0, 5, Decimal(10)), (0, None, Decimal(10)),
                                (300, 9, Decimal(0))], "m bigint, h bigint, g decimal(22,2)")
    out = [r.e for r in df.select(efficiency_label(F.col("m"), F.col("h"), F.col("g")).alias("e")).collect()]
    assert out == ["5 Hours @ 2.00 GPH", "0 Miles @ 0.00 MPG", "", "300 Miles @  MPG"]
