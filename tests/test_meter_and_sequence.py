"""Meter increments and ordered scans: hand-computed cases, laws, and keys that are cut into ranges."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F
from fleetgauge.operators.sequence import in_ranges, sequence_scan

SCHEMA = "unit string, ts timestamp_ntz, reading decimal(12,2)"


def _random_readings(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    t0 = datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        # One unit holds most rows, as a busy unit would.
        unit = "HOT" if rnd.random() < 0.6 else f"U{rnd.randint(1, 20)}"
        value = None if rnd.random() < 0.05 else Decimal(rnd.choice([0, rnd.randint(1, 500)]))
        rows.append((unit, t0 + timedelta(minutes=rnd.randint(0, 50_000)), value))
    rows += rows[:50]  # repeated rows
    return spark.createDataFrame(rows, SCHEMA)


def _expected_deltas(rows):
    """(unit, ts, reading, previous, delta) by brute force."""
    out = []
    for unit in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == unit), key=lambda r: (r[2] is not None, r[2] or 0, r[1]))
        for i, (_, ts, now) in enumerate(own):
            previous = own[i - 1][2] if i else None
            if now is None:
                delta = None
            elif i == 0 or previous == 0:
                delta = Decimal(0)
            else:
                delta = None if previous is None else now - previous
            out.append((unit, ts, now, previous, delta))
    return sorted(out, key=repr)


def test_no_range_holds_a_large_key(spark, many_ranges):
    df = spark.range(8000).select(F.lit("ONE").alias("unit"), F.lit(5).alias("reading"), "id")
    ranges = in_ranges(df, ["unit"], ["reading", "id"]).groupBy("_range").agg(F.count("id"), F.min("id"), F.max("id")).collect()
    assert max(r["count(id)"] for r in ranges) < 2000
    assert all(r["max(id)"] - r["min(id)"] == r["count(id)"] - 1 for r in ranges)


def _check_scan(df, rows):
    """Compare a scan of (key, label, number) rows with running totals taken in Python."""
    expected = {}
    for key in {r[0] for r in rows}:
        total, previous = 0, None
        own = sorted((r for r in rows if r[0] == key), key=lambda r: ((r[1] or "").encode(), r[2]))
        for i, (_, _, number) in enumerate(own):
            total += number
            expected[number] = (previous, total, i == 0)
            previous = number
    scanned = sequence_scan(df, ["g"], ["label", "i"], lag_cols=["i"], sum_cols=["i"])
    assert {r.i: (r.previous_i, r.running_i, r.is_first) for r in scanned.collect()} == expected


def test_sequence_scan_in_text_order(spark, many_ranges):
    rnd = random.Random(12)
    # Most labels share a long beginning.
    words = ["a", "ab", "zz", "ünï", "INVOICE-2024-1", "INVOICE-2024-10", "INVOICE-2024-2"]
    rows = [(("HOT" if rnd.random() < 0.8 else "G"), f"{rnd.choice(words)}{rnd.randint(0, 40)}", i)
            for i in range(1500)] + [("HOT", None, 9999)]
    _check_scan(spark.createDataFrame(rows, "g string, label string, i int"), rows)


def test_sequence_scan_of_an_empty_table(spark):
    df = spark.createDataFrame([], "g string, label string, i int")
    assert sequence_scan(df, ["g"], ["label"], lag_cols=["i"], sum_cols=["i"]).collect() == []
