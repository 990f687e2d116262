"""Band joins and graph rounds checked against brute force on small made-up inputs."""

import itertools
import random
from collections import deque
from datetime import datetime, timedelta
from decimal import Decimal

from fleet_rows import row, tables
from fleetgauge.operators import graph
from fleetgauge.operators.graph import connected_components, upstream_reach
from fleetgauge.plans.fuel_activity import duplicate_fuel_transfers
from fleetgauge.plans.work_orders import repeat_repairs
from fleetgauge.sources import FleetTables
from fleetgauge.sources.tables import SCHEMAS


def test_duplicate_transfers_match_brute_force(spark):
    rnd = random.Random(11)
    t0 = datetime(2024, 3, 1)
    rows = []
    for i in range(400):
        tank = "HOT" if rnd.random() < 0.5 else f"T{rnd.randint(1, 5)}"
        ts = t0 + timedelta(seconds=rnd.randint(0, 6 * 3600))
        rows.append((f"id{i:04d}", ts, ts, 0, "ON-ROAD", None, tank, Decimal(rnd.choice([10, 20, 30])),
                     None, None, None, None, None, None, None, None, None, None, None, [], None))
    rows.append(rows[0])  # an exact resend is not a pair
    t = FleetTables.of({"fuel_transfers": spark.createDataFrame(rows, SCHEMAS["fuel_transfers"])})
    got = {(r.transfer_id_a, r.transfer_id_b, r.seconds_apart) for r in duplicate_fuel_transfers(t).collect()}
    unique = {r[0]: r for r in rows}.values()
    want = set()
    for a, b in itertools.combinations(sorted(unique), 2):
        gap = abs((a[2] - b[2]).total_seconds())
        if a[6] == b[6] and a[7] == b[7] and gap <= 600:
            want.add((a[0], b[0], int(gap)))
    assert got == want and want


def _fuellings(spark, rows):
    """Tables with one transfer for each (id, date, tank, quantity)."""
    return tables(spark, fuel_transfers=[row("fuel_transfers", transfer_id=i, transfer_date=date, modified_at=datetime(2024, 1, 1),
                                             destination_container_id=tank, quantity=quantity) for i, date, tank, quantity in rows])


def test_duplicate_transfers_are_found_at_any_time_and_missing_values_match_nothing(spark):
    rnd = random.Random(5)
    # Whole minutes on both sides of 1970, so that many gaps are exactly the limit and many dates are equal.
    rows = [(f"id{rnd.random()}", datetime(1970, 1, 1) + timedelta(minutes=rnd.randint(-400, 400)), "tank", Decimal(1)) for _ in range(300)]
    missing = [(None, *rows[0][1:]), ("a", None, "tank", Decimal(1)), ("b", None, "tank", Decimal(1))]
    missing += [(i, rows[0][1], None, Decimal(1)) for i in "cd"] + [(i, rows[0][1], "tank", None) for i in "ef"]
    found = [tuple(r) for r in duplicate_fuel_transfers(_fuellings(spark, rows + missing), minutes=2).collect()]
    gaps = [(a, b, abs(a[1] - b[1])) for a, b in itertools.combinations(sorted(rows), 2)]
    assert sorted(found) == [("tank", a[0], b[0], Decimal(1), gap.seconds) for a, b, gap in gaps if gap <= timedelta(minutes=2)]
    assert duplicate_fuel_transfers(_fuellings(spark, [])).count() == 0


def test_duplicate_transfers_are_dealt_by_tank_once(spark):
    pairs = duplicate_fuel_transfers(_fuellings(spark, [("a", datetime(2024, 1, 1), "tank", Decimal(1))]))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    # One exchange finds the latest versions, the other brings transfers of one tank together.
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan


def test_repeat_repairs_match_brute_force(spark):
    rnd = random.Random(2)
    t0 = datetime(2024, 1, 1)
    orders = []
    for i in range(150):
        lines = [(i * 10 + k, rnd.randint(1, 4), "IC", "WC", rnd.random() < 0.1) for k in range(rnd.randint(0, 3))]
        orders.append((i, 0 if rnd.random() < 0.9 else 1, rnd.randint(1, 5), 1,
                       t0 + timedelta(hours=rnd.randint(0, 24 * 120)), None, "d", lines))
    t = FleetTables.of({"work_orders": spark.createDataFrame(orders, SCHEMAS["work_orders"])})
    got = {(r.first_order_id, r.second_order_id, r.item_code_id, r.hours_between)
           for r in repeat_repairs(t, days=30).collect()}
    coded = {(o[0], o[2], o[4], line[1]) for o in orders if o[1] == 0 for line in o[7] if not line[4]}
    want = set()
    for a in coded:
        for b in coded:
            if a[0] != b[0] and a[1] == b[1] and a[3] == b[3]:
                later = b[2] > a[2] or (b[2] == a[2] and b[0] > a[0])
                if later and b[2] - a[2] <= timedelta(days=30):
                    want.add((a[0], b[0], a[3], int((b[2] - a[2]).total_seconds() // 3600)))
    assert got == want and want


EDGES = [("a", "b"), ("b", "c"), ("d", "c"), ("e", "f"), ("g", "g"), ("c", "a")]
NODES = list("abcdefgh")


def test_connected_components_match_brute_force(spark):
    nodes = spark.createDataFrame([(n,) for n in NODES], "id string")
    edges = spark.createDataFrame(EDGES, "src string, dst string")
    got = {r.id: r.component for r in connected_components(nodes, edges).collect()}
    adj = {n: set() for n in NODES}
    for s, d in EDGES:
        adj[s].add(d)
        adj[d].add(s)
    want = {}
    for n in NODES:
        seen, todo = {n}, [n]
        while todo:
            for m in adj[todo.pop()]:
                if m not in seen:
                    seen.add(m)
                    todo.append(m)
        want[n] = min(seen)
    assert got == want


def test_upstream_reach_gives_shortest_hops(spark):
    targets = spark.createDataFrame([("c",), ("f",), ("h",)], "id string")
    edges = spark.createDataFrame(EDGES, "src string, dst string")
    got = {(r.id, r.upstream, r.hops) for r in upstream_reach(targets, edges).collect()}
    want = set()
    for target in ["c", "f", "h"]:
        dist, todo = {target: 0}, deque([target])
        while todo:
            node = todo.popleft()
            for s, d in EDGES:
                if d == node and s not in dist:
                    dist[s] = dist[node] + 1
                    todo.append(s)
        want |= {(target, n, h) for n, h in dist.items() if n != target}
    assert got == want


def test_search_keeps_arrays_and_not_a_row_for_each_target_and_upstream_node(spark, monkeypatch):
    sizes, written = [], graph.written

    def counted(df, name):
        table = written(df, name)
        sizes.append(table.count())
        return table

    monkeypatch.setattr(graph, "written", counted)
    monkeypatch.setattr(graph, "NODES", 20)
    monkeypatch.setattr(graph, "CELLS", 100)
    # A ring of 20 tanks, each of which fills four others outside it.
    ring = [(f"s{i:02d}", f"s{(i + 1) % 20:02d}") for i in range(20)]
    edges = ring + [(f"s{i % 20:02d}", f"t{i:02d}") for i in range(80)]
    targets = spark.createDataFrame([(d,) for _, d in edges], "id string")
    got = {(r.id, r.upstream, r.hops) for r in upstream_reach(targets, spark.createDataFrame(edges, "src string, dst string")).collect()}
    want = {(f"t{i:02d}", f"s{j:02d}", 1 + (i - j) % 20) for i in range(80) for j in range(20)}
    want |= {(f"s{i:02d}", f"s{j:02d}", (i - j) % 20) for i in range(20) for j in range(20) if i != j}
    assert got == want and max(sizes) <= len(edges)
