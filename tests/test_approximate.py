"""Approximate queries meet their error bounds against exact answers from DuckDB."""

import bisect

from compare import duckdb_views
from fleetgauge.plans.fuel_activity import approx_distinct_units_per_site, approx_fuel_quantiles
from fleetgauge.sources import FleetTables

LATEST = """(SELECT * FROM fuel_transfers
             QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY modified_at DESC) = 1)"""


def test_distinct_units_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {(r.location_id, r.month): r.units
           for r in approx_distinct_units_per_site(FleetTables(spark, folder)).collect()}
    exact = duckdb_views(folder).execute(f"""
        SELECT t.location_id, CAST(date_trunc('month', t.transfer_date) AS DATE), count(DISTINCT c.equipment_uid)
        FROM {LATEST} t JOIN fuel_containers c ON c.container_id = t.destination_container_id
        WHERE c.equipment_uid IS NOT NULL GROUP BY 1, 2""").fetchall()
    want = {(loc, month): n for loc, month, n in exact}
    assert set(got) == set(want)
    for key, n in want.items():
        assert abs(got[key] - n) <= 0.05 * n, key


def test_quantiles_within_one_percent_of_rank(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {(r.fluid_code, r.transfer_type): r for r in approx_fuel_quantiles(FleetTables(spark, folder)).collect()}
    rows = duckdb_views(folder).execute(f"SELECT fluid_code, transfer_type, quantity FROM {LATEST}").fetchall()
    groups = {}
    for fluid, kind, qty in rows:
        groups.setdefault((fluid, kind), []).append(qty)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.transfers == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in values
            lo, hi = bisect.bisect_left(values, value), bisect.bisect_right(values, value)
            # Some rank of the returned value lies within 0.01 n of q n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (key, q)
