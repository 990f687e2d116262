"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["equipment", "equipment_fields", "fuel_containers", "fuel_transfers", "unit_log", "sites",
          "work_orders", "labor_entries", "part_issues", "wh_loads", "wh_tran_log", "wh_items",
          "tank_charts", "fuel_card_drivers"]


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 4) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def compare(spark_rows, duck_rows, digits: int = 4) -> tuple[bool, str]:
    """(equal, message) for two row lists, order ignored, numbers rounded to ``digits``."""
    a, b = normalise(spark_rows, digits), normalise(duck_rows, digits)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return False, (f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows; "
                   f"only spark: {only_a}; only duckdb: {only_b}")
