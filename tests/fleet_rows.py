"""Build small made-up fleet tables for hand-computed test cases."""

from fleetgauge.sources import FleetTables
from fleetgauge.sources.tables import SCHEMAS


def row(table, **values):
    """A row of ``table`` in schema order; unnamed columns are NULL."""
    names = [f.name for f in SCHEMAS[table].fields]
    unknown = set(values) - set(names)
    assert not unknown, unknown
    return tuple(values.get(n) for n in names)


def tables(spark, **rows):
    """FleetTables over the given rows; every other table is empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in SCHEMAS}
    return FleetTables.of(frames)
