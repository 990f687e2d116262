"""Table sources: declared schemas, folder loading and raw-data ingestion."""

from fleetgauge.sources.tables import SCHEMAS, FleetTables, latest_versions, load_table

__all__ = ["SCHEMAS", "FleetTables", "latest_versions", "load_table"]
