"""Declared schemas of the fleet and warehouse tables, and how to load them.

Tables are read with a fixed schema rather than an inferred one, so a file with
a drifted type fails fast instead of silently changing a report. Loading is
lazy: only the columns and rows a report uses are read, because Catalyst pushes
the projection and the filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType)

from fleetgauge.functions import day

QTY = DecimalType(12, 2)
MONEY = DecimalType(18, 4)
TS = TimestampNTZType()


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "equipment": _struct(
        ("equipment_id", LongType()), ("equipment_uid", StringType()),
        ("accounting_code", StringType()), ("name", StringType()), ("model_year", StringType()),
        ("make", StringType()), ("model", StringType()), ("description", StringType()),
        ("serial_no", StringType()), ("vin", StringType()), ("engine_make", StringType()),
        ("meter_hours", QTY), ("meter_true_hours", QTY), ("odometer_true_miles", QTY),
        ("meter_reading_at", TS), ("odometer_reading_at", TS),
        ("location_id", LongType()), ("job_id", LongType()),
        ("is_rental", BooleanType()), ("is_deleted", BooleanType()),
        ("licenses", ArrayType(_struct(("plate", StringType()), ("state", StringType()),
                                       ("expires_on", DateType())))),
        ("pm_parts", ArrayType(_struct(("pm_setup_id", LongType()), ("part_id", LongType()),
                                       ("part_number", StringType()),
                                       ("part_description", StringType()),
                                       ("uom", StringType()), ("quantity", QTY)))),
    ),
    "equipment_fields": _struct(
        ("field_id", LongType()), ("entity_id", LongType()), ("category_id", LongType()),
        ("field_name", StringType()), ("entity_name", StringType()),
        ("string_value", StringType()), ("bool_value", BooleanType()), ("is_deleted", BooleanType()),
    ),
    "fuel_containers": _struct(
        ("container_id", StringType()), ("code", StringType()), ("equipment_uid", StringType()),
        ("fluid_code", StringType()), ("capacity", QTY), ("is_burn_tank", BooleanType()),
        ("attached_type", IntegerType()), ("is_deleted", BooleanType()),
    ),
    "tank_charts": _struct(("container_id", StringType()), ("depth_inches", IntegerType()), ("gallons", QTY)),
    "fuel_card_drivers": _struct(
        ("permit_id", LongType()), ("card_number", StringType()), ("employee_id", StringType()),
        ("valid_from", DateType()), ("valid_to", DateType()),
    ),
    "fuel_transfers": _struct(
        ("transfer_id", StringType()), ("transfer_date", TS), ("modified_at", TS),
        ("transfer_type", IntegerType()), ("fluid_code", StringType()),
        ("source_container_id", StringType()), ("destination_container_id", StringType()),
        ("quantity", QTY), ("meter_reading", QTY), ("meter_reading_date", TS),
        ("meter_reading_status", IntegerType()), ("odometer_reading", QTY),
        ("odometer_reading_date", TS), ("odometer_reading_status", IntegerType()),
        ("employee_id", StringType()), ("fueler_first_name", StringType()),
        ("fueler_last_name", StringType()), ("vendor_name", StringType()),
        ("location_id", LongType()),
        ("layers", ArrayType(_struct(("detail_id", StringType()),
                                     ("source_container_id", StringType()),
                                     ("destination_container_id", StringType()),
                                     ("quantity", QTY), ("unit_cost", MONEY)))),
        ("audit_flag", BooleanType()),
    ),
    "unit_log": _struct(
        ("entry_id", LongType()), ("equipment_id", LongType()), ("logged_at", TS),
        ("entry_kind", StringType()), ("reading", QTY), ("hours", QTY),
        ("task_name", StringType()), ("notes", StringType()),
    ),
    "sites": _struct(
        ("site_id", LongType()), ("site_kind", StringType()), ("code", StringType()),
        ("name", StringType()), ("description", StringType()), ("is_active", BooleanType()),
    ),
    "work_orders": _struct(
        ("work_order_id", LongType()), ("entity_type", IntegerType()), ("entity_id", LongType()),
        ("status_id", IntegerType()), ("opened_at", TS), ("status_date", TS),
        ("description", StringType()),
        ("lines", ArrayType(_struct(("line_id", LongType()), ("item_code_id", LongType()),
                                    ("item_code", StringType()), ("work_code", StringType()),
                                    ("is_deleted", BooleanType())))),
    ),
    "labor_entries": _struct(
        ("entry_id", LongType()), ("time_card_id", LongType()), ("mechanic_id", LongType()),
        ("mechanic_first_name", StringType()), ("mechanic_last_name", StringType()),
        ("work_order_id", LongType()), ("item_code_id", LongType()), ("item_code", StringType()),
        ("work_date", TS), ("regular_hours", QTY), ("overtime_hours", QTY),
        ("double_time_hours", QTY), ("base_rate", MONEY), ("overtime_factor", QTY),
        ("double_time_factor", QTY), ("voided", BooleanType()),
    ),
    "part_issues": _struct(
        ("issue_id", LongType()), ("transaction_id", LongType()),
        ("transaction_issue_id", LongType()), ("work_order_id", LongType()),
        ("item_code_id", LongType()), ("part_id", LongType()), ("part_number", StringType()),
        ("part_name", StringType()), ("part_description", StringType()),
        ("part_deleted", BooleanType()), ("quantity", QTY), ("issued_at", TS),
        ("stock_location", StringType()), ("unit_price", MONEY),
        ("receipt_line_id", LongType()), ("receipt_id", LongType()),
        ("invoice_number", StringType()), ("reference_number", StringType()),
        ("received_qty", QTY), ("line_tax", MONEY), ("receipt_deleted", BooleanType()),
    ),
    "wh_loads": _struct(
        ("load_master_id", LongType()), ("load_id", StringType()), ("wh_id", StringType()),
        ("door_loc", StringType()), ("shipment_status", StringType()),
        ("shipment_status_date", TS), ("execution_status", StringType()),
        ("handling_units", ArrayType(_struct(("hu_id", StringType()), ("alt_hu_id", StringType())))),
    ),
    "wh_tran_log": _struct(
        ("tran_log_id", LongType()), ("tran_type", StringType()), ("wh_id", StringType()),
        ("hu_id", StringType()), ("item_number", StringType()), ("tran_qty", IntegerType()),
        ("employee_id", StringType()), ("location_id_2", StringType()),
        ("control_number_2", StringType()), ("end_tran_date", TS),
    ),
    "wh_items": _struct(
        ("item_number", StringType()), ("description", StringType()), ("length", QTY),
        ("width", QTY), ("height", QTY), ("unit_weight", QTY),
        ("freight_class_id", IntegerType()), ("stocked_in", ArrayType(StringType())),
    ),
}


def table_path(folder: str, name: str) -> str:
    """Where a table lives in a folder of Parquet tables (a file or a directory)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def arriving_files(folder: str, name: str) -> str:
    """A file pattern matching a table's files as they arrive in ``folder`` (for streaming reads)."""
    return f"{folder.rstrip('/')}/{name}*.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def latest_versions(transfers: DataFrame) -> DataFrame:
    """Keep each transfer's latest version: the row with the greatest ``modified_at``.

    Rows equal in (transfer_id, modified_at) are exact resends, so one of them
    is kept. The window partitions by transfer id, which has no hot values
    (a transfer has at most a handful of versions), so the shuffle is even.
    """
    w = Window.partitionBy("transfer_id").orderBy(F.col("modified_at").desc())
    return (transfers.withColumn("_version_rank", F.row_number().over(w))
            .filter(F.col("_version_rank") == 1).drop("_version_rank"))


def latest_versions_dated(transfers: DataFrame, start, end) -> DataFrame:
    """The latest version of each transfer whose latest version is dated from ``start`` to ``end``, both included.

    Equal to ``latest_versions`` filtered by date, but only versions dated in
    the period are read and shuffled whole. A correction can move a transfer out
    of the period, so of all other versions the id and ``modified_at`` are read.
    """
    begin, after = day(start).cast("timestamp_ntz"), F.date_add(day(end), 1).cast("timestamp_ntz")
    inside = (F.col("transfer_date") >= begin) & (F.col("transfer_date") < after)
    elsewhere = (transfers.filter(~F.coalesce(inside, F.lit(False)))
                 .groupBy("transfer_id").agg(F.max("modified_at").alias("_moved_at")))
    moved = F.col("_moved_at").isNotNull() & F.coalesce(F.col("modified_at") < F.col("_moved_at"), F.lit(True))
    return (latest_versions(transfers.filter(inside))
            .join(elsewhere, "transfer_id", "left").filter(~moved).drop("_moved_at"))


class FleetTables:
    """Lazy access to the tables of one folder, by attribute or by name.

    ``tables.fuel_transfers`` is the raw table; ``tables.transfers`` is the
    latest version of each transfer, which is what almost every report reads.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def in_schema(cls, spark: SparkSession, schema: str) -> "FleetTables":
        """Tables of a catalog's schema, such as ``lake.fleet``, with their declared columns and types."""
        present = {t.name for t in spark.catalog.listTables(schema)}
        return cls(spark, None, {name: spark.table(f"{schema}.{name}").to(declared)
                                 for name, declared in SCHEMAS.items() if name in present})

    @classmethod
    def of(cls, frames: dict[str, DataFrame]) -> "FleetTables":
        """Tables given as DataFrames, for example built in memory."""
        spark = next(iter(frames.values())).sparkSession
        return cls(spark, None, frames)

    def transfers_dated(self, start, end) -> DataFrame:
        """The latest version of each transfer dated in a period, both days included."""
        return latest_versions_dated(self["fuel_transfers"], start, end)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.folder is None:
                raise KeyError(name)
            self._cache[name] = load_table(self.spark, self.folder, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name == "transfers":
            return latest_versions(self["fuel_transfers"])
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)
