"""Warehouse reports: door-load audit, small-parcel eligibility and log analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions import decimal_text, month_start, norm_text, start_of, whole_units_between
from fleetgauge.operators.parts import parcel_checks
from fleetgauge.sources import FleetTables

# Transaction types of the warehouse log: a load scan and a small-parcel scan.
LOAD_SCAN = "322"
PARCEL_SCAN = "341"

# Small-parcel (SP) verdict texts of the eligibility report, for a girth limit
# of 129 inches, a weight limit of 150 pounds and freight class 1.
GIRTH_PASS = 'Under 129", can ship SP'
GIRTH_FAIL = 'Over 129", cannot ship SP'
WEIGHT_FAIL = "Over 150lbs cannot ship SP"
WEIGHT_PASS = "Under 150lbs can ship SP"
CLASS_PASS = "Product setup as SP"
CLASS_FAIL = "Product not setup SP"


def load_volume(t: FleetTables) -> DataFrame:
    """Pieces, volume (cubic inches) and weight (pounds) scanned onto each load, and the items to measure again.

    Every load scan of one of the load's handling units counts; a negative quantity takes items off.
    Items without a known size or weight add nothing to that sum and count in ``items_to_measure``.
    """
    units = (t.wh_loads.select("load_master_id", "wh_id", F.explode(F.array_distinct(F.transform("handling_units", lambda u: u["hu_id"])))
                               .alias("hu_id")))
    items = t.wh_items.select("item_number", (F.col("length") * F.col("width") * F.col("height")).alias("size"), "unit_weight")
    scans = (t.wh_tran_log.filter(F.col("tran_type") == "322").groupBy("wh_id", "hu_id", "item_number")
             .agg(F.sum("tran_qty").alias("pieces")).join(items, "item_number", "left"))
    unknown = F.when(F.col("size").isNull() | F.col("unit_weight").isNull(), F.col("item_number"))
    quantity = F.col("pieces").cast("decimal(18,0)")
    sums = (units.join(scans, ["wh_id", "hu_id"]).groupBy("load_master_id")
            .agg(F.sum("pieces").alias("pieces"), F.sum(quantity * F.col("size")).alias("volume"),
                 F.sum(quantity * F.col("unit_weight")).alias("weight"), F.count_distinct(unknown).alias("items_to_measure")))
    known = lambda name, kind: F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)
    return (t.wh_loads.select("load_master_id", "load_id", "wh_id").join(sums, "load_master_id", "left")
            .select("load_master_id", "load_id", "wh_id", known("pieces", "bigint"), known("volume", "decimal(38,6)"),
                    known("weight", "decimal(38,2)"), known("items_to_measure", "bigint")))


def load_volume_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_volume(FleetTables(spark, folder))


def _same_warehouse(col: str, warehouse: str):
    return norm_text(col) == F.lit(warehouse.rstrip().upper())


def virtual_load_audit(t: FleetTables, warehouse: str, door_suffix: str | None = None,
                       tran_type: str = LOAD_SCAN) -> DataFrame:
    """A warehouse's door loads with their handling units and every load-scan entry on them.

    Loads without units, and units without entries, are kept with NULLs. Log
    entries match the handling unit exactly, in any warehouse.
    """
    loads = t.wh_loads.filter(_same_warehouse("wh_id", warehouse)
                              & F.upper("load_id").contains("DOOR"))
    if door_suffix:
        loads = loads.filter(F.upper("load_id").endswith(door_suffix.upper()))
    units = loads.select("*", F.explode_outer("handling_units").alias("hu")) \
        .select("load_master_id", "load_id", "door_loc", "shipment_status", "shipment_status_date",
                "wh_id", "execution_status", F.col("hu.hu_id").alias("hu_id"),
                F.col("hu.alt_hu_id").alias("alt_hu_id"))
    log = t.wh_tran_log.filter(F.col("tran_type") == tran_type) \
        .select("tran_log_id", "employee_id", F.col("hu_id").alias("_hu"),
                F.col("end_tran_date").alias("date"))
    rows = units.join(log, units["hu_id"] == log["_hu"], "left")
    return (rows.select("load_master_id", "tran_log_id", "employee_id", "load_id", "hu_id",
                        "alt_hu_id", "date", "door_loc", "shipment_status", "shipment_status_date",
                        "wh_id", "execution_status")
            .orderBy(F.col("tran_log_id").asc_nulls_first(), F.col("employee_id").desc_nulls_last(),
                     F.col("hu_id").desc_nulls_last(), "load_master_id"))


def small_parcel_eligibility(t: FleetTables, warehouse: str, load_number: str,
                             tran_type: str = PARCEL_SCAN) -> DataFrame:
    """Parcel checks for the items scanned against one load in one warehouse.

    An item qualifies when a scan of that type names the load, the warehouse,
    and a handling unit of one of the warehouse's loads, and when the item
    has a unit of measure set up in that warehouse.
    """
    wh = warehouse.rstrip().upper()
    units = (t.wh_loads.filter(_same_warehouse("wh_id", warehouse))
             .select(F.explode("handling_units.hu_id").alias("hu_id")).distinct())
    scans = (t.wh_tran_log.filter((F.col("tran_type") == tran_type)
                                  & (F.col("control_number_2") == load_number)
                                  & _same_warehouse("wh_id", warehouse))
             .join(units, "hu_id", "left_semi").select("item_number").distinct())
    items = (t.wh_items.join(scans, "item_number", "left_semi")
             .filter(F.exists("stocked_in", lambda w: F.upper(F.rtrim(w)) == F.lit(wh))))
    checked = parcel_checks(items)
    girth_text = F.concat(F.coalesce(decimal_text("girth"), F.lit("")), F.lit('"'))
    return checked.select(
        "item_number", "length", "width", "height", girth_text.alias("girth_text"),
        F.when(F.col("girth_ok"), GIRTH_PASS).otherwise(GIRTH_FAIL).alias("girth_verdict"),
        "unit_weight",
        F.when(F.col("weight_ok"), WEIGHT_PASS).otherwise(WEIGHT_FAIL).alias("weight_verdict"),
        F.when(F.col("class_ok"), CLASS_PASS).otherwise(CLASS_FAIL).alias("freight_class_verdict"))


def item_parcel_checks(t: FleetTables, max_girth=129, weight_limit=150, parcel_class=1) -> DataFrame:
    """Girth, weight and class verdicts for every item of the item master."""
    return parcel_checks(t.wh_items, max_girth, weight_limit, parcel_class).select(
        "item_number", "girth", "girth_ok", "weight_ok", "class_ok", "eligible")


def wh_handling_unit_flow(t: FleetTables) -> DataFrame:
    """First and last event per handling unit and the minutes from load scan to parcel scan."""
    log = t.wh_tran_log.filter(F.col("hu_id").isNotNull() & F.col("end_tran_date").isNotNull())
    g = (log.groupBy("wh_id", "hu_id")
         .agg(F.count(F.lit(1)).alias("events"), F.min("end_tran_date").alias("first_event"),
              F.max("end_tran_date").alias("last_event"),
              F.min(F.when(F.col("tran_type") == LOAD_SCAN, F.col("end_tran_date"))).alias("first_load_scan"),
              F.min(F.when(F.col("tran_type") == PARCEL_SCAN, F.col("end_tran_date")))
              .alias("first_parcel_scan")))
    return g.withColumn("minutes_load_to_parcel",
                        whole_units_between(F.col("first_load_scan"), F.col("first_parcel_scan"), "minute"))


def wh_employee_hourly_throughput(t: FleetTables) -> DataFrame:
    """Log entries, quantity and distinct transaction types per employee and clock hour."""
    return (t.wh_tran_log.filter(F.col("end_tran_date").isNotNull())
            .groupBy("wh_id", "employee_id",
                     start_of("end_tran_date", 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("entries"), F.sum("tran_qty").cast("bigint").alias("quantity"),
                 F.count_distinct("tran_type").alias("tran_types")))


def wh_load_status_summary(t: FleetTables) -> DataFrame:
    """Loads, handling units, empty loads and door loads per warehouse, status and month."""
    units = F.when(F.col("handling_units").isNull(), F.lit(0)).otherwise(F.size("handling_units"))
    return (t.wh_loads.groupBy("wh_id", "shipment_status",
                               month_start("shipment_status_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("loads"), F.sum(units).cast("bigint").alias("handling_units"),
                 F.count(F.when(units == 0, 1)).alias("empty_loads"),
                 F.count(F.when(F.upper("load_id").contains("DOOR"), 1)).alias("door_loads")))


def busiest_warehouse(t: FleetTables) -> str | None:
    """The warehouse with the most loads (one scalar for the scheduled job)."""
    row = (t.wh_loads.groupBy("wh_id").count()
           .orderBy(F.col("count").desc(), "wh_id").first())
    return row["wh_id"] if row else None


def busiest_parcel_load(t: FleetTables, warehouse: str) -> str | None:
    """The load number with the most parcel scans in a warehouse (one scalar)."""
    row = (t.wh_tran_log.filter((F.col("tran_type") == PARCEL_SCAN)
                                & _same_warehouse("wh_id", warehouse)
                                & F.col("control_number_2").isNotNull())
           .groupBy("control_number_2").count()
           .orderBy(F.col("count").desc(), "control_number_2").first())
    return row["control_number_2"] if row else None


def virtual_load_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    t = FleetTables(spark, folder)
    return virtual_load_audit(t, busiest_warehouse(t) or "")


def small_parcel_eligibility_job(spark: SparkSession, folder: str) -> DataFrame:
    t = FleetTables(spark, folder)
    wh = busiest_warehouse(t) or ""
    return small_parcel_eligibility(t, wh, busiest_parcel_load(t, wh) or "")


def parcel_checks_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_parcel_checks(FleetTables(spark, folder))


def wh_handling_unit_flow_job(spark: SparkSession, folder: str) -> DataFrame:
    return wh_handling_unit_flow(FleetTables(spark, folder))


def wh_employee_hourly_throughput_job(spark: SparkSession, folder: str) -> DataFrame:
    return wh_employee_hourly_throughput(FleetTables(spark, folder))


def wh_load_status_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return wh_load_status_summary(FleetTables(spark, folder))
