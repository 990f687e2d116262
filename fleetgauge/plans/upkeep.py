"""Costs of construction jobs, and what units ran since their last service."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions import month_start, ntz, whole_units_between
from fleetgauge.operators.fuel import burn_tank_transfers, with_transfer_cost
from fleetgauge.operators.repairs import JOB, UNIT
from fleetgauge.plans import defaults as D
from fleetgauge.sources import FleetTables


def job_cost_monthly(t: FleetTables) -> DataFrame:
    """Monthly fuel, parts and labor cost of each construction job.

    Fuel is what units took at the location named like the job's code; parts and labor are those of
    work orders raised against the job. Unknown costs add nothing. Sums are rounded once.
    """
    jobs = t.sites.filter((F.col("site_kind") == "JOB") & F.col("code").isNotNull())
    places = (t.sites.filter(F.col("site_kind") == "LOCATION").select(F.col("site_id").alias("location_id"), F.col("name").alias("job_code"))
              .join(jobs.select(F.col("code").alias("job_code")).distinct(), "job_code"))
    orders = (t.work_orders.filter(F.col("entity_type") == JOB)
              .join(jobs.select(F.col("site_id").alias("entity_id"), F.col("code").alias("job_code")), "entity_id")
              .select("work_order_id", "job_code"))

    def side(rows: DataFrame, when: str, **values) -> DataFrame:
        own = {name: values.get(name, F.lit(None)).cast("decimal(38,10)") for name in ("gallons", "fuel", "parts", "labor")}
        return rows.select("job_code", month_start(when).alias("month"), *[c.alias(name) for name, c in own.items()])

    fuel = with_transfer_cost(burn_tank_transfers(t.transfers, t.fuel_containers, fluids=None)).join(places, "location_id")
    tax = F.when(F.col("received_qty") > 0, F.col("quantity") * F.col("line_tax") / F.col("received_qty")).otherwise(0)
    issues = t.part_issues.filter(F.col("receipt_line_id").isNotNull()).join(orders, "work_order_id")
    hours = (F.col("regular_hours") + F.col("overtime_factor") * F.col("overtime_hours")
             + F.col("double_time_factor") * F.col("double_time_hours")).cast("decimal(18,4)")
    labor = t.labor_entries.filter(~F.col("voided")).join(orders, "work_order_id")
    rows = (side(fuel, "transfer_date", gallons=F.col("quantity"), fuel=F.col("cost"))
            .unionByName(side(issues, "issued_at", parts=F.col("quantity") * F.col("unit_price") + tax))
            .unionByName(side(labor, "work_date", labor=F.col("base_rate") * hours)))
    total = lambda name, scale: F.coalesce(F.sum(name), F.lit(0)).cast(f"decimal(38,{scale})")
    return (rows.groupBy("job_code", "month")
            .agg(total("gallons", 2).alias("gallons"), total("fuel", 4).alias("fuel_cost"),
                 total("parts", 4).alias("parts_cost"), total("labor", 4).alias("labor_cost"))
            .withColumn("total_cost", (F.col("fuel_cost") + F.col("parts_cost") + F.col("labor_cost")).cast("decimal(38,4)")))


def pm_usage_since_service(t: FleetTables, as_of, codes: Sequence[str] = ("PM-A", "PM-B")) -> DataFrame:
    """Days and metered usage of each active unit with a maintenance kit since its last maintenance order was closed.

    What is unknown is NULL: a unit that was never serviced keeps only its latest reading.
    """
    units = t.equipment.filter(~F.col("is_deleted") & (F.size("pm_parts") > 0)).select("equipment_id")
    wanted = [c.strip().upper() for c in codes]
    is_service = F.exists("lines", lambda x: ~x["is_deleted"] & F.upper(F.trim(x["item_code"])).isin(wanted))
    services = (t.work_orders.filter((F.col("status_id") == 2) & (F.col("entity_type") == UNIT)
                                     & (F.col("status_date") <= ntz(as_of)) & is_service)
                .groupBy(F.col("entity_id").alias("equipment_id")).agg(F.max("status_date").alias("last_service_at")))
    served = units.join(services, "equipment_id", "left")
    entry = F.struct("logged_at", "entry_id", "reading")
    readings = (t.unit_log.filter((F.col("entry_kind") == "METER") & (F.col("reading") != 0) & (F.col("logged_at") <= ntz(as_of)))
                .join(served, "equipment_id").groupBy("equipment_id")
                .agg(F.max(F.when(F.col("logged_at") <= F.col("last_service_at"), entry))["reading"].alias("service_reading"),
                     F.max(entry)["reading"].alias("latest_reading")))
    return (served.join(readings, "equipment_id", "left")
            .select("equipment_id", "last_service_at", whole_units_between("last_service_at", ntz(as_of), "day").alias("days"),
                    "service_reading", "latest_reading",
                    (F.col("latest_reading") - F.col("service_reading")).cast("decimal(13,2)").alias("usage")))


def job_cost_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    return job_cost_monthly(FleetTables(spark, folder))


def pm_usage_since_service_job(spark: SparkSession, folder: str) -> DataFrame:
    return pm_usage_since_service(FleetTables(spark, folder), D.AS_OF_TS)
