"""Equipment reports: roster, custom fields, labels, stale meters, locations and idle units."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions import (cut, day, ntz, decimal_text, description_first_label, long_label,
                                  short_label, start_of, whole_units_between)
from fleetgauge.operators.fields import (STANDARD_FIELDS, custom_field_lookup, field_values,
                                         operator_assignment, shown_operators)
from fleetgauge.operators.fuel import last_seen
from fleetgauge.plans import defaults as D
from fleetgauge.sources import FleetTables


def equipment_label(t: FleetTables) -> DataFrame:
    """The three display labels of every unit: short, long and description-first."""
    return t.equipment.select("equipment_id", short_label().alias("short"),
                              long_label().alias("long"),
                              description_first_label().alias("description_first"))


def equipment_custom_fields(t: FleetTables, names: Sequence[str] = tuple(STANDARD_FIELDS)) -> DataFrame:
    """Every unit with one column per named custom field, all value combinations kept."""
    return custom_field_lookup(t.equipment.select("equipment_id"), t.equipment_fields, names)


def equipment_roster(t: FleetTables, code_from: str = "0900", code_to: str = "9999") -> DataFrame:
    """Active units in a code range with serial, transmission, operator and meters.

    The serial falls back to the VIN when blank; the current and life meters
    fall back to true miles when the hour meter reads 0. Each combination of
    a unit's Operator and Transmission values gives a row.
    """
    units = t.equipment.filter(~F.col("is_deleted")
                               & F.col("accounting_code").between(code_from, code_to))
    units = units.join(field_values(t.equipment_fields, "Transmission"), "equipment_id", "left")
    units = units.join(shown_operators(t.equipment_fields), "equipment_id", "left")
    serial = F.when(F.col("serial_no").isNull() | (F.rtrim("serial_no") == ""), F.col("vin")) \
        .otherwise(F.col("serial_no"))
    current = F.when(F.col("meter_hours") == 0, F.col("odometer_true_miles")) \
        .otherwise(F.col("meter_hours"))
    life = F.when(F.col("meter_true_hours") == 0, F.col("odometer_true_miles")) \
        .otherwise(F.col("meter_true_hours"))
    return (units.orderBy("name", "equipment_id", "operator", "transmission")
            .select("equipment_id", F.col("accounting_code").alias("vehicle"),
                    F.col("model_year").alias("year"), "description", "make", "model",
                    serial.alias("serial_number"), F.col("engine_make").alias("engine"),
                    "transmission", "operator", current.alias("current_meter"),
                    life.alias("life_meter")))


def stale_meter_readings(t: FleetTables, as_of, months: int = 3) -> DataFrame:
    """Active fuelled units whose latest meter or odometer reading is ``months`` old or more.

    A unit counts through a container it owns: a burn tank while its true
    hours are positive, or any active container while its true miles are
    positive. Readings are grouped per unit code and description label; the
    latest reading time is rounded to the minute, and a group with no reading
    time at all counts as stale.
    """
    units = t.equipment.filter(~F.col("is_deleted"))
    tanks = t.fuel_containers.select("equipment_uid", "is_burn_tank",
                                     F.col("is_deleted").alias("tank_deleted"))
    qualifies = ((F.col("is_burn_tank") & (F.col("meter_true_hours") > 0))
                 | ((F.col("odometer_true_miles") > 0) & ~F.col("tank_deleted")))
    owners = units.join(tanks, "equipment_uid").filter(qualifies).select("equipment_id").distinct()
    rows = units.join(owners, "equipment_id", "left_semi")
    minute = start_of(F.greatest("meter_reading_at", "odometer_reading_at") + F.expr("INTERVAL 30 SECONDS"), 60)
    grouped = (rows.groupBy(F.col("accounting_code").alias("vehicle"),
                            description_first_label().alias("description"))
               .agg(F.max(F.greatest("meter_true_hours", "odometer_true_miles")).alias("reading"),
                    F.max(minute).alias("last_reading_date")))
    limit = ntz(as_of) - F.expr(f"INTERVAL {int(months)} MONTHS")
    return (grouped.filter(F.col("last_reading_date").isNull() | (F.col("last_reading_date") <= limit))
            .select("vehicle", "description",
                    decimal_text(F.nullif("reading", F.lit(0))).alias("reading"),
                    "last_reading_date")
            .orderBy("vehicle", "description"))


def equipment_location_history(t: FleetTables, cutoff, code_from: str = "1400",
                               code_to: str = "9552",
                               job_codes: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Last fuelling date per unit and location up to a cutoff, with the matching job.

    Units in the code range (deleted ones included) that have meter entries.
    Locations are LOCATION sites; the job is the JOB site whose code equals
    the location's name. ``job_codes`` (a list of names, or a DataFrame with a
    ``name`` column) limits the locations by exact name.
    """
    metered = t.unit_log.filter(F.col("entry_kind") == "METER").select("equipment_id").distinct()
    units = (t.equipment.filter(F.col("accounting_code").between(code_from, code_to))
             .join(metered, "equipment_id", "left_semi")
             .select("equipment_uid", F.col("accounting_code").alias("vehicle"),
                     long_label().alias("vehicle_description")))
    tanks = t.fuel_containers.select(F.col("container_id").alias("destination_container_id"),
                                     "equipment_uid")
    sites = t.sites
    locations = sites.filter(F.col("site_kind") == "LOCATION") \
        .select(F.col("site_id").alias("location_id"), F.col("name").alias("location"))
    if isinstance(job_codes, DataFrame):
        locations = locations.join(job_codes.select(F.col("name").alias("location")),
                                   "location", "left_semi")
    elif job_codes is not None:
        locations = locations.filter(F.col("location").isin(list(job_codes)))
    jobs = sites.filter(F.col("site_kind") == "JOB") \
        .select(F.col("code").alias("location"), F.col("description").alias("job_description")).distinct()
    fuellings = (t.transfers.filter(F.to_date("transfer_date") <= day(cutoff))
                 .select("destination_container_id", "location_id", "transfer_date")
                 .join(tanks, "destination_container_id")
                 .join(units, "equipment_uid")
                 .join(locations, "location_id"))
    latest = last_seen(fuellings, ["vehicle", "vehicle_description", "location"],
                       "transfer_date", cutoff)
    return (latest.join(jobs, "location", "left")
            .select("vehicle", "vehicle_description", F.col("last_date").alias("date"),
                    "location", "job_description")
            .orderBy("vehicle", "date", "location", "job_description"))


def unlicensed_equipment_locations(t: FleetTables) -> DataFrame:
    """Active owned units without a license, with their assigned job and location.

    Rows are distinct after the description is cut to 80 characters.
    """
    units = t.equipment.filter(~F.col("is_deleted") & (F.col("is_rental") == F.lit(False))
                               & (F.col("licenses").isNull() | (F.size("licenses") == 0)))
    jobs = t.sites.select(F.col("site_id").alias("job_id"), F.col("code").alias("job"),
                          F.col("description").alias("job_description"))
    places = t.sites.select(F.col("site_id").alias("location_id"), F.col("name").alias("location"))
    return (units.join(jobs, "job_id", "left").join(places, "location_id", "left")
            .select(F.col("accounting_code").alias("vehicle"), F.col("model_year").alias("year"),
                    "make", "model", cut("description", 80).alias("description"),
                    "job", "job_description", "location")
            .distinct()
            .orderBy("vehicle", "year", "make", "model", "description", "job", "location"))


def last_fuel_site(t: FleetTables, cutoff) -> DataFrame:
    """Latest fuelling date and number of fuellings per unit and site up to a cutoff."""
    tanks = t.fuel_containers.filter(F.col("equipment_uid").isNotNull()) \
        .select(F.col("container_id").alias("destination_container_id"), "equipment_uid")
    rows = (t.transfers.filter(F.col("location_id").isNotNull())
            .join(tanks, "destination_container_id"))
    return (last_seen(rows, ["equipment_uid", "location_id"], "transfer_date", cutoff)
            .select("equipment_uid", "location_id", "last_date",
                    F.col("events").cast("bigint").alias("fuellings")))


def active_code_conflicts(t: FleetTables) -> DataFrame:
    """Unit codes held by two or more active units, with their ids and deleted namesakes."""
    units = t.equipment.filter(F.col("accounting_code").isNotNull())
    active = ~F.col("is_deleted")
    return (units.groupBy("accounting_code")
            .agg(F.count(F.when(active, 1)).alias("active_units"),
                 F.array_sort(F.collect_list(F.when(active, F.col("equipment_id"))))
                 .alias("equipment_ids"),
                 F.count(F.when(~active, 1)).alias("deleted_units"))
            .filter(F.col("active_units") >= 2)
            .select("accounting_code", F.col("active_units").cast("bigint"), "equipment_ids",
                    F.col("deleted_units").cast("bigint")))


def idle_units(t: FleetTables, as_of, days: int = 60) -> DataFrame:
    """Active units with no fuelling and no log entry in the ``days`` before ``as_of``."""
    as_of_ts = ntz(as_of)
    tanks = t.fuel_containers.filter(F.col("equipment_uid").isNotNull()) \
        .select(F.col("container_id").alias("destination_container_id"), "equipment_uid")
    fuel = (t.transfers.filter(F.col("transfer_date") <= as_of_ts)
            .join(tanks, "destination_container_id")
            .groupBy("equipment_uid").agg(F.max("transfer_date").alias("last_fuel_at")))
    logs = (t.unit_log.filter(F.col("logged_at") <= as_of_ts)
            .groupBy("equipment_id").agg(F.max("logged_at").alias("last_log_at")))
    units = (t.equipment.filter(~F.col("is_deleted"))
             .select("equipment_id", "equipment_uid", "accounting_code")
             .join(fuel, "equipment_uid", "left").join(logs, "equipment_id", "left")
             .withColumn("last_seen", F.greatest("last_fuel_at", "last_log_at")))
    limit = as_of_ts - F.expr(f"INTERVAL {int(days) * 24} HOURS")
    return (units.filter(F.col("last_seen").isNull() | (F.col("last_seen") < limit))
            .select("equipment_id", "accounting_code", "last_fuel_at", "last_log_at",
                    whole_units_between(F.col("last_seen"), as_of_ts, "day").alias("days_idle")))


def equipment_label_job(spark: SparkSession, folder: str) -> DataFrame:
    return equipment_label(FleetTables(spark, folder))


def equipment_custom_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    return equipment_custom_fields(FleetTables(spark, folder))


def operator_assignment_job(spark: SparkSession, folder: str) -> DataFrame:
    t = FleetTables(spark, folder)
    return operator_assignment(t.equipment, t.equipment_fields)


def equipment_roster_job(spark: SparkSession, folder: str) -> DataFrame:
    return equipment_roster(FleetTables(spark, folder), D.CODE_FROM, D.CODE_TO)


def stale_meter_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    return stale_meter_readings(FleetTables(spark, folder), D.AS_OF_TS)


def equipment_location_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return equipment_location_history(FleetTables(spark, folder), D.LOCATION_CUTOFF,
                                      D.LOCATION_CODE_FROM, D.LOCATION_CODE_TO)


def job_location_names(t: FleetTables) -> DataFrame:
    """Names of locations that are also job codes: the site list the scheduled job uses."""
    jobs = t.sites.filter(F.col("site_kind") == "JOB").select(F.col("code").alias("name"))
    return (t.sites.filter(F.col("site_kind") == "LOCATION").select("name")
            .join(jobs, "name", "left_semi").distinct())


def equipment_location_history_for_jobs_job(spark: SparkSession, folder: str) -> DataFrame:
    """The location history limited to locations named like a job code: the regulated-site list."""
    t = FleetTables(spark, folder)
    return equipment_location_history(t, D.LOCATION_CUTOFF, D.LOCATION_CODE_FROM,
                                      D.LOCATION_CODE_TO, job_codes=job_location_names(t))


def unlicensed_equipment_locations_job(spark: SparkSession, folder: str) -> DataFrame:
    return unlicensed_equipment_locations(FleetTables(spark, folder))


def last_fuel_site_job(spark: SparkSession, folder: str) -> DataFrame:
    return last_fuel_site(FleetTables(spark, folder), D.AS_OF)


def active_code_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return active_code_conflicts(FleetTables(spark, folder))


def idle_units_job(spark: SparkSession, folder: str) -> DataFrame:
    return idle_units(FleetTables(spark, folder), D.AS_OF_TS)
