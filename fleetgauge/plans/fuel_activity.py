"""Fuel activity and data-quality queries over the transfer ledger.

Costs, flows, balances, efficiency trends, duplicate detection, late arrivals
and approximate dashboards. Per-transfer work (costing layers, checking rules)
stays inside the row with array functions; per-key ordered work goes through
``sequence_scan``, which spreads busy tanks and units over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions import epoch_micros, month_start, whole_units_between
from fleetgauge.operators.fuel import (USAGE_FLUIDS, burn_tank_transfers, container_legs, daily_flow,
                                       date_grid, fuel_rules, qualifying_fuel_lines, rule_exceptions,
                                       transfer_layer_cost, with_transfer_cost)
from fleetgauge.operators.meter import meter_delta
from fleetgauge.operators.sequence import in_ranges, scan_ranges, sequence_scan
from fleetgauge.session import written
from fleetgauge.sources import FleetTables


def _owned_tanks(t: FleetTables) -> DataFrame:
    return (t.fuel_containers.filter(F.col("equipment_uid").isNotNull())
            .select(F.col("container_id").alias("destination_container_id"), "equipment_uid"))


def unit_log_meter_delta(t: FleetTables) -> DataFrame:
    """Increments of the unit log's METER readings per unit, ordered by reading value."""
    meters = t.unit_log.filter(F.col("entry_kind") == "METER") \
        .select("entry_id", "equipment_id", "logged_at", "reading")
    out = meter_delta(meters, ["equipment_id"], "reading", order=["logged_at", "entry_id"])
    return out.select("entry_id", "equipment_id", "logged_at", "reading", "previous_reading",
                      F.col("delta").cast("decimal(13,2)"))


def tank_date_grid(t: FleetTables) -> DataFrame:
    """Every active tank with every date on which any transfer happened."""
    tanks = t.fuel_containers.filter(~F.col("is_deleted")).select("container_id")
    return date_grid(tanks, t.transfers)


def fuel_rule_exceptions(t: FleetTables) -> DataFrame:
    """One labelled row per fuel-transfer rule a transfer breaks, over all history."""
    caps = t.fuel_containers.select(F.col("container_id").alias("destination_container_id"), "capacity")
    rows = t.transfers.join(caps, "destination_container_id", "left")
    return rule_exceptions(rows, fuel_rules()).select("transfer_id", "problem", "transfer_date",
                                                      "quantity", "capacity")


def unit_daily_fuel(t: FleetTables) -> DataFrame:
    """Daily fuellings, gallons, known cost and fuelers per unit, into its burn tanks."""
    rows = with_transfer_cost(burn_tank_transfers(t.transfers, t.fuel_containers, fluids=None))
    return (rows.groupBy("equipment_uid", F.to_date("transfer_date").alias("date"))
            .agg(F.count(F.lit(1)).alias("fuellings"),
                 F.sum("quantity").cast("decimal(38,2)").alias("gallons"),
                 F.sum("cost").cast("decimal(38,6)").alias("cost"),
                 F.count("cost").alias("costed"),
                 F.count_distinct("employee_id").alias("fuelers")))


def tank_running_balance(t: FleetTables) -> DataFrame:
    """Book balance of each supply tank after every transfer in or out of it.

    The change is +quantity into the tank, -quantity out of it, 0 for a
    transfer from the tank into itself; the balance is the running sum in
    (transfer_date, transfer_id) order.
    """
    supply = t.fuel_containers.filter(~F.col("is_burn_tank")).select("container_id")
    legs = (container_legs(t.transfers).join(supply, "container_id", "left_semi")
            .withColumn("signed", F.when(F.col("side") == "in", F.col("quantity"))
                        .otherwise(-F.col("quantity")))
            .groupBy("container_id", "transfer_id", "transfer_date")
            .agg(F.sum("signed").cast("decimal(38,2)").alias("change")))
    out = sequence_scan(legs, ["container_id"], ["transfer_date", "transfer_id"], sum_cols=["change"])
    return out.select("container_id", "transfer_id", "transfer_date", "change",
                      F.col("running_change").cast("decimal(38,2)").alias("balance"))


def fuel_cost_by_site_month(t: FleetTables) -> DataFrame:
    """Fuellings, gallons, cost and distinct units per site and month."""
    sites = t.sites.select(F.col("site_id").alias("location_id"), F.col("name").alias("site"))
    rows = (with_transfer_cost(burn_tank_transfers(t.transfers, t.fuel_containers, fluids=None))
            .join(sites, "location_id", "left"))
    return (rows.groupBy("location_id", "site", month_start("transfer_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("fuellings"),
                 F.sum("quantity").cast("decimal(38,2)").alias("gallons"),
                 F.sum("cost").cast("decimal(38,6)").alias("cost"),
                 F.count_distinct("equipment_uid").alias("units")))


def unit_monthly_efficiency(t: FleetTables) -> DataFrame:
    """Miles per gallon per on-road unit and month from the odometer span and gallons."""
    rows = burn_tank_transfers(t.transfers, t.fuel_containers, fluids=USAGE_FLUIDS)
    usable = (F.col("odometer_reading").isNotNull() & (F.col("odometer_reading") != 0)
              & F.col("odometer_reading_status").isin(0, 1))
    reading = F.when(usable, F.col("odometer_reading"))
    g = (rows.groupBy("equipment_uid", month_start("transfer_date").alias("month"))
         .agg(F.sum("quantity").cast("decimal(38,2)").alias("gallons"),
              F.count(reading).alias("readings"),
              (F.max(reading) - F.min(reading)).alias("span")))
    miles = F.when(F.col("readings") >= 2, F.col("span")).cast("decimal(13,2)")
    return g.select("equipment_uid", "month", "gallons", "readings", miles.alias("miles"),
                    F.when(F.col("gallons") > 0, miles.cast("double") / F.col("gallons").cast("double"))
                    .alias("mpg"))


def meter_rollback_detection(t: FleetTables) -> DataFrame:
    """Fuelling meter readings lower than the unit's previous reading in time."""
    rows = burn_tank_transfers(t.transfers, t.fuel_containers, fluids=None, types=None)
    meters = F.array(F.struct(F.lit("odometer").alias("meter"), F.col("odometer_reading").alias("reading")),
                     F.struct(F.lit("hours").alias("meter"), F.col("meter_reading").alias("reading")))
    readings = (rows.select("equipment_uid", "transfer_id", "transfer_date", F.explode(meters).alias("m"))
                .select("equipment_uid", "transfer_id", "transfer_date", "m.meter", "m.reading")
                .filter(F.col("reading").isNotNull() & (F.col("reading") != 0)))
    out = sequence_scan(readings, ["equipment_uid", "meter"], ["transfer_date", "transfer_id"],
                        lag_cols=["reading"])
    return (out.filter(F.col("reading") < F.col("previous_reading"))
            .select("equipment_uid", "meter", "transfer_id", "transfer_date", "reading",
                    "previous_reading",
                    (F.col("previous_reading") - F.col("reading")).cast("decimal(13,2)").alias("drop")))


def fuel_price_trend(t: FleetTables) -> DataFrame:
    """Monthly quantity-weighted purchase cost per gallon per fluid, from bulk purchases."""
    layers = (t.transfers.filter(F.col("transfer_type") == 2)
              .select(F.upper(F.rtrim("fluid_code")).alias("fluid"),
                      month_start("transfer_date").alias("month"), F.explode("layers").alias("l")))
    g = (layers.groupBy("fluid", "month")
         .agg(F.sum("l.quantity").cast("decimal(38,2)").alias("gallons"),
              F.sum(F.col("l.unit_cost") * F.col("l.quantity")).cast("decimal(38,6)").alias("cost")))
    return g.withColumn("cost_per_gallon", F.when(F.col("gallons") != 0,
                                                  F.col("cost").cast("double") / F.col("gallons").cast("double")))


def approx_distinct_units_per_site(t: FleetTables, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct units fuelled per site and month (HyperLogLog++ sketches).

    Sketches merge map-side, so the count costs no shuffle of unit ids; the
    default 1% relative standard deviation keeps every value well inside 5%.
    """
    rows = t.transfers.join(_owned_tanks(t), "destination_container_id")
    return (rows.groupBy("location_id", month_start("transfer_date").alias("month"))
            .agg(F.approx_count_distinct("equipment_uid", relative_error).alias("units")))


def approx_fuel_quantiles(t: FleetTables, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of gallons per fluid and transfer type."""
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy)
    g = (t.transfers.groupBy("fluid_code", "transfer_type")
         .agg(F.count(F.lit(1)).alias("transfers"), q.alias("q")))
    return g.select("fluid_code", "transfer_type", "transfers",
                    F.col("q")[0].cast("decimal(12,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(12,2)").alias("p90"),
                    F.col("q")[2].cast("decimal(12,2)").alias("p99"))


def approx_hot_units(t: FleetTables, min_share: float = 0.01) -> DataFrame:
    """Containers receiving at least ``min_share`` of all raw transfer rows.

    Counts are exact (map-side combined, one row per container shuffled), so
    the listed shares are exact too; the total row count is one scalar.
    """
    raw = t.fuel_transfers
    total = raw.count()
    counts = raw.groupBy("destination_container_id").agg(F.count(F.lit(1)).alias("transfers"))
    return (counts.withColumn("share", F.col("transfers") / F.lit(float(max(total, 1))))
            .filter(F.col("share") >= min_share))


def duplicate_fuel_transfers(t: FleetTables, minutes: int = 10) -> DataFrame:
    """Pairs of different transfers into the same tank, same quantity, at most ``minutes`` apart.

    Each transfer looks back over those of the same tank and quantity. Time is cut into spans, so that
    a busy tank is spread over many tasks; a transfer shortly before the end of a span is in the next
    one too, where later transfers find it.
    """
    width = int(minutes) * 60_000_000
    span = lambda micros: F.floor(micros / (100 * width))
    at = F.col("_micros")
    rows = (t.transfers.select("transfer_id", "destination_container_id", "quantity", epoch_micros("transfer_date").alias("_micros"))
            .dropna(subset=["transfer_id", "destination_container_id", "quantity"])
            .withColumn("_span", F.explode(F.sequence(span(at), span(at + width)))))
    recent = Window.partitionBy("destination_container_id", "quantity", "_span").orderBy("_micros").rangeBetween(-width, Window.currentRow)
    this, other = F.struct("_micros", "transfer_id"), F.col("_other")
    return (rows.withColumn("_recent", F.collect_list(this).over(recent))
            .filter(F.col("_span") == span(at))
            .withColumn("_other", F.explode("_recent")).filter(other < this)
            .select("destination_container_id", F.least("transfer_id", other["transfer_id"]).alias("transfer_id_a"),
                    F.greatest("transfer_id", other["transfer_id"]).alias("transfer_id_b"), "quantity",
                    ((at - other["_micros"]) / F.lit(1_000_000)).cast("bigint").alias("seconds_apart")))


def fuel_transfer_late_arrivals(t: FleetTables, days: int = 3) -> DataFrame:
    """Transfer versions written more than ``days`` days after the fuelling, and how late."""
    from pyspark.sql import Window
    versions = (t.fuel_transfers.select("transfer_id", "modified_at", "transfer_date")
                .dropDuplicates(["transfer_id", "modified_at"]))
    first = F.min("modified_at").over(Window.partitionBy("transfer_id"))
    late = F.col("modified_at") > F.col("transfer_date") + F.expr(f"INTERVAL {int(days) * 24} HOURS")
    return (versions.withColumn("is_correction", F.col("modified_at") > first)
            .filter(late)
            .select("transfer_id", "modified_at", "transfer_date",
                    whole_units_between(F.col("transfer_date"), F.col("modified_at"), "hour")
                    .alias("hours_late"), "is_correction"))


def fueler_daily_activity(t: FleetTables) -> DataFrame:
    """Transfers, gallons, units served and working span per fueler and day."""
    rows = (t.transfers.filter(F.col("employee_id").isNotNull())
            .join(_owned_tanks(t), "destination_container_id", "left"))
    return (rows.groupBy("employee_id", F.to_date("transfer_date").alias("date"))
            .agg(F.count(F.lit(1)).alias("transfers"),
                 F.sum("quantity").cast("decimal(38,2)").alias("gallons"),
                 F.count_distinct("equipment_uid").alias("units"),
                 F.min("transfer_date").alias("first_at"), F.max("transfer_date").alias("last_at")))


#: References between fleet tables that ``orphan_references`` checks.
RELATIONS = ["field_entity", "tank_owner", "transfer_destination", "transfer_source", "transfer_site", "log_unit", "order_entity",
             "labor_order", "issue_order"]


def orphan_references(t: FleetTables) -> DataFrame:
    """Per relation between fleet tables, how many references point to nothing.

    All relations run as one plan: references are tagged with their relation
    and pre-aggregated to one row per (relation, value) before the single
    join with the likewise tagged target keys, so a value referenced by a
    third of all rows still travels as one row.
    """
    eq, tanks, sites = t.equipment, t.fuel_containers, t.sites
    transfers = t.transfers

    def tagged(df, relation, col):
        return df.select(F.lit(relation).alias("relation"), F.col(col).cast("string").alias("ref"))

    order_ref = F.concat_ws(":", F.col("entity_type").cast("string"), F.col("entity_id").cast("string"))
    transfer_refs = transfers.select(F.explode(F.array(
        F.struct(F.lit("transfer_destination").alias("relation"), F.col("destination_container_id").alias("ref")),
        F.struct(F.lit("transfer_source").alias("relation"), F.col("source_container_id").alias("ref")),
        F.struct(F.lit("transfer_site").alias("relation"), F.col("location_id").cast("string").alias("ref")))
    ).alias("r")).select("r.relation", "r.ref")
    refs = (tagged(t.equipment_fields, "field_entity", "entity_id")
            .unionByName(tagged(tanks, "tank_owner", "equipment_uid"))
            .unionByName(transfer_refs)
            .unionByName(tagged(t.unit_log, "log_unit", "equipment_id"))
            .unionByName(t.work_orders.filter(F.col("entity_id").isNotNull())
                         .select(F.lit("order_entity").alias("relation"),
                                 F.when(F.col("entity_type").isNotNull(), order_ref).alias("ref")))
            .unionByName(tagged(t.labor_entries, "labor_order", "work_order_id"))
            .unionByName(tagged(t.part_issues.filter(F.col("work_order_id") > 0), "issue_order", "work_order_id")))
    counted = refs.filter(F.col("ref").isNotNull() | (F.col("relation") == "order_entity")) \
        .groupBy("relation", "ref").agg(F.count(F.lit(1)).alias("n"))
    unit_ids, orders = eq.select(F.col("equipment_id").cast("string").alias("ref")), \
        t.work_orders.select(F.col("work_order_id").cast("string").alias("ref"))
    targets = (unit_ids.select(F.lit("field_entity").alias("relation"), "ref")
               .unionByName(eq.select(F.lit("tank_owner").alias("relation"), F.col("equipment_uid").alias("ref")))
               .unionByName(tanks.select(F.lit("transfer_destination").alias("relation"),
                                         F.col("container_id").alias("ref")))
               .unionByName(tanks.select(F.lit("transfer_source").alias("relation"), F.col("container_id").alias("ref")))
               .unionByName(sites.select(F.lit("transfer_site").alias("relation"),
                                         F.col("site_id").cast("string").alias("ref")))
               .unionByName(unit_ids.select(F.lit("log_unit").alias("relation"), "ref"))
               .unionByName(eq.select(F.lit("order_entity").alias("relation"),
                                      F.concat(F.lit("0:"), F.col("equipment_id").cast("string")).alias("ref")))
               .unionByName(sites.filter(F.col("site_kind") == "JOB").select(
                   F.lit("order_entity").alias("relation"), F.concat(F.lit("1:"), F.col("site_id").cast("string")).alias("ref")))
               .unionByName(sites.filter(F.col("site_kind") == "SHOP").select(
                   F.lit("order_entity").alias("relation"), F.concat(F.lit("2:"), F.col("site_id").cast("string")).alias("ref")))
               .unionByName(orders.select(F.lit("labor_order").alias("relation"), "ref"))
               .unionByName(orders.select(F.lit("issue_order").alias("relation"), "ref"))
               .filter(F.col("ref").isNotNull()).distinct().withColumn("_hit", F.lit(True)))
    found = (counted.join(targets, ["relation", "ref"], "left")
             .groupBy("relation").agg(F.sum("n").alias("references"), F.sum(F.when(F.col("_hit").isNull(), F.col("n"))).alias("orphans")))
    none = F.lit(0).cast("bigint")
    return (t.spark.createDataFrame([(r,) for r in RELATIONS], "relation string").join(found, "relation", "left")
            .select("relation", F.coalesce("references", none).alias("references"), F.coalesce("orphans", none).alias("orphans")))


def fuel_data_quality_summary(t: FleetTables, late_hours: int = 72) -> DataFrame:
    """Monthly data-quality counts for the raw transfer feed."""
    raw = t.fuel_transfers.withColumn("month", month_start("transfer_date"))
    per_raw = raw.groupBy("month").agg(F.count(F.lit(1)).alias("rows"),
                                       F.count_distinct("transfer_id").alias("transfers"))
    # Rows equal in (transfer_id, modified_at) are copies of one another, so the
    # distinct full rows are the distinct rows of this narrow projection: the
    # wide layer arrays never enter the shuffle.
    distinct_rows = raw.select("month", "transfer_id", "modified_at", "transfer_date", "quantity",
                               "meter_reading", "odometer_reading", "meter_reading_status",
                               "odometer_reading_status").distinct()
    bad = (F.col("meter_reading_status") >= 2) | (F.col("odometer_reading_status") >= 2)
    no_reading = ((F.col("meter_reading").isNull() | (F.col("meter_reading") == 0))
                  & (F.col("odometer_reading").isNull() | (F.col("odometer_reading") == 0)))
    late = F.col("modified_at") > F.col("transfer_date") + F.expr(f"INTERVAL {int(late_hours)} HOURS")
    per_distinct = distinct_rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("quantity") == 0, 1)).alias("zero_quantity"),
        F.count(F.when(F.col("quantity") < 0, 1)).alias("negative_quantity"),
        F.count(F.when(bad, 1)).alias("bad_status"),
        F.count(F.when(no_reading, 1)).alias("no_reading"),
        F.count(F.when(late, 1)).alias("late"))
    corrected = (raw.select("month", "transfer_id", "modified_at").distinct()
                 .groupBy("month", "transfer_id").count().filter(F.col("count") >= 2)
                 .groupBy("month").agg(F.count(F.lit(1)).alias("corrected")))
    return (per_raw.join(per_distinct, "month").join(corrected, "month", "left")
            .select("month", "rows", "transfers",
                    (F.col("rows") - F.col("distinct_rows")).alias("resends"),
                    F.coalesce(F.col("corrected"), F.lit(0)).cast("bigint").alias("corrected"),
                    "zero_quantity", "negative_quantity", "bad_status", "no_reading", "late"))


def unit_site_stays(t: FleetTables) -> DataFrame:
    """Runs of consecutive fuellings of a unit at the same location."""
    rows = (t.transfers.filter(F.col("location_id").isNotNull())
            .join(_owned_tanks(t), "destination_container_id")
            .select("equipment_uid", "transfer_id", "transfer_date", "location_id"))
    order = ["transfer_date", "transfer_id"]
    moved = F.col("previous_location_id").isNull() | (F.col("previous_location_id") != F.col("location_id"))
    flagged = (scan_ranges(in_ranges(rows, ["equipment_uid"], order), ["equipment_uid"], order, lag_cols=["location_id"])
               .withColumn("new_stay", F.when(moved, 1).otherwise(0)).drop("is_first", "previous_location_id"))
    numbered = scan_ranges(written(flagged, "stays"), ["equipment_uid"], order, sum_cols=["new_stay"])
    return (numbered.groupBy("equipment_uid", F.col("running_new_stay").cast("bigint").alias("stay_number"))
            .agg(F.first("location_id").alias("location_id"), F.min("transfer_date").alias("stay_start"),
                 F.max("transfer_date").alias("stay_end"), F.count(F.lit(1)).alias("fuellings")))


# Pattern of a tank stick note, such as "stick 30 in": the depth in inches.
STICK_NOTE = r"(?i)stick\s+([0-9]+(?:\.[0-9]+)?)\s*in"


def tank_stick_readings(t: FleetTables) -> DataFrame:
    """Tank stick depths from the unit log beside each supply tank's book balance at that moment.

    A TANK STICK task whose note reads like ``stick 30 in`` measures the
    supply tanks of the logging unit. The book balance is the running sum of
    the tank's transfers up to and including the stick time, found by merging
    the stick events into the tank's ordered transfer sequence (transfers at
    the same instant count first), so no range join is needed and a busy tank
    is split like any other ordered scan.
    """
    supply = (t.fuel_containers.filter(~F.col("is_burn_tank"))
              .select("container_id", "equipment_uid"))
    sticks = (t.unit_log.filter((F.col("entry_kind") == "TASK") & (F.upper(F.trim("task_name")) == "TANK STICK"))
              .withColumn("stick_inches", F.regexp_extract("notes", STICK_NOTE, 1))
              .filter(F.col("stick_inches") != "")
              .join(t.equipment.select("equipment_id", "equipment_uid"), "equipment_id")
              .join(supply, "equipment_uid")
              .select("container_id", F.col("logged_at").alias("at"), F.lit(1).alias("kind"),
                      F.col("entry_id").cast("string").alias("event_id"), F.lit(0).cast("decimal(38,2)").alias("change"),
                      F.col("stick_inches").try_cast("decimal(12,2)").alias("stick_inches")).filter("stick_inches IS NOT NULL"))
    legs = (container_legs(t.transfers).join(supply.select("container_id"), "container_id", "left_semi")
            .withColumn("signed", F.when(F.col("side") == "in", F.col("quantity")).otherwise(-F.col("quantity")))
            .groupBy("container_id", "transfer_id", "transfer_date")
            .agg(F.sum("signed").cast("decimal(38,2)").alias("change"))
            .select("container_id", F.col("transfer_date").alias("at"), F.lit(0).alias("kind"),
                    F.col("transfer_id").alias("event_id"), "change",
                    F.lit(None).cast("decimal(12,2)").alias("stick_inches")))
    events = legs.unionByName(sticks).withColumn("is_transfer", F.when(F.col("kind") == 0, 1).otherwise(0))
    scanned = sequence_scan(events, ["container_id"], ["at", "kind", "event_id"],
                            sum_cols=["change", "is_transfer"])
    return (scanned.filter(F.col("kind") == 1)
            .select("container_id", F.col("event_id").cast("bigint").alias("entry_id"),
                    F.col("at").alias("logged_at"), "stick_inches",
                    F.col("running_change").cast("decimal(38,2)").alias("book_balance"),
                    F.col("running_is_transfer").cast("bigint").alias("transfers_before")))


# Jobs over a folder of tables.

def transfer_layer_cost_job(spark: SparkSession, folder: str) -> DataFrame:
    return transfer_layer_cost(FleetTables(spark, folder).transfers)


def qualifying_fuel_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    t = FleetTables(spark, folder)
    return qualifying_fuel_lines(t.transfers, t.fuel_containers)


def meter_delta_job(spark: SparkSession, folder: str) -> DataFrame:
    return unit_log_meter_delta(FleetTables(spark, folder))


def tank_date_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    return tank_date_grid(FleetTables(spark, folder))


def container_daily_flow_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_flow(FleetTables(spark, folder).transfers)


def fuel_rule_exceptions_job(spark: SparkSession, folder: str) -> DataFrame:
    return fuel_rule_exceptions(FleetTables(spark, folder))


def unit_daily_fuel_job(spark: SparkSession, folder: str) -> DataFrame:
    return unit_daily_fuel(FleetTables(spark, folder))


def tank_running_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    return tank_running_balance(FleetTables(spark, folder))


def fuel_cost_by_site_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return fuel_cost_by_site_month(FleetTables(spark, folder))


def unit_monthly_efficiency_job(spark: SparkSession, folder: str) -> DataFrame:
    return unit_monthly_efficiency(FleetTables(spark, folder))


def meter_rollback_detection_job(spark: SparkSession, folder: str) -> DataFrame:
    return meter_rollback_detection(FleetTables(spark, folder))


def fuel_price_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return fuel_price_trend(FleetTables(spark, folder))


def approx_distinct_units_per_site_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_units_per_site(FleetTables(spark, folder))


def approx_fuel_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_fuel_quantiles(FleetTables(spark, folder))


def approx_hot_units_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_hot_units(FleetTables(spark, folder))


def duplicate_fuel_transfers_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_fuel_transfers(FleetTables(spark, folder))


def fuel_transfer_late_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    return fuel_transfer_late_arrivals(FleetTables(spark, folder))


def fueler_daily_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return fueler_daily_activity(FleetTables(spark, folder))


def orphan_references_job(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_references(FleetTables(spark, folder))


def fuel_data_quality_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return fuel_data_quality_summary(FleetTables(spark, folder))


def unit_site_stays_job(spark: SparkSession, folder: str) -> DataFrame:
    return unit_site_stays(FleetTables(spark, folder))


def tank_stick_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    return tank_stick_readings(FleetTables(spark, folder))
