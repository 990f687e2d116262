"""Fuel and meter audits: uncleared fuelers, book against measured stock, replaced meters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.operators.fields import field_values
from fleetgauge.operators.fuel import burn_tank_transfers, container_legs
from fleetgauge.operators.sequence import sequence_scan
from fleetgauge.sources import FleetTables


def _card(column: str):
    return F.upper(F.trim(column))


def fuel_card_exceptions(t: FleetTables) -> DataFrame:
    """Fuellings by people who were cleared for none of the unit's fuel cards that day, one row for each card.

    Fuellings without a known fueler, and units without a card, give no rows.
    """
    fields = t.equipment_fields.withColumn("field_name", F.trim("field_name"))
    cards = (field_values(fields, "Fuel Card", alias="card").filter(F.trim("card") != "")
             .join(t.equipment.select("equipment_id", "equipment_uid"), "equipment_id")
             .select("equipment_uid", _card("card").alias("card_number")).distinct())
    permits = t.fuel_card_drivers.select(_card("card_number").alias("card_number"), "employee_id", "valid_from", "valid_to")
    cleared = cards.join(permits, "card_number").select("equipment_uid", "employee_id", "valid_from", "valid_to").distinct()
    fuellings = (burn_tank_transfers(t.transfers, t.fuel_containers, fluids=None).filter(F.col("employee_id").isNotNull())
                 .select("transfer_id", "equipment_uid", "employee_id", "transfer_date", "quantity"))
    day = F.to_date("f.transfer_date")
    allowed = ((F.col("f.equipment_uid") == F.col("c.equipment_uid")) & (F.col("f.employee_id") == F.col("c.employee_id"))
               & (F.col("c.valid_from") <= day) & (F.col("c.valid_to").isNull() | (F.col("c.valid_to") >= day)))
    return (fuellings.alias("f").join(cleared.alias("c"), allowed, "left_anti").join(cards, "equipment_uid")
            .select("transfer_id", "card_number", "equipment_uid", "employee_id", "transfer_date", "quantity"))


def tank_reconciliation(t: FleetTables) -> DataFrame:
    """Book balance of each supply tank beside its stock measured by stick, one row for each day with a measurement.

    The day's last stick counts, turned into gallons by the tank's strapping chart. Books start at
    zero, so ``variance`` includes the opening stock; ``daily_variance`` is its change since the
    tank's previous measurement.
    """
    tanks = (t.fuel_containers.filter(~F.col("is_burn_tank") & ~F.col("is_deleted"))
             .join(t.equipment.select("equipment_id", "equipment_uid"), "equipment_uid").select("container_id", "equipment_id"))
    depth = F.regexp_extract("notes", r"(?i)^\s*stick ([0-9]+) in\s*$", 1).try_cast("int")
    sticks = (t.unit_log.filter((F.col("entry_kind") == "TASK") & (F.upper(F.trim("task_name")) == "TANK STICK") & depth.isNotNull())
              .join(tanks, "equipment_id").groupBy("container_id", F.to_date("logged_at").alias("date"))
              .agg(F.max(F.struct("logged_at", "entry_id", depth.alias("depth"))).alias("last"))
              .select("container_id", F.col("last.logged_at").alias("at"), F.col("last.depth").alias("depth_inches"),
                      F.lit("").alias("transfer_id"), F.lit(0).cast("decimal(38,2)").alias("change")))
    signed = F.when(F.col("side") == "in", F.col("quantity")).otherwise(-F.col("quantity"))
    legs = (container_legs(t.transfers).join(tanks.select("container_id"), "container_id", "left_semi")
            .select("container_id", F.col("transfer_date").alias("at"), F.lit(None).cast("int").alias("depth_inches"),
                    "transfer_id", signed.cast("decimal(38,2)").alias("change")))
    # Transfers at the moment of a measurement come before it: their depth is NULL.
    booked = (sequence_scan(legs.unionByName(sticks), ["container_id"], ["at", "depth_inches", "transfer_id"], sum_cols=["change"])
              .filter(F.col("depth_inches").isNotNull()))
    charts = t.tank_charts.distinct()
    variance = (F.col("measured") - F.col("book")).cast("decimal(38,2)")
    # At most one row a day and tank.
    daily = Window.partitionBy("container_id").orderBy("date")
    return (booked.join(charts, ["container_id", "depth_inches"], "left")
            .select("container_id", F.to_date("at").alias("date"), F.col("at").alias("measured_at"), "depth_inches",
                    F.col("gallons").alias("measured"), F.col("running_change").cast("decimal(38,2)").alias("book"))
            .withColumn("variance", variance)
            .withColumn("daily_variance", (F.col("variance") - F.lag("variance").over(daily)).cast("decimal(38,2)")))


def unit_meter_replacements(t: FleetTables) -> DataFrame:
    """Replaced odometers and hour meters, with what to add to later readings so that usage runs on.

    A replacement is a reading that, like the next one, is less than half of each of the two before
    it; one mistyped reading makes none. ``old_reading`` is the last believable one before it.
    """
    keys, order = ["equipment_uid", "meter"], ["transfer_date", "transfer_id"]
    meters = F.array(*[F.struct(F.lit(name).alias("meter"), F.col(c).alias("reading"))
                       for name, c in (("odometer", "odometer_reading"), ("hours", "meter_reading"))])
    readings = (burn_tank_transfers(t.transfers, t.fuel_containers, fluids=None, types=None)
                .filter(F.col("equipment_uid").isNotNull()).select("equipment_uid", *order, F.inline(meters))
                .filter(F.col("reading") != 0).withColumn("one", F.lit(1)))
    numbered = sequence_scan(readings, keys, order, sum_cols=["one"])
    # Each reading goes to its own place, to the one before it and to the two after it.
    steps = F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1, 2)])).alias("step")
    near = numbered.select(*keys, *order, "reading", "running_one", steps).withColumn("place", F.col("running_one") + F.col("step"))
    at = lambda step, value: F.max(F.when(F.col("step") == step, value))
    around = near.groupBy(*keys, "place").agg(
        at(0, F.struct(*order, "reading")).alias("own"), at(-1, F.col("reading")).alias("next"),
        at(1, F.col("reading")).alias("before"), at(2, F.col("reading")).alias("earlier"))
    low = 2 * F.greatest("own.reading", "next") < F.least("before", "earlier")
    complete = F.col("own").isNotNull() & F.col("next").isNotNull() & F.col("before").isNotNull() & F.col("earlier").isNotNull()
    old = F.when(F.col("before") > 2 * F.col("earlier"), F.col("earlier")).otherwise(F.col("before"))
    found = (around.filter(complete & low).select(*keys, "own.*", old.alias("old_reading"), F.lit(1).alias("one"))
             .withColumn("step", F.col("old_reading") - F.col("reading")))
    return (sequence_scan(found, keys, order, sum_cols=["one", "step"])
            .select(*keys, F.col("running_one").cast("bigint").alias("replacement_number"), "transfer_id",
                    F.col("transfer_date").alias("replaced_at"), "old_reading", F.col("reading").alias("new_reading"),
                    F.col("running_step").cast("decimal(38,2)").alias("offset")))


def fuel_card_exceptions_job(spark: SparkSession, folder: str) -> DataFrame:
    return fuel_card_exceptions(FleetTables(spark, folder))


def tank_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return tank_reconciliation(FleetTables(spark, folder))


def unit_meter_replacements_job(spark: SparkSession, folder: str) -> DataFrame:
    return unit_meter_replacements(FleetTables(spark, folder))
