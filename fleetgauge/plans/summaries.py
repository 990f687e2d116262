"""Summaries that answer many questions at once: costs with all subtotals, and gallons for any period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions import day, month_start
from fleetgauge.operators.fuel import with_transfer_cost
from fleetgauge.operators.repairs import UNIT, labor_line_cost, landed_cost
from fleetgauge.plans import defaults as D
from fleetgauge.session import run_dir
from fleetgauge.sinks.tables import add_batch, read_batches
from fleetgauge.sources import FleetTables

ROLLUP_KEYS = ["location_id", "equipment_id", "month"]


def cost_rollup(t: FleetTables, start, end) -> DataFrame:
    """Fuel, parts and labor cost by home location, unit and month, with every subtotal.

    ``level`` names what a row is a sum for, such as ``location_id, month``, or ``all``. Columns that it
    doesn't name are NULL; a NULL ``location_id`` that it names stands for units without a location.
    Costs are those of ``unit_cost_of_ownership``; unknown ones add nothing. Subtotals are made from the
    sums for each unit and month, so only those are multiplied, not the transfers and time-card lines.
    """
    units = t.equipment.select("equipment_id", "equipment_uid", "location_id")
    tanks = t.fuel_containers.select(F.col("container_id").alias("destination_container_id"), "equipment_uid")
    orders = t.work_orders.filter(F.col("entity_type") == UNIT).select("work_order_id", F.col("entity_id").alias("equipment_id"))
    costs = ["fuel_cost", "parts_cost", "labor_cost"]

    def side(rows: DataFrame, owner: str, when: str, name: str, cost) -> DataFrame:
        """One kind of cost for each unit and month, in the columns of all kinds."""
        sums = (rows.filter(F.to_date(when).between(day(start), day(end))).groupBy(owner, month_start(when).alias("month"))
                .agg(F.sum(cost.cast("decimal(38,6)")).alias(name)).join(units, owner))
        return sums.select(*ROLLUP_KEYS, *[(F.col(c) if c == name else F.lit(0)).cast("decimal(38,6)").alias(c) for c in costs])

    issues = t.part_issues.filter(F.col("receipt_line_id").isNotNull()).join(orders, "work_order_id")
    lines = t.labor_entries.filter(~F.col("voided")).join(orders, "work_order_id")
    sides = (side(with_transfer_cost(t.transfers_dated(start, end)).join(tanks, "destination_container_id"),
                  "equipment_uid", "transfer_date", "fuel_cost", F.col("cost"))
             .unionByName(side(issues, "equipment_id", "issued_at", "parts_cost", F.col("quantity") * landed_cost()))
             .unionByName(side(lines, "equipment_id", "work_date", "labor_cost", labor_line_cost())))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,6)").alias(c)
    named = F.concat_ws(", ", *[F.when(F.grouping(k) == 0, F.lit(k)) for k in ROLLUP_KEYS])
    monthly = sides.groupBy(*ROLLUP_KEYS).agg(*map(total, costs))
    return (monthly.cube(*ROLLUP_KEYS).agg(named.alias("named"), *map(total, costs))
            .select(F.when(F.col("named") == "", "all").otherwise(F.col("named")).alias("level"), *ROLLUP_KEYS, *costs,
                    (F.col("fuel_cost") + F.col("parts_cost") + F.col("labor_cost")).cast("decimal(38,6)").alias("total_cost")))


#: Size of a day's sketch: ranks are then right to about 0.3 %, and a sketch takes some 24 KB at most.
SKETCH_SIZE = 1000
SKETCH_SCHEMA = "day date, fluid_code string, versions decimal(38,0), gallons binary"


def fuel_sketches(spark: SparkSession, target: str) -> DataFrame:
    """The current sketches in ``target``: for each day and fluid, the distribution of gallons per transfer."""
    rows = read_batches(spark, target, SKETCH_SCHEMA)
    last = rows.groupBy("day").agg(F.max("batch").alias("batch"))
    return rows.join(last, ["day", "batch"]).dropDuplicates(["day", "fluid_code"])


def update_fuel_sketches(t: FleetTables, target: str) -> DataFrame:
    """Bring the daily sketches in ``target`` up to date; returns the current ones.

    A day is summarised anew only if its transfers aren't those it was summarised from: new ones came,
    or some were corrected or moved to another day. ``versions``, a sum of hashes of the day's transfer
    versions, shows that. A day that lost all its transfers keeps a row without a sketch.
    """
    rows = t.transfers.select(F.to_date("transfer_date").alias("day"), "fluid_code", F.col("quantity").cast("double").alias("gallons"),
                              F.xxhash64("transfer_id", "modified_at").cast("decimal(38,0)").alias("version"))
    last = read_batches(t.spark, target, SKETCH_SCHEMA).agg(F.max("batch")).first()[0]
    known = fuel_sketches(t.spark, target).groupBy("day").agg(F.max("versions").alias("known"))
    changed = (rows.groupBy("day").agg(F.sum("version").cast("decimal(38,0)").alias("versions")).join(known, "day", "full")
               .filter(~F.col("versions").eqNullSafe(F.col("known"))).drop("known"))
    sketches = (rows.join(changed, "day", "left_semi").groupBy("day", "fluid_code")
                .agg(F.kll_sketch_agg_double("gallons", F.lit(SKETCH_SIZE)).alias("gallons")))
    add_batch(changed.join(sketches, "day", "left").select("day", "fluid_code", "versions", "gallons"), target, 0 if last is None else last + 1)
    return fuel_sketches(t.spark, target)


def fuel_quantiles(sketches: DataFrame, by: Sequence[str] = ("fluid_code",)) -> DataFrame:
    """Transfers, and the median, 90th and 99th percentile of their gallons, out of daily sketches.

    Any set of days will do: filter ``sketches`` by ``day`` first, or group by a column made from it.
    """
    merged = (sketches.filter("gallons IS NOT NULL").groupBy(*by)
              .agg(F.kll_merge_agg_double("gallons", F.lit(SKETCH_SIZE)).alias("gallons")))
    quantile = lambda rank: F.kll_sketch_get_quantile_double("gallons", F.lit(rank)).cast("decimal(12,2)")
    return merged.select(*by, F.kll_sketch_get_n_double("gallons").alias("transfers"),
                         quantile(0.5).alias("p50"), quantile(0.9).alias("p90"), quantile(0.99).alias("p99"))


def fuel_quantiles_by_period(sketches: DataFrame, periods: Sequence[str] = ("month", "quarter", "year")) -> DataFrame:
    """``fuel_quantiles`` of each fluid for every month, quarter and year, all from the same sketches."""
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in periods])
    return fuel_quantiles(sketches.select("fluid_code", "gallons", F.inline(starts)), ["period", "period_start", "fluid_code"])


def cost_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    return cost_rollup(FleetTables(spark, folder), D.PERIOD_START, D.PERIOD_END)


def fuel_quantiles_any_period_job(spark: SparkSession, folder: str) -> DataFrame:
    return fuel_quantiles_by_period(update_fuel_sketches(FleetTables(spark, folder), run_dir(spark, "fuel_sketches")))
