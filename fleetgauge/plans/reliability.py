"""How long parts last, which repairs come together, how long units stand still, and part names to merge."""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions import day, ntz
from fleetgauge.operators.repairs import UNIT
from fleetgauge.plans import defaults as D
from fleetgauge.sources import FleetTables


def part_lifetimes(t: FleetTables, as_of) -> DataFrame:
    """Fittings, replacements and median days of use of each part on each equipment model.

    A part lasts until the next one of its kind on the same unit. Those still in use have lasted until
    ``as_of`` at least, and the Kaplan-Meier estimate counts them as such. The windows here run over
    dates and days of use, which the calendar bounds, not the number of rows.
    """
    units = t.equipment.select("equipment_id", F.upper(F.trim("model")).alias("model"))
    orders = (t.work_orders.filter(F.col("entity_type") == UNIT).select("work_order_id", F.col("entity_id").alias("equipment_id"))
              .join(units, "equipment_id"))
    fitted = (t.part_issues.filter(F.col("quantity") > 0).join(orders, "work_order_id")
              .select("equipment_id", "model", "part_id", F.to_date("issued_at").alias("date")).filter(F.col("date") <= day(as_of)).distinct())
    following = F.lead("date").over(Window.partitionBy("equipment_id", "part_id").orderBy("date"))
    used = (fitted.withColumn("next", following)
            .groupBy("part_id", "model", F.datediff(F.coalesce("next", day(as_of)), "date").alias("days"))
            .agg(F.count(F.lit(1)).alias("fittings"), F.count("next").alias("replaced")))
    group = Window.partitionBy("part_id", "model")
    longest_first, shortest_first = group.orderBy(F.desc("days")), group.orderBy("days")
    at_risk = F.sum("fittings").over(longest_first)
    # The share still in use is a product over days, taken as a sum of logarithms; the last part's replacement ends it.
    kept = F.when(F.col("replaced") == F.col("at_risk"), -1e6).otherwise(F.log(1 - F.col("replaced") / F.col("at_risk")))
    return (used.withColumn("at_risk", at_risk).withColumn("share", F.exp(F.sum(kept).over(shortest_first)))
            .groupBy("part_id", "model").agg(F.sum("fittings").alias("fittings"), F.sum("replaced").alias("replaced"),
                                             F.min(F.when(F.col("share") <= 0.5 + 1e-9, F.col("days"))).cast("long").alias("median_days")))


def repairs_done_together(t: FleetTables, min_share: float = 0.01) -> DataFrame:
    """Sets of item codes that share at least ``min_share`` of the work orders, by frequent-pattern growth.

    ``lift`` compares a set's share with what it would be if its codes met by chance.
    """
    active = F.filter("lines", lambda x: ~x["is_deleted"] & x["item_code_id"].isNotNull())
    orders = (t.work_orders.select(F.array_distinct(F.transform(active, lambda x: x["item_code_id"])).alias("items"))
              .filter(F.size("items") > 0))
    n = orders.count()
    schema = "item_code_ids array<bigint>, orders bigint, share double, lift double"
    if not n:
        return t.spark.createDataFrame([], schema)
    # The threshold is tested exactly below; a slightly lower one keeps rounding from losing a set.
    found = FPGrowth(itemsCol="items", minSupport=min_share * (1 - 1e-9)).fit(orders).freqItemsets
    found = found.filter(F.col("freq") >= F.lit(Decimal(str(min_share)) * n))
    single = found.filter(F.size("items") == 1).select(F.col("items")[0].alias("item"), F.col("freq").alias("alone"))
    sets = found.filter(F.size("items") > 1).select(F.sort_array("items").alias("item_code_ids"), F.col("freq").alias("orders"))
    share = F.col("orders") / n
    return (sets.withColumn("item", F.explode("item_code_ids")).join(single, "item").groupBy("item_code_ids", "orders")
            .agg(F.product(F.col("alone") / n).alias("chance")).select("item_code_ids", "orders", share.alias("share"), (share / F.col("chance")).alias("lift")))


def unit_downtime_monthly(t: FleetTables, as_of) -> DataFrame:
    """Hours of each month in which repair orders held a unit, overlapping orders counted once.

    Orders are cut at month ends first. In a unit's month each order adds one at its start and takes one
    off at its end; the unit is held between two moments while the running sum is positive. Moments are
    summed up before the window, so it runs over the different seconds of one unit's month.
    """
    until = F.when(F.col("status_id") == 2, F.col("status_date")).when(F.col("status_id") == 1, ntz(as_of))
    held = (t.work_orders.filter(F.col("entity_type") == UNIT)
            .select(F.col("entity_id").alias("equipment_id"), "work_order_id", F.col("opened_at").alias("start"), F.least(until, ntz(as_of)).alias("end"))
            .filter(until.isNotNull() & (F.col("start") < F.col("end"))))
    months = F.sequence(F.trunc("start", "month"), F.trunc("end", "month"), F.expr("INTERVAL 1 MONTH"))
    first = F.col("month").cast("timestamp_ntz")
    after = F.add_months("month", 1).cast("timestamp_ntz")
    parts = (held.withColumn("month", F.explode(months)).withColumn("start", F.greatest("start", first)).withColumn("end", F.least("end", after))
             .filter("start < end"))
    orders = parts.groupBy("equipment_id", "month").agg(F.count_distinct("work_order_id").alias("orders"))
    change = lambda at, n: F.struct(F.col(at).alias("at"), F.lit(n).alias("change"))
    moments = (parts.select("equipment_id", "month", F.inline(F.array(change("start", 1), change("end", -1))))
               .groupBy("equipment_id", "month", "at").agg(F.sum("change").alias("change")))
    ordered = Window.partitionBy("equipment_id", "month").orderBy("at")
    seconds = F.expr("timestampdiff(MICROSECOND, at, next)") / 1e6
    down = (moments.withColumn("next", F.lead("at").over(ordered)).withColumn("holding", F.sum("change").over(ordered))
            .filter("holding > 0").groupBy("equipment_id", "month").agg((F.sum(seconds) / 3600).alias("down_hours")))
    hours = F.datediff(F.add_months("month", 1), "month") * 24
    return down.join(orders, ["equipment_id", "month"]).select("equipment_id", "month", "down_hours", (F.col("down_hours") / hours).alias("down_share"), "orders")


def part_name_matches(t: FleetTables, max_distance: int = 2) -> DataFrame:
    """Pairs of different part names that are at most ``max_distance`` typing errors, and a quarter of their length, apart.

    The shorter name is cut into one run of letters more than there may be errors. One of them then stands
    unchanged in the longer name, moved by no more than the errors, so names only meet through an equal
    run at a fitting place. Case and extra white space don't count.
    """
    name = F.trim(F.regexp_replace(F.lower("part_name"), r"(?U)\s+", " "))
    names = (t.part_issues.select(name.alias("name"), "part_id").filter("name != ''").groupBy("name").agg(F.count_distinct("part_id").alias("parts"))
             .withColumn("size", F.char_length("name")))
    errors = lambda longest: F.least(F.lit(max_distance), F.floor(longest / 4)).cast("int")
    number = lambda c: c.cast("int")

    def runs(size: Column) -> Column:
        """Number, start and length of the runs of a name of this size."""
        count = errors(size + max_distance) + 1
        start = lambda i: number(F.floor(i * size / count))
        return F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.struct(i.alias("run"), start(i).alias("start"), (start(i + 1) - start(i)).alias("length")))

    short = (names.select("name", "parts", "size", F.inline(runs(F.col("size"))))
             .select("name", "parts", "size", "run", F.substring("name", F.col("start") + 1, F.col("length")).alias("letters")))
    sizes = F.sequence(F.greatest(F.col("size") - max_distance, F.lit(1)), F.col("size"))
    shifts = F.sequence(F.lit(-max_distance), F.lit(max_distance))
    long = (names.withColumn("other", F.explode(sizes)).select("name", "parts", "size", "other", F.inline(runs(F.col("other"))))
            .withColumn("at", F.explode(F.transform(shifts, lambda s: F.col("start") + s))).filter("at >= 0 AND at + length <= size")
            .select(F.col("name").alias("long"), F.col("parts").alias("long_parts"), F.col("size").alias("long_size"), F.col("other").alias("size"), "run",
                    F.substring("name", F.col("at") + 1, F.col("length")).alias("letters")))
    pairs = (short.join(long, ["size", "run", "letters"]).filter("name != long").select("name", "parts", "long", "long_parts", "long_size").distinct()
             .withColumn("distance", F.levenshtein("name", "long")).filter(F.col("distance") <= errors(F.col("long_size"))))
    first = F.col("name") < F.col("long")
    pick = lambda a, b: F.when(first, F.col(a)).otherwise(F.col(b))
    return pairs.select(pick("name", "long").alias("name_a"), pick("long", "name").alias("name_b"), "distance",
                        pick("parts", "long_parts").alias("parts_a"), pick("long_parts", "parts").alias("parts_b")).distinct()


def part_lifetimes_job(spark: SparkSession, folder: str) -> DataFrame:
    return part_lifetimes(FleetTables(spark, folder), D.AS_OF)


def repairs_done_together_job(spark: SparkSession, folder: str) -> DataFrame:
    return repairs_done_together(FleetTables(spark, folder))


def unit_downtime_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    return unit_downtime_monthly(FleetTables(spark, folder), D.DOWNTIME_AS_OF)


def part_name_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    return part_name_matches(FleetTables(spark, folder))
