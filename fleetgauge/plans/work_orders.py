"""Work-order reports: costs, labor, parts, invoices, missing codes and repair analytics.

Costs are rolled up per work order before they meet the order header, so a
order with many part issues and many labor lines never multiplies one side by
the other. Period bounds of the order reports are timestamps compared with the
raw date-time columns: a date-only end bound stops at that day's midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions import cut, day, epoch_micros, ntz, micros_between, month_start, week_start, whole_units_between
from fleetgauge.operators.display import suppress_repeats
from fleetgauge.operators.fields import subcontractor_units
from fleetgauge.operators.repairs import (UNIT, labor_hours, labor_line_cost, landed_cost,
                                          landed_unit_cost, resolve_entity, work_order_labor_cost)
from fleetgauge.plans import defaults as D
from fleetgauge.sources import FleetTables



def _zero():
    return F.lit(0).cast("decimal(38,6)")


def _ts(value):
    return ntz(value)


def _unit_names(t: FleetTables) -> DataFrame:
    return t.equipment.select(F.col("equipment_id").alias("entity_id"),
                              F.col("name").alias("entity_name"))


def work_order_costs(t: FleetTables, start, end) -> DataFrame:
    """Parts, labor and total cost of each unit work order with a status date in the period.

    Parts cost adds the landed unit cost of each issue with a receipt (deleted
    receipts count) on positive order ids, ignoring the issued quantity. Labor
    cost adds the line costs of non-voided time-card lines. A missing side is 0.
    """
    orders = t.work_orders.filter((F.col("entity_type") == UNIT)
                                  & F.col("status_date").between(_ts(start), _ts(end)))
    parts = (t.part_issues.filter(F.col("receipt_line_id").isNotNull() & (F.col("work_order_id") > 0))
             .groupBy("work_order_id").agg(F.sum(landed_cost()).alias("parts_cost")))
    labor = work_order_labor_cost(t.labor_entries).select("work_order_id", "labor_cost")
    rows = (orders.select("work_order_id", "entity_id")
            .join(parts, "work_order_id", "left").join(labor, "work_order_id", "left")
            .join(_unit_names(t), "entity_id", "left"))
    parts_cost = F.coalesce(F.col("parts_cost"), _zero()).cast("decimal(38,6)")
    labor_cost = F.coalesce(F.col("labor_cost"), _zero()).cast("decimal(38,6)")
    return (rows.select("work_order_id", "entity_name", parts_cost.alias("parts_cost"),
                        labor_cost.alias("labor_cost"),
                        (parts_cost + labor_cost).cast("decimal(38,6)").alias("total_cost"))
            .orderBy("work_order_id"))


def _subcontractor_orders(t: FleetTables) -> DataFrame:
    return (t.work_orders.filter(F.col("entity_type") == UNIT)
            .join(subcontractor_units(t.equipment_fields)
                  .withColumnRenamed("equipment_id", "entity_id"), "entity_id", "left_semi")
            .join(_unit_names(t), "entity_id", "left")
            .select("work_order_id", "entity_name", cut("description", 80).alias("work_done")))


def work_order_labor(t: FleetTables, start, end) -> DataFrame:
    """Labor hours per subcontractor unit, order, mechanic and day, unit shown once.

    Hours are summed per (order, item code, mechanic, day), then the item code
    is dropped and rows are made distinct, so equal hours under two item codes
    show once.
    """
    lines = t.labor_entries.filter(F.col("work_date").between(_ts(start), _ts(end)))
    hours = (labor_hours(lines)
             .select("work_order_id", "mechanic", F.col("work_date").alias("date_worked"),
                     F.col("total_hours").alias("labor_hours")))
    rows = (hours.join(_subcontractor_orders(t), "work_order_id")
            .select("entity_name", "work_order_id", "mechanic", "date_worked", "work_done",
                    "labor_hours").distinct())
    shown = suppress_repeats(rows, "entity_name", ["entity_name"],
                             ["work_order_id", "mechanic", "date_worked", "work_done", "labor_hours"],
                             key_col="entity_key")
    return (shown.select("entity_key", "row_number", "entity_name", "work_order_id", "mechanic",
                         "date_worked", "work_done", "labor_hours")
            .orderBy(F.col("entity_key").asc_nulls_first(), "row_number"))


def work_order_parts(t: FleetTables, start, end) -> DataFrame:
    """Parts issued to subcontractor units' orders, priced at landed unit cost.

    An issue's receipt is that of the stock transaction naming the issue, which
    must exist and not be deleted, and some active order line (of any order)
    must carry the issue's item code. Issues are made distinct per landed cost,
    summed per (order, time, part, landed cost, issued quantity) and made
    distinct again; the unit is shown on its first row only.
    """
    issues = t.part_issues.filter((F.col("work_order_id") > 0)
                                  & F.col("issued_at").between(_ts(start), _ts(end)))
    receipts = (t.part_issues.filter(F.col("receipt_line_id").isNotNull()
                                     & (F.col("receipt_deleted") == F.lit(False)))
                .select(F.col("transaction_issue_id").alias("issue_id"),
                        landed_cost().alias("landed")))
    active_codes = (t.work_orders.select(F.explode("lines").alias("line"))
                    .filter(F.col("line.is_deleted") == F.lit(False))
                    .select(F.col("line.item_code_id").alias("item_code_id")).distinct())
    priced = (issues.join(receipts, "issue_id")
              .join(active_codes, "item_code_id", "left_semi")
              .select("issue_id", "work_order_id", "issued_at", cut("part_name", 80).alias("part_name"),
                      "part_number", cut("part_description", 80).alias("part_description"),
                      "quantity", "landed")
              .distinct())
    summed = (priced.groupBy("work_order_id", "issued_at", "part_name", "part_number",
                             "part_description", "landed", "quantity")
              .agg(F.sum("quantity").alias("total_quantity")))
    rows = (summed.join(_subcontractor_orders(t), "work_order_id")
            .select("entity_name", "work_order_id", F.col("issued_at").alias("date_utilized"),
                    "work_done", "part_name", "part_number", "part_description",
                    F.col("total_quantity").cast("decimal(38,2)").alias("quantity"),
                    F.col("landed").alias("unit_price"),
                    (F.col("landed") * F.col("total_quantity")).cast("decimal(38,6)")
                    .alias("parts_cost"))
            .distinct())
    order = ["work_order_id", "date_utilized", "work_done", "part_name", "part_number",
             "part_description", "quantity", "unit_price", "parts_cost"]
    shown = suppress_repeats(rows, "entity_name", ["entity_name"], order, key_col="entity_key")
    return (shown.select("entity_key", "row_number", "entity_name", *order)
            .orderBy(F.col("entity_key").asc_nulls_first(), "row_number"))


def work_order_invoice_costs(t: FleetTables, start, end) -> DataFrame:
    """Distinct invoices and landed part costs per unit work order in the period.

    Issues need a receipt (deleted receipts count) with an invoice number that
    is neither NULL nor blank. The order id is shown on its first row only.
    """
    orders = t.work_orders.filter((F.col("entity_type") == UNIT) & (F.col("work_order_id") > 0)
                                  & F.col("status_date").between(_ts(start), _ts(end)))
    issues = t.part_issues.filter(F.col("receipt_line_id").isNotNull()
                                  & F.col("invoice_number").isNotNull()
                                  & (F.rtrim("invoice_number") != ""))
    rows = (issues.select("work_order_id", "invoice_number", "part_number",
                          landed_cost().alias("part_cost"))
            .join(orders.select("work_order_id", "entity_id"), "work_order_id")
            .join(_unit_names(t), "entity_id", "left")
            .select("work_order_id", "entity_name", "invoice_number", "part_number", "part_cost")
            .distinct())
    shown = suppress_repeats(rows, "work_order_id", ["work_order_id"],
                             ["invoice_number", "part_number", "part_cost", "entity_name"],
                             key_col="order_key")
    return (shown.select("order_key", "row_number", "work_order_id", "entity_name",
                         "invoice_number", "part_number", "part_cost")
            .orderBy("order_key", "row_number"))


def work_orders_missing_codes(t: FleetTables) -> DataFrame:
    """Order lines without an item code (deleted lines too) and orders without lines."""
    rows = t.work_orders.select("work_order_id", "status_id",
                                F.explode_outer("lines").alias("line"))
    status = (F.when(F.col("status_id") == 1, "Open").when(F.col("status_id") == 2, "Closed")
              .when(F.col("status_id") == 8, "PM"))
    return (rows.filter(F.col("line").isNull() | F.col("line.item_code_id").isNull())
            .select("work_order_id", F.col("line.line_id").alias("line_id"), status.alias("status"),
                    F.lit(None).cast("bigint").alias("item_code_id"),
                    F.lit(None).cast("string").alias("item_code"),
                    F.col("line.work_code").alias("work_code"),
                    F.col("line.is_deleted").alias("is_deleted"))
            .orderBy("work_order_id", "line_id"))


def resolve_work_order_entity(t: FleetTables) -> DataFrame:
    """Each work order's target as a display name: unit name, job code or shop name."""
    return resolve_entity(t.work_orders.select("work_order_id", "entity_type", "entity_id"),
                          t.equipment, t.sites) \
        .select("work_order_id", "entity_type", "entity_id", "entity_name")


def work_order_backlog_aging(t: FleetTables, as_of) -> DataFrame:
    """Open orders at ``as_of`` by entity type and age bucket, with their active line count."""
    as_of_ts = _ts(as_of)
    age = whole_units_between(F.col("opened_at"), as_of_ts, "day")
    bucket = (F.when(age <= 7, "0-7").when(age <= 30, "8-30").when(age <= 90, "31-90")
              .otherwise("over 90"))
    active_lines = F.size(F.filter(F.coalesce(F.col("lines"), F.array()),
                                   lambda l: l["is_deleted"] == F.lit(False)))
    return (t.work_orders.filter((F.col("status_id") == 1) & (F.col("opened_at") <= as_of_ts))
            .groupBy("entity_type", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("orders"), F.min("opened_at").alias("oldest_opened_at"),
                 F.sum(active_lines).cast("bigint").alias("lines")))


def mechanic_weekly_hours(t: FleetTables) -> DataFrame:
    """Regular, overtime and double-time hours per mechanic and week, with the overtime share."""
    zero = F.lit(0)
    g = (t.labor_entries.filter(~F.col("voided") & F.col("mechanic_id").isNotNull())
         .groupBy("mechanic_id", week_start("work_date").alias("week"))
         .agg(F.count(F.lit(1)).alias("lines"),
              F.sum(F.coalesce("regular_hours", zero)).cast("decimal(38,2)").alias("regular"),
              F.sum(F.coalesce("overtime_hours", zero)).cast("decimal(38,2)").alias("overtime"),
              F.sum(F.coalesce("double_time_hours", zero)).cast("decimal(38,2)").alias("double_time")))
    total = (F.col("regular") + F.col("overtime") + F.col("double_time")).cast("decimal(38,2)")
    return g.select("mechanic_id", "week", "lines", "regular", "overtime", "double_time",
                    total.alias("total"),
                    F.when(total != 0, ((F.col("overtime") + F.col("double_time")).cast("double")
                                        / total.cast("double"))).alias("overtime_share"))


def _in_dates(col: str, start, end):
    return F.to_date(col).between(day(start), day(end))


def _repair_costs(t: FleetTables, orders: DataFrame, issue_filter=None, labor_filter=None):
    """Parts (quantity x landed cost) and labor cost per order among ``orders``."""
    issues = t.part_issues.filter(F.col("receipt_line_id").isNotNull())
    if issue_filter is not None:
        issues = issues.filter(issue_filter)
    parts = (issues.join(orders, "work_order_id", "left_semi")
             .groupBy("work_order_id")
             .agg(F.sum((F.col("quantity") * landed_cost()).cast("decimal(38,6)")).alias("parts_cost")))
    lines = t.labor_entries.filter(~F.col("voided"))
    if labor_filter is not None:
        lines = lines.filter(labor_filter)
    labor = (lines.join(orders, "work_order_id", "left_semi")
             .groupBy("work_order_id").agg(F.sum(labor_line_cost()).alias("labor_cost")))
    return parts, labor


def unit_cost_of_ownership(t: FleetTables, start, end) -> DataFrame:
    """Fuel, parts and labor cost per unit over a period, and their total.

    Fuel is the layer cost of transfers into the unit's containers; parts are
    quantity x landed cost of issues with a receipt on the unit's orders;
    labor is the line cost of non-voided time-card lines on those orders.
    Units (deleted ones too) appear when any side is non-zero.
    """
    from fleetgauge.operators.fuel import with_transfer_cost
    tanks = t.fuel_containers.select(F.col("container_id").alias("destination_container_id"),
                                     "equipment_uid")
    fuel = (with_transfer_cost(t.transfers_dated(start, end))
            .join(tanks, "destination_container_id")
            .groupBy("equipment_uid").agg(F.sum("cost").alias("fuel_cost")))
    orders = t.work_orders.filter(F.col("entity_type") == UNIT).select("work_order_id", "entity_id")
    parts, labor = _repair_costs(t, orders, _in_dates("issued_at", start, end),
                                 _in_dates("work_date", start, end))
    per_unit = (parts.join(labor, "work_order_id", "full").join(orders, "work_order_id")
                .groupBy(F.col("entity_id").alias("equipment_id"))
                .agg(F.sum("parts_cost").alias("parts_cost"), F.sum("labor_cost").alias("labor_cost")))
    rows = (t.equipment.select("equipment_id", "equipment_uid")
            .join(fuel, "equipment_uid", "left").join(per_unit, "equipment_id", "left"))
    fuel_c = F.coalesce(F.col("fuel_cost"), _zero()).cast("decimal(38,6)")
    parts_c = F.coalesce(F.col("parts_cost"), _zero()).cast("decimal(38,6)")
    labor_c = F.coalesce(F.col("labor_cost"), _zero()).cast("decimal(38,6)")
    return (rows.select("equipment_id", fuel_c.alias("fuel_cost"), parts_c.alias("parts_cost"),
                        labor_c.alias("labor_cost"),
                        (fuel_c + parts_c + labor_c).cast("decimal(38,6)").alias("total_cost"))
            .filter((F.col("fuel_cost") != 0) | (F.col("parts_cost") != 0)
                    | (F.col("labor_cost") != 0)))


def top_units_by_repair_cost(t: FleetTables, start, end, k: int = 20) -> DataFrame:
    """The ``k`` units with the highest parts-plus-labor cost on orders opened in the period.

    The top-k is taken per partition and merged (no global sort of all units);
    ranks break ties by equipment id.
    """
    orders = (t.work_orders.filter((F.col("entity_type") == UNIT) & _in_dates("opened_at", start, end))
              .select("work_order_id", "entity_id"))
    parts, labor = _repair_costs(t, orders)
    per_order = (orders.join(parts, "work_order_id", "left").join(labor, "work_order_id", "left")
                 .withColumn("cost", F.coalesce("parts_cost", _zero()) + F.coalesce("labor_cost", _zero())))
    per_unit = (per_order.groupBy(F.col("entity_id").alias("equipment_id"))
                .agg(F.count(F.lit(1)).alias("orders"),
                     F.sum("cost").cast("decimal(38,6)").alias("repair_cost")))
    top = per_unit.orderBy(F.col("repair_cost").desc(), "equipment_id").limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("repair_cost").desc(), "equipment_id"))
    return (top.join(t.equipment.select("equipment_id", "accounting_code"), "equipment_id", "left")
            .select(rank.alias("rank"), "equipment_id", "accounting_code", "orders", "repair_cost")
            .orderBy("rank"))


def work_order_turnaround(t: FleetTables) -> DataFrame:
    """Days from opening to closing of closed orders, per entity type and month opened."""
    days = micros_between("opened_at", "status_date") / F.lit(86_400_000_000.0)
    return (t.work_orders.filter((F.col("status_id") == 2) & F.col("status_date").isNotNull()
                                 & (F.col("status_date") >= F.col("opened_at")))
            .withColumn("days", days)
            .groupBy("entity_type", month_start("opened_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.avg("days").alias("avg_days"),
                 F.max("days").alias("max_days"),
                 F.count(F.when(F.col("days") <= 7, 1)).alias("within_7")))


def repeat_repairs(t: FleetTables, days: int = 30) -> DataFrame:
    """Pairs of unit work orders for the same item code opened within ``days`` of each other.

    A band join: orders are put in time buckets ``days`` wide and each order
    meets only the orders of its own and the next bucket with the same unit
    and item code, so no group is ever expanded into all of its pairs.
    """
    width = int(days) * 86_400_000_000
    coded = (t.work_orders.filter(F.col("entity_type") == UNIT)
             .select("work_order_id", "entity_id", "opened_at", F.explode("lines").alias("line"))
             .filter((F.col("line.is_deleted") == F.lit(False)) & F.col("line.item_code_id").isNotNull())
             .select("work_order_id", "entity_id", "opened_at",
                     F.col("line.item_code_id").alias("item_code_id"))
             .distinct()
             .withColumn("_bucket", F.floor(epoch_micros("opened_at") / width)))
    first = coded.select(F.col("work_order_id").alias("first_order_id"), "entity_id", "item_code_id",
                         F.col("opened_at").alias("first_at"), "_bucket")
    second = (coded.select(F.col("work_order_id").alias("second_order_id"), "entity_id", "item_code_id",
                           F.col("opened_at").alias("second_at"),
                           F.explode(F.array(F.col("_bucket"), F.col("_bucket") - 1)).alias("_bucket")))
    later = ((F.col("second_at") > F.col("first_at"))
             | ((F.col("second_at") == F.col("first_at"))
                & (F.col("second_order_id") > F.col("first_order_id"))))
    within = F.col("second_at") <= F.col("first_at") + F.expr(f"INTERVAL {int(days) * 24} HOURS")
    return (first.join(second, ["entity_id", "item_code_id", "_bucket"])
            .filter(later & within & (F.col("first_order_id") != F.col("second_order_id")))
            .select("entity_id", "item_code_id", "first_order_id", "second_order_id",
                    whole_units_between(F.col("first_at"), F.col("second_at"), "hour")
                    .alias("hours_between"))
            .distinct())


# Jobs with the scheduled parameters.

def work_order_costs_job(spark: SparkSession, folder: str) -> DataFrame:
    return work_order_costs(FleetTables(spark, folder), D.PERIOD_START, D.PERIOD_END)


def work_order_labor_job(spark: SparkSession, folder: str) -> DataFrame:
    return work_order_labor(FleetTables(spark, folder), D.PERIOD_START, D.PERIOD_END)


def work_order_parts_job(spark: SparkSession, folder: str) -> DataFrame:
    return work_order_parts(FleetTables(spark, folder), D.PERIOD_START, D.PERIOD_END)


def work_order_invoice_costs_job(spark: SparkSession, folder: str) -> DataFrame:
    return work_order_invoice_costs(FleetTables(spark, folder), D.PERIOD_START, D.PERIOD_END)


def work_orders_missing_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    return work_orders_missing_codes(FleetTables(spark, folder))


def resolve_work_order_entity_job(spark: SparkSession, folder: str) -> DataFrame:
    return resolve_work_order_entity(FleetTables(spark, folder))


def landed_unit_cost_job(spark: SparkSession, folder: str) -> DataFrame:
    return landed_unit_cost(FleetTables(spark, folder).part_issues)


def work_order_labor_cost_job(spark: SparkSession, folder: str) -> DataFrame:
    return work_order_labor_cost(FleetTables(spark, folder).labor_entries)


def labor_hours_job(spark: SparkSession, folder: str) -> DataFrame:
    return labor_hours(FleetTables(spark, folder).labor_entries)


def work_order_backlog_aging_job(spark: SparkSession, folder: str) -> DataFrame:
    return work_order_backlog_aging(FleetTables(spark, folder), D.AS_OF_TS)


def mechanic_weekly_hours_job(spark: SparkSession, folder: str) -> DataFrame:
    return mechanic_weekly_hours(FleetTables(spark, folder))


def unit_cost_of_ownership_job(spark: SparkSession, folder: str) -> DataFrame:
    return unit_cost_of_ownership(FleetTables(spark, folder), D.PERIOD_START, D.PERIOD_END)


def top_units_by_repair_cost_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_units_by_repair_cost(FleetTables(spark, folder), D.PERIOD_START, D.PERIOD_END)


def work_order_turnaround_job(spark: SparkSession, folder: str) -> DataFrame:
    return work_order_turnaround(FleetTables(spark, folder))


def repeat_repairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_repairs(FleetTables(spark, folder))
