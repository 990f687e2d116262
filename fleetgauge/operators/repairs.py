"""Work-order operators: entity names, landed part costs, labor cost and hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import person_name

# Work-order entity types: what ``entity_id`` points at.
UNIT, JOB, SHOP = 0, 1, 2


def entity_names(equipment: DataFrame, sites: DataFrame) -> DataFrame:
    """(entity_type, entity_id, entity_name) for units, job sites and shop sites.

    Units show their name, jobs their code and shops their name. The type is
    part of the key, so an id only ever resolves within its own type.
    """
    units = equipment.select(F.lit(UNIT).alias("entity_type"),
                             F.col("equipment_id").alias("entity_id"),
                             F.col("name").alias("entity_name"))
    jobs = sites.filter(F.col("site_kind") == "JOB").select(
        F.lit(JOB).alias("entity_type"), F.col("site_id").alias("entity_id"),
        F.col("code").alias("entity_name"))
    shops = sites.filter(F.col("site_kind") == "SHOP").select(
        F.lit(SHOP).alias("entity_type"), F.col("site_id").alias("entity_id"),
        F.col("name").alias("entity_name"))
    return units.unionByName(jobs).unionByName(shops)


def resolve_entity(orders: DataFrame, equipment: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``entity_name`` to work orders from their polymorphic (type, id) target."""
    return orders.join(entity_names(equipment, sites), ["entity_type", "entity_id"], "left")


def unit_tax(issues_alias: str | None = None):
    """Receipt-line tax per unit received, 0 unless the received quantity is positive.

    Rounded to 6 decimals, the precision every cost below is carried at.
    """
    p = f"{issues_alias}." if issues_alias else ""
    received, tax = F.col(f"{p}received_qty"), F.col(f"{p}line_tax")
    return F.when(received > 0, (tax / received).cast("decimal(38,6)")) \
        .otherwise(F.lit(0).cast("decimal(38,6)"))


def landed_cost(issues_alias: str | None = None):
    """Purchase price plus unit tax: what one issued part really cost."""
    p = f"{issues_alias}." if issues_alias else ""
    return (F.col(f"{p}unit_price") + unit_tax(issues_alias)).cast("decimal(38,6)")


def landed_unit_cost(issues: DataFrame) -> DataFrame:
    """Landed cost of every issue that has a receipt; deleted receipts are kept and flagged."""
    return (issues.filter(F.col("receipt_line_id").isNotNull())
            .select("issue_id", "work_order_id", "part_id", "receipt_line_id", "receipt_deleted",
                    "unit_price", unit_tax().alias("unit_tax"), landed_cost().alias("landed_cost")))


def labor_line_cost():
    """Base rate x (regular + overtime factor x overtime + double-time factor x double time).

    NULL when any term is NULL, so such a line adds nothing to a sum.
    """
    hours = (F.col("regular_hours") + F.col("overtime_factor") * F.col("overtime_hours")
             + F.col("double_time_factor") * F.col("double_time_hours"))
    return (F.col("base_rate") * hours).cast("decimal(38,6)")


def work_order_labor_cost(labor: DataFrame) -> DataFrame:
    """Labor cost and line count per work order over non-voided lines (repeats count)."""
    return (labor.filter(~F.col("voided"))
            .groupBy("work_order_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(labor_line_cost()).cast("decimal(38,6)").alias("labor_cost")))


def labor_hours(labor: DataFrame) -> DataFrame:
    """Hours per work order, item code, mechanic name and day over non-voided lines.

    Unknown mechanics fall under the empty name. Each hour column sums to NULL
    when all its values are NULL; the total treats NULL as 0.
    """
    mechanic = person_name("mechanic_first_name", "mechanic_last_name", "joined")
    zero = F.lit(0)
    return (labor.filter(~F.col("voided"))
            .groupBy("work_order_id", "item_code_id", mechanic.alias("mechanic"), "work_date")
            .agg(F.sum("regular_hours").alias("regular"),
                 F.sum("overtime_hours").alias("overtime"),
                 F.sum("double_time_hours").alias("double_time"))
            .select("work_order_id", "item_code_id", "mechanic", "work_date",
                    F.col("regular").cast("decimal(38,2)"), F.col("overtime").cast("decimal(38,2)"),
                    F.col("double_time").cast("decimal(38,2)"),
                    (F.coalesce("regular", zero) + F.coalesce("overtime", zero)
                     + F.coalesce("double_time", zero)).cast("decimal(38,2)").alias("total_hours")))
