"""Custom fields (entity-attribute-value rows) attached to units as columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import matches_text

# Custom fields the reports read, with the value column each one carries.
STANDARD_FIELDS = {
    "Operator": "string_value",
    "Transmission": "string_value",
    "SUBCONTRACTOR": "bool_value",
    "Unassigned Description": "string_value",
}


def field_values(fields: DataFrame, name: str, value: str = "string_value",
                 alias: str | None = None) -> DataFrame:
    """(equipment_id, value) for every active row of one named field.

    Names match ignoring case and trailing spaces. A unit holding the field
    twice gives two rows.
    """
    alias = alias or name.lower().replace(" ", "_")
    return (fields.filter(~F.col("is_deleted") & matches_text("field_name", name))
            .select(F.col("entity_id").alias("equipment_id"), F.col(value).alias(alias)))


def custom_field_lookup(units: DataFrame, fields: DataFrame,
                        names: Sequence[str] = tuple(STANDARD_FIELDS)) -> DataFrame:
    """Add one column per named field to ``units`` (which carries ``equipment_id``).

    One left join per field keeps every value: a unit with two values of one
    field gets two rows, and a unit without the field gets NULL. Field rows
    naming no unit are ignored. A pivot would instead fold the duplicates.
    """
    out = units
    for name in names:
        out = out.join(field_values(fields, name, STANDARD_FIELDS.get(name, "string_value")),
                       "equipment_id", "left")
    return out


def with_operator(units: DataFrame, fields: DataFrame, name: str = "operator") -> DataFrame:
    """Add the unit's displayed operator.

    The Operator field's value, or the Unassigned Description value when the
    operator is empty or blank. A unit without an Operator row gets NULL, even
    when it has an Unassigned Description. Each pair of values gives a row.
    """
    ops = field_values(fields, "Operator", alias="_op")
    fallback = field_values(fields, "Unassigned Description", alias="_unassigned")
    shown = F.when(F.rtrim(F.col("_op")) == "", F.col("_unassigned")).otherwise(F.col("_op"))
    return (units.join(ops, "equipment_id", "left").join(fallback, "equipment_id", "left")
            .withColumn(name, shown).drop("_op", "_unassigned"))


def shown_operators(fields: DataFrame) -> DataFrame:
    """(equipment_id, operator) for every Operator row, with the fallback only where it is needed.

    A blank Operator shows the unit's Unassigned Description, once for each
    different value of it; rows of that field never repeat a unit whose
    Operator is filled in.
    """
    ops = field_values(fields, "Operator", alias="_op")
    fallback = field_values(fields, "Unassigned Description", alias="_unassigned").distinct()
    blank = F.rtrim(F.col("_op")) == ""
    filled = ops.filter(~F.coalesce(blank, F.lit(False))).withColumnRenamed("_op", "operator")
    return filled.unionByName(ops.filter(blank).join(fallback, "equipment_id", "left")
                              .select("equipment_id", F.col("_unassigned").alias("operator")))


def operator_assignment(equipment: DataFrame, fields: DataFrame) -> DataFrame:
    """(equipment_id, operator) for every unit and pair of its operator fields."""
    return with_operator(equipment.select("equipment_id"), fields)


def subcontractor_units(fields: DataFrame) -> DataFrame:
    """Units whose active SUBCONTRACTOR field is true (one row per unit)."""
    return (field_values(fields, "SUBCONTRACTOR", "bool_value", "flag")
            .filter(F.col("flag")).select("equipment_id").distinct())
