"""Preventive-maintenance kits and parcel checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pm_bill_of_materials(equipment: DataFrame) -> DataFrame:
    """One row per preventive-maintenance kit element with a unit of measure.

    Every unit, deleted ones included; repeated elements stay repeated.
    """
    return (equipment.select("equipment_id", "accounting_code", "is_deleted",
                             F.explode("pm_parts").alias("p"))
            .filter(F.col("p.uom").isNotNull())
            .select("equipment_id", "accounting_code", "is_deleted",
                    F.col("p.pm_setup_id").alias("pm_setup_id"), F.col("p.part_id").alias("part_id"),
                    F.col("p.part_number").alias("part_number"),
                    F.col("p.part_description").alias("part_description"),
                    F.col("p.uom").alias("uom"), F.col("p.quantity").alias("quantity")))


def parcel_checks(items: DataFrame, max_girth=129, weight_limit=150, parcel_class=1) -> DataFrame:
    """Girth, weight and freight-class checks for shipping an item as a small parcel.

    Girth is length + 2 x width + 2 x height (NULL if a dimension is missing,
    which fails the girth check); a missing weight passes the weight check;
    a girth equal to the limit passes, a weight equal to the limit fails.
    """
    girth = (F.col("length") + F.lit(2) * F.col("width") + F.lit(2) * F.col("height"))
    return (items
            .withColumn("girth", girth.cast("decimal(15,2)"))
            .withColumn("girth_ok", F.coalesce(F.col("girth") <= F.lit(max_girth), F.lit(False)))
            .withColumn("weight_ok", F.coalesce(~(F.col("unit_weight") >= F.lit(weight_limit)),
                                                F.lit(True)))
            .withColumn("class_ok", F.coalesce(F.col("freight_class_id") == F.lit(parcel_class),
                                               F.lit(False)))
            .withColumn("eligible", F.col("girth_ok") & F.col("weight_ok") & F.col("class_ok")))
