"""Container network queries: which tanks share fuel, and where a burn tank's fuel came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.graph import connected_components, upstream_reach
from fleetgauge.sources import FleetTables


def _edges(t: FleetTables) -> DataFrame:
    return (t.transfers.select(F.col("source_container_id").alias("src"),
                               F.col("destination_container_id").alias("dst"))
            .filter(F.col("src").isNotNull() & F.col("dst").isNotNull()))


def tank_network_components(t: FleetTables) -> DataFrame:
    """Each container with its network (smallest container id in it) and the network's size."""
    transfers = t.transfers
    nodes = (t.fuel_containers.select(F.col("container_id").alias("id"))
             .unionByName(transfers.select(F.col("source_container_id").alias("id")))
             .unionByName(transfers.select(F.col("destination_container_id").alias("id")))
             .filter(F.col("id").isNotNull()).distinct())
    labels = connected_components(nodes, _edges(t))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("id").alias("container_id"), "component", "size")


def fuel_lineage_trace(t: FleetTables) -> DataFrame:
    """For every burn tank, each container its fuel can have come from, with the shortest chain."""
    burn = t.fuel_containers.filter(F.col("is_burn_tank")).select(F.col("container_id").alias("id"))
    return (upstream_reach(burn, _edges(t))
            .select(F.col("id").alias("container_id"), F.col("upstream").alias("upstream_container_id"),
                    F.col("hops").cast("int")))


def tank_network_components_job(spark: SparkSession, folder: str) -> DataFrame:
    return tank_network_components(FleetTables(spark, folder))


def fuel_lineage_trace_job(spark: SparkSession, folder: str) -> DataFrame:
    return fuel_lineage_trace(FleetTables(spark, folder))
