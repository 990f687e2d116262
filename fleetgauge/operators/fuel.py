"""Fuel-transfer operators: qualifying lines, layer costs, flows, grids and rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import day, decimal_text, matches_text

USAGE_FLUIDS = ("ON-ROAD", "UNLEADED")
USAGE_TYPES = (0, 1)


def _touches_destination(layer: Column) -> Column:
    dest = F.col("destination_container_id")
    return (layer["source_container_id"] == dest) | (layer["destination_container_id"] == dest)


def burn_tank_transfers(transfers: DataFrame, containers: DataFrame,
                        fluids: Sequence[str] | None = USAGE_FLUIDS,
                        types: Sequence[int] | None = USAGE_TYPES) -> DataFrame:
    """Transfers of the given types and fluids into a burn tank, with the tank's owner.

    ``fluids`` compares ignoring case and trailing spaces; ``None`` keeps every
    fluid or type. Adds ``equipment_uid`` (the tank's owning unit) and
    ``tank_fluid`` (the tank's own fluid code).
    """
    t = transfers
    if types is not None:
        t = t.filter(F.col("transfer_type").isin(list(types)))
    if fluids is not None:
        t = t.filter(matches_text("fluid_code", *fluids))
    tanks = (containers.filter(F.col("is_burn_tank"))
             .select(F.col("container_id").alias("destination_container_id"),
                     "equipment_uid", F.col("fluid_code").alias("tank_fluid")))
    return t.join(tanks, "destination_container_id")


def qualifying_fuel_lines(transfers: DataFrame, containers: DataFrame,
                          fluids: Sequence[str] = USAGE_FLUIDS,
                          types: Sequence[int] = USAGE_TYPES) -> DataFrame:
    """Usage-counting transfers expanded to the cost layers that touch the receiving tank.

    Keeps latest-version ``transfers`` of the given types and fluids into a burn
    tank; one row per layer whose source or destination is the transfer's
    destination (transfers without such a layer vanish). ``inbound`` is true
    when the layer flows into the destination. Readings of 0 become NULL.
    """
    base = burn_tank_transfers(transfers, containers, fluids, types)
    return (base.select("*", F.explode("layers").alias("layer"))
            .filter(_touches_destination(F.col("layer")))
            .select("transfer_id", F.col("layer.detail_id").alias("detail_id"), "equipment_uid",
                    "transfer_date", "fluid_code", "quantity",
                    F.nullif("meter_reading", F.lit(0)).alias("meter_reading"),
                    F.nullif("odometer_reading", F.lit(0)).alias("odometer_reading"),
                    "employee_id",
                    F.col("layer.quantity").alias("layer_quantity"),
                    F.col("layer.unit_cost").alias("unit_cost"),
                    (F.col("layer.destination_container_id")
                     == F.col("destination_container_id")).alias("inbound")))


def signed_layer_cost(layers: Column, destination: Column) -> Column:
    """Cost of a transfer's layers touching ``destination``, outbound layers negative.

    Computed inside the row with higher-order array functions, so costing a
    transfer needs no shuffle. NULL when no layer touches the destination.
    """
    touching = F.filter(layers, lambda l: (l["source_container_id"] == destination)
                        | (l["destination_container_id"] == destination))
    signed = F.transform(touching, lambda l: F.when(
        l["destination_container_id"] == destination, l["unit_cost"] * l["quantity"])
        .otherwise(-(l["unit_cost"] * l["quantity"])))
    zero = F.lit(0).cast("decimal(38,6)")
    total = F.aggregate(signed, zero, lambda acc, x: (acc + x).cast("decimal(38,6)"))
    return F.when(F.size(touching) > 0, total)


def touching_layer_count(layers: Column, destination: Column) -> Column:
    """Number of layers whose source or destination is ``destination``."""
    return F.size(F.filter(layers, lambda l: (l["source_container_id"] == destination)
                           | (l["destination_container_id"] == destination)))


def transfer_layer_cost(transfers: DataFrame) -> DataFrame:
    """One row per latest-version transfer with at least one layer touching its destination.

    ``cost`` sums unit_cost x quantity over those layers, negative for layers
    leaving the destination; ``layers`` counts them.
    """
    dest = F.col("destination_container_id")
    return (transfers
            .select("transfer_id",
                    touching_layer_count(F.col("layers"), dest).cast("bigint").alias("layers"),
                    signed_layer_cost(F.col("layers"), dest).alias("cost"))
            .filter(F.col("layers") > 0))


def with_transfer_cost(transfers: DataFrame, name: str = "cost") -> DataFrame:
    """Add the signed layer cost of each transfer (NULL without a touching layer)."""
    return transfers.withColumn(
        name, signed_layer_cost(F.col("layers"), F.col("destination_container_id")))


def container_legs(transfers: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Each transfer as an outbound leg of its source and an inbound leg of its destination.

    One scan feeds both directions: ``explode`` of a two-element array, the
    outbound element NULL when the source is unknown.
    """
    legs = F.array(
        F.struct(F.col("source_container_id").alias("container_id"), F.lit("out").alias("side")),
        F.struct(F.col("destination_container_id").alias("container_id"), F.lit("in").alias("side")))
    return (transfers.select("transfer_id", "transfer_date", "quantity", *extra,
                             F.explode(legs).alias("leg"))
            .filter(F.col("leg.container_id").isNotNull())
            .select("transfer_id", "transfer_date", "quantity", *extra,
                    F.col("leg.container_id").alias("container_id"), F.col("leg.side").alias("side")))


def daily_flow(transfers: DataFrame) -> DataFrame:
    """Outflow and inflow per container and day, with the number of transfers touching it.

    One row per (container_id, date) with any transfer; a side without
    transfers is 0; a transfer from a container into itself counts on both
    sides but once in ``transfers``. The table has one row for each transfer,
    so counting needs no grouping by transfer.
    """
    zero = F.lit(0).cast("decimal(38,2)")
    legs = container_legs(transfers, ["source_container_id"]).withColumn("date", F.to_date("transfer_date"))
    again = (F.col("side") == "in") & F.col("source_container_id").eqNullSafe(F.col("container_id"))
    return (legs.groupBy("container_id", "date")
            .agg(F.sum(F.when(F.col("side") == "out", F.col("quantity"))).alias("outflow"),
                 F.sum(F.when(F.col("side") == "in", F.col("quantity"))).alias("inflow"),
                 F.count(F.when(~again, F.col("transfer_id"))).alias("transfers"))
            .select("container_id", "date",
                    F.coalesce(F.col("outflow").cast("decimal(38,2)"), zero).alias("outflow"),
                    F.coalesce(F.col("inflow").cast("decimal(38,2)"), zero).alias("inflow"),
                    F.col("transfers").cast("bigint")))


def transfer_dates(transfers: DataFrame) -> DataFrame:
    """The distinct calendar dates on which any transfer happened.

    Its size is bounded by the calendar (one row per day of history), not by
    the data volume, which is what makes broadcasting it safe.
    """
    return transfers.select(F.to_date("transfer_date").alias("date")).distinct()


def date_grid(entities: DataFrame, transfers: DataFrame) -> DataFrame:
    """Every entity row paired with every date on which a transfer happened.

    The grid is by definition the product of the two; the date side is
    de-duplicated first and broadcast (bounded by days of history), so each
    entity partition streams through it without a shuffle.
    """
    return entities.crossJoin(F.broadcast(transfer_dates(transfers)))


def rule_exceptions(df: DataFrame, rules: Sequence[tuple[str, Column]], label: str = "problem") -> DataFrame:
    """One row per (row, rule broken), labelled; all rules are checked in one scan."""
    labels = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return (df.withColumn(label, F.explode(F.array_compact(labels))))


def fuel_rules(capacity: str = "capacity") -> list[tuple[str, Column]]:
    """The two fuel-transfer rules: a bad meter status, or more fuel than the tank holds."""
    bad_meter = ((F.col("meter_reading_status") >= 2) | (F.col("odometer_reading_status") >= 2))
    overfuel = F.col("quantity") > F.col(capacity)
    return [("Bad Meter Reading", F.coalesce(bad_meter, F.lit(False))),
            ("Overfuel", F.coalesce(overfuel, F.lit(False)))]


def last_seen(df: DataFrame, keys: Sequence[str], ts: str, cutoff) -> DataFrame:
    """Latest date (and number of events) per key among events dated on or before ``cutoff``."""
    return (df.filter(F.to_date(ts) <= day(cutoff))
            .groupBy(*keys)
            .agg(F.max(F.to_date(ts)).alias("last_date"), F.count(F.lit(1)).alias("events")))


def efficiency_label(miles, hours, gallons) -> Column:
    """Fuel efficiency as text from whole miles, whole hours and gallons.

    Empty when miles and hours are each NULL or 0; ``H Hours @ x GPH`` (gallons
    per hour) when miles are NULL; otherwise ``M Miles @ y MPG``, so zero miles
    with hours still read as miles. Ratios print with two decimals, rounded
    half up; an undefined ratio prints empty.
    """
    m, h, g = miles, hours, gallons

    def ratio(a, b):
        return F.coalesce(decimal_text(F.try_divide(a, b)), F.lit(""))

    return (F.when((F.coalesce(m, F.lit(0)) == 0) & (F.coalesce(h, F.lit(0)) == 0), F.lit(""))
            .when(m.isNull(), F.concat(h.cast("string"), F.lit(" Hours @ "), ratio(g, h), F.lit(" GPH")))
            .otherwise(F.concat(m.cast("string"), F.lit(" Miles @ "), ratio(m, g), F.lit(" MPG"))))
