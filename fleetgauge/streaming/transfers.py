"""Streaming jobs over arriving fuel-transfer files.

Each job reads the files as a stream with the declared schema and adds every
micro-batch with ``foreachBatch`` to its tables, as plain Parquet in a folder
named by the batch id. Spark's checkpoint records which files each batch
covered; a batch replayed after a restart adds the same rows again, which
readers count once, so the tables end up exactly as if every file were
processed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.operators.fuel import fuel_rules, rule_exceptions
from fleetgauge.functions import start_of
from fleetgauge.operators.sequence import in_ranges, scan_ranges
from fleetgauge.session import written
from fleetgauge.sinks.tables import add_batch, keep_one_per_key, read_batches
from fleetgauge.sources.ingest import split_valid, transfer_rules
from fleetgauge.sources.tables import SCHEMAS

STATE_COLUMNS = ["transfer_id", "modified_at", "transfer_date", "transfer_type", "fluid_code",
                 "source_container_id", "destination_container_id", "quantity", "meter_reading",
                 "odometer_reading", "employee_id", "location_id"]


def transfer_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving transfer files as a stream, with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["fuel_transfers"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


STATE_SCHEMA = StructType([SCHEMAS["fuel_transfers"][c] for c in STATE_COLUMNS])


def versions_before(spark: SparkSession, target: str, batch: int) -> DataFrame:
    """The latest version of each transfer among the batches before ``batch``."""
    seen = read_batches(spark, target, STATE_SCHEMA).filter(F.col("batch") < batch).drop("batch")
    return keep_one_per_key(seen, ["transfer_id"], ["modified_at"])


def current_transfers(spark: SparkSession, target: str) -> DataFrame:
    """The latest version of each transfer in a table of transfer versions."""
    return keep_one_per_key(read_batches(spark, target, STATE_SCHEMA).drop("batch"), ["transfer_id"], ["modified_at"])


def upsert_transfers(spark: SparkSession, rows: DataFrame, target: str, batch: int = 0) -> DataFrame:
    """Merge transfer versions into the current-state table (latest ``modified_at`` wins); returns it.

    The result doesn't depend on how rows are split into batches, on their order, or on their numbers,
    and adding rows twice changes nothing.
    """
    add_batch(rows.select(*STATE_COLUMNS), target, batch)
    return current_transfers(spark, target)


def stream_transfer_upserts(spark: SparkSession, source: str, target: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously upsert arriving transfers into ``target/state``; bad rows to ``target/quarantine``.

    Returns the current-state table once every available file is processed.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = split_valid(batch, transfer_rules())
        add_batch(bad, f"{target}/quarantine", batch_id)
        add_batch(good.select(*STATE_COLUMNS), f"{target}/state", batch_id)

    _run(transfer_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(handle), checkpoint)
    return current_transfers(spark, f"{target}/state")


ALERT_SCHEMA = "transfer_id string, problem string, first_version timestamp_ntz, quantity decimal(12,2)"


def stream_exception_alerts(spark: SparkSession, source: str, containers: DataFrame, target: str,
                            checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raise one alert per (transfer, problem) as soon as any version breaks a fuel rule.

    The tank lookup is a static table joined to every micro-batch. Readers of
    the alert table take, per (transfer, problem), the earliest breaking
    version, so resends and later versions never add a second alert.
    """
    caps = containers.select(F.col("container_id").alias("destination_container_id"), "capacity")

    def handle(batch: DataFrame, batch_id: int) -> None:
        alerts = (rule_exceptions(batch.join(caps, "destination_container_id", "left"), fuel_rules())
                  .select("transfer_id", "problem", F.col("modified_at").alias("first_version"), "quantity"))
        add_batch(alerts, target, batch_id)

    _run(transfer_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(handle), checkpoint)
    alerts = read_batches(spark, target, ALERT_SCHEMA).drop("batch")
    return keep_one_per_key(alerts, ["transfer_id", "problem"], ["first_version"], newest=False)


def hourly_flow(state: DataFrame) -> DataFrame:
    """Outflow and inflow per container and hour over current transfer versions."""
    zero = F.lit(0).cast("decimal(38,2)")
    return (_flow_deltas(state, 1)
            .groupBy("container_id", "hour")
            .agg(F.coalesce(F.sum("d_out").cast("decimal(38,2)"), zero).alias("outflow"),
                 F.coalesce(F.sum("d_in").cast("decimal(38,2)"), zero).alias("inflow")))


def _flow_deltas(rows: DataFrame, sign) -> DataFrame:
    """Each transfer's contribution to its two (container, hour) cells, times ``sign``.

    ``d_out``/``d_in`` carry quantities and ``n_out``/``n_in`` transfer counts,
    so that a cell can be removed when no transfer touches it any more.
    """
    sign = sign if isinstance(sign, Column) else F.lit(sign)
    hour = start_of("transfer_date", 3600)
    legs = F.array(
        F.struct(F.col("source_container_id").alias("container_id"), F.lit(True).alias("out")),
        F.struct(F.col("destination_container_id").alias("container_id"), F.lit(False).alias("out")))
    q = F.col("quantity") * sign
    return (rows.select(hour.alias("hour"), q.alias("q"), sign.alias("s"), F.explode(legs).alias("leg"))
            .filter(F.col("leg.container_id").isNotNull())
            .select(F.col("leg.container_id").alias("container_id"), "hour",
                    F.when(F.col("leg.out"), F.col("q")).alias("d_out"),
                    F.when(~F.col("leg.out"), F.col("q")).alias("d_in"),
                    F.when(F.col("leg.out"), F.col("s")).otherwise(0).alias("n_out"),
                    F.when(~F.col("leg.out"), F.col("s")).otherwise(0).alias("n_in")))


FLOW_SCHEMA = "container_id string, hour timestamp_ntz, outflow decimal(38,2), inflow decimal(38,2), n_out bigint, n_in bigint"


def _cell_deltas(deltas: DataFrame) -> DataFrame:
    """Per-cell sums of transfer contributions, in the flow table's columns."""
    zero = F.lit(0).cast("decimal(38,2)")
    return (deltas.groupBy("container_id", "hour")
            .agg(F.coalesce(F.sum("d_out"), zero).cast("decimal(38,2)").alias("outflow"),
                 F.coalesce(F.sum("d_in"), zero).cast("decimal(38,2)").alias("inflow"),
                 F.sum("n_out").cast("bigint").alias("n_out"), F.sum("n_in").cast("bigint").alias("n_in")))


def stream_hourly_flow(spark: SparkSession, source: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain hourly inflow and outflow per container from the latest version of each transfer.

    Each batch adds its versions to the state table and what they change to the flow table: the winning
    version of each touched transfer adds its quantities, the version it replaces subtracts them. Readers
    add up the changes per (container, hour), so late versions correct their cells.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        good = batch.filter(F.col("transfer_id").isNotNull()).select(*STATE_COLUMNS)
        before = versions_before(spark, f"{target}/state", batch_id).join(good.select("transfer_id").distinct(), "transfer_id", "left_semi")
        after = keep_one_per_key(before.unionByName(good), ["transfer_id"], ["modified_at"])
        changes = _flow_deltas(after, 1).unionByName(_flow_deltas(before, -1))
        add_batch(_cell_deltas(changes), f"{target}/flow", batch_id)
        add_batch(good, f"{target}/state", batch_id)

    _run(transfer_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(handle), checkpoint)
    # A batch has one row for each cell; a repeated batch has the same one again.
    changes = read_batches(spark, f"{target}/flow", FLOW_SCHEMA).distinct()
    total = lambda c: F.sum(c).cast("decimal(38,2)").alias(c)
    touching = F.sum(F.col("n_out") + F.col("n_in")).alias("touching")
    return (changes.groupBy("container_id", "hour").agg(total("outflow"), total("inflow"), touching).filter("touching > 0")
            .select("container_id", "hour", "outflow", "inflow"))


ROUND_COLUMNS = ["employee_id", "started_at", "ended_at", "transfers", "gallons", "tanks"]
ROUND_SCHEMA = ("employee_id string, started_at timestamp_ntz, ended_at timestamp_ntz, transfers bigint, "
                                  "gallons decimal(38,2), tanks bigint")


def fueler_rounds(transfers: DataFrame, hours: float = 2) -> DataFrame:
    """Runs of a fueler's transfers of which each is at most ``hours`` after the one before it."""
    key, order = ["employee_id"], ["transfer_date", "transfer_id"]
    rows = transfers.filter("employee_id IS NOT NULL").select(*key, *order, "quantity", "destination_container_id")
    pause = F.timestamp_diff("MICROSECOND", F.col("previous_transfer_date"), F.col("transfer_date"))
    marked = scan_ranges(in_ranges(rows, key, order), key, order, lag_cols=["transfer_date"]).withColumn(
        "starts", F.when(F.col("is_first") | (pause > int(hours * 3_600_000_000)), 1).otherwise(0)).drop("is_first", "previous_transfer_date")
    return (scan_ranges(written(marked, "rounds"), key, order, sum_cols=["starts"]).groupBy("employee_id", "running_starts")
            .agg(F.min("transfer_date").alias("started_at"), F.max("transfer_date").alias("ended_at"), F.count(F.lit(1)).alias("transfers"),
                 F.sum("quantity").cast("decimal(38,2)").alias("gallons"), F.count_distinct("destination_container_id").alias("tanks"))
            .drop("running_starts"))


def stream_fueler_rounds(spark: SparkSession, source: str, target: str, checkpoint: str, hours: float = 2,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow each fueler's rounds as transfers arrive, from the latest version of each transfer.

    A late transfer can join two rounds and a correction can split one, so each batch writes anew the
    rounds of the fuelers that it touches: those of its versions and of the versions they replace.
    Readers take each fueler's rounds from the last batch that has any row of theirs; a fueler who lost
    all transfers has one without times.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        known = versions_before(spark, f"{target}/state", batch_id)
        # Every use of the batch itself reads all columns of its source files, so it is used once and then read from the state.
        add_batch(batch.filter(F.col("transfer_id").isNotNull()).select(*STATE_COLUMNS), f"{target}/state", batch_id)
        good = read_batches(spark, f"{target}/state", STATE_SCHEMA).filter(F.col("batch") == batch_id).drop("batch")
        replaced = known.join(good.select("transfer_id").distinct(), "transfer_id", "left_semi")
        fuelers = written(replaced.select("employee_id").union(good.select("employee_id")).filter("employee_id IS NOT NULL").distinct(), "fuelers")
        latest = keep_one_per_key(known.unionByName(good), ["transfer_id"], ["modified_at"]).join(fuelers, "employee_id", "left_semi")
        rounds = fuelers.join(fueler_rounds(latest, hours), "employee_id", "left")
        add_batch(rounds.select(*ROUND_COLUMNS), f"{target}/rounds", batch_id)

    _run(transfer_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(handle), checkpoint)
    rounds = read_batches(spark, f"{target}/rounds", ROUND_SCHEMA).distinct()
    last = rounds.groupBy("employee_id").agg(F.max("batch").alias("batch"))
    return rounds.join(last, ["employee_id", "batch"]).filter("started_at IS NOT NULL").select(*ROUND_COLUMNS)
