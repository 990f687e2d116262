"""Streaming jobs over arriving warehouse transaction-log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions import epoch_micros
from fleetgauge.sinks.tables import add_batch, keep_one_per_key, read_batches
from fleetgauge.sources.tables import SCHEMAS

# Entries may arrive this long after their event time and must still count.
ALLOWED_LATENESS = "45 days"


def log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving log files as a stream, with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["wh_tran_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def stream_log_load(spark: SparkSession, source: str, target: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Load every log row exactly once into ``target/log`` (by ingest_date); bad rows to quarantine.

    Both outputs are Spark's file sink, whose commit log and the query
    checkpoint make each file's rows land exactly once across restarts.
    Rows with a NULL id or type are quarantined.
    """
    rows = log_stream(spark, source, max_files_per_trigger).withColumn("ingest_date", F.to_date("end_tran_date"))
    bad = F.col("tran_log_id").isNull() | F.col("tran_type").isNull()
    good_q = (rows.filter(~bad).writeStream.format("parquet").partitionBy("ingest_date")
              .option("path", f"{target}/log").option("checkpointLocation", f"{checkpoint}/log")
              .trigger(availableNow=True).start())
    bad_q = (rows.filter(bad).writeStream.format("parquet")
             .option("path", f"{target}/quarantine").option("checkpointLocation", f"{checkpoint}/quarantine")
             .trigger(availableNow=True).start())
    good_q.awaitTermination()
    bad_q.awaitTermination()
    return spark.read.parquet(f"{target}/log")


COUNT_SCHEMA = "wh_id string, tran_type string, window_start timestamp_ntz, entries bigint, quantity bigint"


def stream_hourly_counts(spark: SparkSession, source: str, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly entry counts and quantities per warehouse and type, by event time.

    A watermark of 45 days bounds the aggregation state while still counting
    entries that arrive up to 45 days late. Each batch adds the windows it
    updated to the count table, and readers take each window's last count.
    """
    rows = log_stream(spark, source, max_files_per_trigger).filter(F.col("end_tran_date").isNotNull())
    # Event time as an instant counted from the zone-less epoch, so windows
    # fall on the log's own clock hours whatever the session time zone.
    counts = (rows.withColumn("event_time", F.timestamp_micros(epoch_micros("end_tran_date")))
              .withWatermark("event_time", ALLOWED_LATENESS)
              .groupBy("wh_id", "tran_type", F.window("event_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("entries"), F.sum("tran_qty").cast("bigint").alias("quantity")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        start = F.timestamp_add("MICROSECOND", F.unix_micros("w.start"),
                                F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
        windows = batch.select("wh_id", "tran_type", start.alias("window_start"),
                               "entries", "quantity")
        add_batch(windows, target, batch_id)

    query = (counts.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    counts = read_batches(spark, target, COUNT_SCHEMA)
    return keep_one_per_key(counts, ["wh_id", "tran_type", "window_start"], ["batch"]).drop("batch")
