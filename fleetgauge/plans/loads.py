"""Load, stream and delivery jobs over a folder of raw tables.

Each job writes below a fresh folder in the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) and returns the table it produced, read back.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions import day, month_start
from fleetgauge.operators.fuel import with_transfer_cost
from fleetgauge.plans import defaults as D
from fleetgauge.plans import equipment, fuel, work_orders
from fleetgauge.session import run_dir, shared_dir
from fleetgauge.sinks.export import export_manifest, export_report, run_reports
from fleetgauge.sinks.tables import add_batch, current_folder, make_current, read_batches, read_snapshot, write_snapshot
from fleetgauge.sources import FleetTables
from fleetgauge.sources import ingest
from fleetgauge.sources.tables import SCHEMAS, arriving_files, load_table, table_path
from fleetgauge.streaming import transfers as stream_transfers
from fleetgauge.streaming import warehouse as stream_warehouse


def ingest_fuel_transfers_job(spark: SparkSession, folder: str) -> DataFrame:
    out = ingest.ingest_fuel_transfers(spark, table_path(folder, "fuel_transfers"),
                                       run_dir(spark, "ingest_fuel_transfers"))
    return out.select("transfer_id", "modified_at", "transfer_date", "transfer_type",
                      "destination_container_id", "quantity", "transfer_month")


def upsert_fuel_transfers_job(spark: SparkSession, folder: str) -> DataFrame:
    batch = load_table(spark, folder, "fuel_transfers")
    return stream_transfers.upsert_transfers(spark, batch, run_dir(spark, "upsert_fuel_transfers"))


def stream_fuel_transfers_job(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "stream_fuel_transfers")
    state = stream_transfers.stream_transfer_upserts(spark, arriving_files(folder, "fuel_transfers"), base,
                                                     f"{base}/_checkpoint")
    return state.select("transfer_id", "modified_at", "transfer_date", "destination_container_id", "quantity")


def stream_fuel_exceptions_job(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "stream_fuel_exceptions")
    return stream_transfers.stream_exception_alerts(
        spark, arriving_files(folder, "fuel_transfers"), load_table(spark, folder, "fuel_containers"),
        f"{base}/alerts", f"{base}/_checkpoint")


def stream_tank_hourly_flow_job(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "stream_tank_hourly_flow")
    return stream_transfers.stream_hourly_flow(spark, arriving_files(folder, "fuel_transfers"), base,
                                               f"{base}/_checkpoint")


def stream_fueler_rounds_job(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "stream_fueler_rounds")
    return stream_transfers.stream_fueler_rounds(spark, arriving_files(folder, "fuel_transfers"), base, f"{base}/_checkpoint")


def stream_wh_tran_log_job(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "stream_wh_tran_log")
    out = stream_warehouse.stream_log_load(spark, arriving_files(folder, "wh_tran_log"), base, f"{base}/_checkpoint")
    return out.select("tran_log_id", "tran_type", "wh_id", "hu_id", "item_number", "tran_qty", "employee_id",
                      "location_id_2", "control_number_2", "end_tran_date", "ingest_date")


def stream_wh_log_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "stream_wh_log_counts")
    return stream_warehouse.stream_hourly_counts(spark, arriving_files(folder, "wh_tran_log"), f"{base}/counts",
                                                 f"{base}/_checkpoint")


def ingest_unit_log_job(spark: SparkSession, folder: str) -> DataFrame:
    out = ingest.ingest_unit_log(spark, table_path(folder, "unit_log"), run_dir(spark, "ingest_unit_log"))
    return out.select("entry_id", "equipment_id", "logged_at", "entry_kind", "reading", "hours", "task_name",
                      "notes", "log_date")


def ingest_labor_entries_job(spark: SparkSession, folder: str) -> DataFrame:
    out = ingest.ingest_labor_entries(spark, table_path(folder, "labor_entries"),
                                      run_dir(spark, "ingest_labor_entries"))
    return out.select("entry_id", "time_card_id", "mechanic_id", "work_order_id", "item_code_id", "work_date",
                      "regular_hours", "overtime_hours", "double_time_hours", "base_rate", "voided")


def ingest_part_issues_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_part_issues(spark, table_path(folder, "part_issues"), run_dir(spark, "ingest_part_issues"))


def ingest_work_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_work_orders(spark, table_path(folder, "work_orders"), run_dir(spark, "ingest_work_orders"))


def ingest_equipment_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    out = ingest.ingest_equipment_snapshot(spark, table_path(folder, "equipment"),
                                           run_dir(spark, "ingest_equipment_snapshot"), D.AS_OF)
    return out.select("equipment_id", "valid_from", "valid_to", "is_current", "accounting_code", "name",
                      "location_id", "job_id", "is_deleted")


def fuel_month_postings(transfers: DataFrame, containers: DataFrame) -> DataFrame:
    """Gallons and cost posted in each month for each unit owner and month of fuelling.

    Every version of a fuelling adds its own amounts in the month it was written and takes back those of
    the version before it. A month's postings therefore don't depend on anything written after it.
    """
    tanks = containers.filter("is_burn_tank").select(F.col("container_id").alias("destination_container_id"), "equipment_uid", F.lit(True).alias("burns"))
    versions = (with_transfer_cost(transfers.dropDuplicates(["transfer_id", "modified_at"])).join(tanks, "destination_container_id", "left")
                .select("transfer_id", "modified_at", F.when(F.col("transfer_type").isin(0, 1) & F.col("burns"), F.struct(
                    "equipment_uid", month_start("transfer_date").alias("fuel_month"), F.col("quantity").cast("decimal(38,2)").alias("gallons"),
                    F.coalesce("cost", F.lit(0)).cast("decimal(38,6)").alias("cost"))).alias("own")))
    # A transfer has few versions.
    before = F.lag("own").over(Window.partitionBy("transfer_id").orderBy("modified_at"))
    amounts = versions.withColumn("before", before).select(month_start("modified_at").alias("posted_month"), F.inline(F.array(
        F.struct("own", F.lit(1).alias("sign")), F.struct(F.col("before").alias("own"), F.lit(-1).alias("sign")))))
    total = lambda c, kind: F.sum(F.col(f"own.{c}") * F.col("sign")).cast(kind).alias(c)
    return (amounts.filter("own IS NOT NULL").groupBy("own.equipment_uid", "own.fuel_month", "posted_month")
            .agg(total("gallons", "decimal(38,2)"), total("cost", "decimal(38,6)")))


POSTING_SCHEMA = "equipment_uid string, fuel_month date, posted_month date, gallons decimal(38,2), cost decimal(38,6)"


def fuel_month_close(t: FleetTables, target: str, through=None) -> DataFrame:
    """Post the fuel of all months up to ``through`` (all there are by default) that aren't posted yet; returns all postings.

    Months in ``target`` stay as they are: what arrives later is posted in the month it arrives.
    """
    posted = read_batches(t.spark, target, POSTING_SCHEMA)
    last, number = posted.agg(F.max("posted_month"), F.max("batch")).first()
    new = fuel_month_postings(t.fuel_transfers, t.fuel_containers)
    if last is not None:
        new = new.filter(F.col("posted_month") > F.lit(last))
    if through is not None:
        new = new.filter(F.col("posted_month") <= day(through))
    add_batch(new, target, 0 if number is None else number + 1)
    return read_batches(t.spark, target, POSTING_SCHEMA).drop("batch").distinct()


def fuel_month_close_job(spark: SparkSession, folder: str) -> DataFrame:
    return fuel_month_close(FleetTables(spark, folder), run_dir(spark, "fuel_month_close"))


def nightly_fleet_load(spark: SparkSession, folder: str, target: str, snapshot_date) -> DataFrame:
    """Load the fleet tables of one night together; returns what became of the rows of each.

    All six go to a folder for the night, which becomes current in ``target`` once the last is written,
    so readers (see ``current_folder``) never see tables of two nights. A load that stopped goes on with
    the tables it lacks.
    """
    night = f"{target}/night={snapshot_date}"
    loads = {"fuel_transfers": ingest.ingest_fuel_transfers, "unit_log": ingest.ingest_unit_log, "labor_entries": ingest.ingest_labor_entries,
             "part_issues": ingest.ingest_part_issues, "work_orders": ingest.ingest_work_orders,
             "equipment": lambda *where: ingest.ingest_equipment_snapshot(*where, snapshot_date)}
    results = []
    for name, load in loads.items():
        done = read_snapshot(spark, f"{night}/_loaded/{name}")
        if done is None:
            source, own = table_path(folder, name), f"{night}/{name}"
            loaded, read = load(spark, source, own), load_table(spark, folder, name).count()
            # The other three keep every row; what they set aside are copies.
            checked = name in ("fuel_transfers", "unit_log", "labor_entries")
            bad = read_snapshot(spark, f"{own}/quarantine").count() if checked else 0
            kept = loaded.count() if checked else read
            done = write_snapshot(spark, f"{night}/_loaded/{name}", spark.createDataFrame([(name, read, kept, bad, read - kept - bad)], LOAD_SCHEMA))
        results.append(tuple(done.first()))
    if current_folder(spark, target) != night:
        make_current(spark, target, night)
    return spark.createDataFrame(results, LOAD_SCHEMA)


LOAD_SCHEMA = "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint, rows_dropped bigint"


def nightly_fleet_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return nightly_fleet_load(spark, folder, run_dir(spark, "nightly_fleet_load"), D.AS_OF)


def report_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the miles report as CSV and as Parquet; returns the export manifest."""
    base = run_dir(spark, "report_export")
    manifests = []
    for fmt in ("csv", "parquet"):
        path, rows = export_report(fuel.miles_driven_job(spark, folder), f"{base}/miles_driven.{fmt}", fmt)
        manifests.append(export_manifest(spark, "miles_driven", fmt, path, rows))
    return manifests[0].unionByName(manifests[1])


def scheduled_reports(t: FleetTables, start, end, as_of, code_from: str, code_to: str) -> dict:
    """The fleet reports of one period, as report name -> builder.

    The first of the three usage reports that is built writes the fuellings that all three count.
    """
    usage = cache(lambda: fuel.usage_tables(t))
    return {
        "miles_driven": lambda: fuel.miles_driven(usage(), start, end, code_from, code_to),
        "hours_used": lambda: fuel.hours_used(usage(), start, end, code_from, code_to),
        "fuel_efficiency": lambda: fuel.fuel_efficiency(usage(), start, end, code_from, code_to),
        "utilization_vs_reported": lambda: fuel.utilization_vs_reported(t, start, end),
        "fuel_exceptions": lambda: fuel.fuel_exceptions(t, as_of),
        "stale_meter_readings": lambda: equipment.stale_meter_readings(t, as_of),
        "work_order_costs": lambda: work_orders.work_order_costs(t, start, end),
        "work_orders_missing_codes": lambda: work_orders.work_orders_missing_codes(t),
    }


def scheduled_report_run(spark: SparkSession, folder: str, out_dir: str, start, end, as_of, code_from: str,
                         code_to: str) -> DataFrame:
    """Write the reports of one period below ``out_dir``; a run that stopped goes on where it was.

    Each set of parameters and tables has a folder of its own, so another period runs in full. Once
    all reports of a run are written, the next call starts a new run, which reads the tables anew.
    """
    values = "|".join(map(str, (folder, start, end, as_of, code_from, code_to)))
    own = f"{out_dir}/{hashlib.sha256(values.encode()).hexdigest()[:16]}"
    complete = read_snapshot(spark, f"{own}/_complete_runs")
    number = 0 if complete is None else complete.first()["runs"]
    results = run_reports(spark, scheduled_reports(FleetTables(spark, folder), start, end, as_of, code_from, code_to),
                          f"{own}/run={number}")
    write_snapshot(spark, f"{own}/_complete_runs", spark.createDataFrame([(number + 1,)], "runs int"))
    return results


def scheduled_report_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scheduled fleet reports of the default period in the shared folder."""
    return scheduled_report_run(spark, folder, f"{shared_dir(spark)}/scheduled_report_run", D.PERIOD_START, D.PERIOD_END,
                                D.AS_OF_TS, D.CODE_FROM, D.CODE_TO)


def publish_tables(spark: SparkSession, folder: str, schema: str) -> None:
    """Make the tables of a folder known to the session's catalog under a new schema."""
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{run_dir(spark, 'catalog')}'")
    for name in ("equipment", "unit_log", "fuel_containers", "fuel_transfers", "sites"):
        spark.catalog.createTable(f"{schema}.{name}", path=table_path(folder, name), source="parquet", schema=SCHEMAS[name])


def catalog_report_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """The location history, read from catalog tables by three-part name, with its cutoff as month/day/year text."""
    schema = f"spark_catalog.fleet_{uuid.uuid4().hex}"
    publish_tables(spark, folder, schema)
    return equipment.equipment_location_history(FleetTables.in_schema(spark, schema), "6/30/2025",
                                                D.LOCATION_CODE_FROM, D.LOCATION_CODE_TO)
