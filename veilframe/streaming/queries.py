"""Named queries that replay a data directory through the streaming jobs and return their output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from veilframe.dataset import (
    PRIVACY_SETTINGS,
    REPORT_SETTINGS,
    build_job_settings,
    read_table,
)
from veilframe.functions.dates import utc_day
from veilframe.reporting.report import flatten_report, load_report
from veilframe.sources.tables import Table
from veilframe.streaming import completion, ingest, running_report, threshold, windows
from veilframe.streaming.replay import replay
from veilframe.workspace import make_output_path


def incremental_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all responses with one mid-stream restart, and return the persons table."""
    output_dir = make_output_path(spark, "ingest")
    job = build_job_settings(output_dir)
    start_query = partial(
        ingest.ingest_responses, job=job, set_aside_path=f"{output_dir}/bad-responses"
    )
    responses = read_table(spark, data_dir, "api_responses")
    replay([responses], start_query, f"{output_dir}/progress", batches_per_start=(2, 1))
    return Table(spark, job.table_path, ingest.PERSONS_BY_RESPONSE_SCHEMA).read()


def stream_anonymize_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route JSON records to the persons or quarantine table, and count them by day and outcome."""
    output_dir = make_output_path(spark, "ingest-lines")
    persons = Table(spark, f"{output_dir}/persons", ingest.PERSONS_BY_LINE_SCHEMA)
    quarantine = Table(spark, f"{output_dir}/quarantine", ingest.REJECTED_LINES_SCHEMA)
    start_query = partial(
        ingest.ingest_json_lines,
        table_path=persons.path,
        quarantine_path=quarantine.path,
        privacy=PRIVACY_SETTINGS,
    )
    replay(
        [read_table(spark, data_dir, "json_persons")],
        start_query,
        f"{output_dir}/progress",
    )
    return (
        persons.read()
        .unionByName(quarantine.read(), allowMissingColumns=True)
        .groupBy(
            utc_day(col("landed_at")).alias("landed_day"),
            coalesce("reason", lit("stored")).alias("outcome"),
            col("birthday").alias("age_group"),
        )
        .agg(count("*").alias("line_count"))
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid raw records, deduplicated across micro-batches."""
    output_dir = make_output_path(spark, "distinct-records")
    table = Table(spark, f"{output_dir}/records", ingest.DISTINCT_RECORDS_SCHEMA)
    start_query = partial(
        ingest.ingest_distinct_records, table_path=table.path, privacy=PRIVACY_SETTINGS
    )
    replay([_read_raw_records(spark, data_dir)], start_query, f"{output_dir}/progress")
    return table.read()


def stream_threshold_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that were released once their equivalence class reached five members."""
    output_dir = make_output_path(spark, "threshold-release")
    table = Table(spark, f"{output_dir}/released", threshold.RELEASED_RECORDS_SCHEMA)
    start_query = partial(
        threshold.release_in_groups, table_path=table.path, privacy=PRIVACY_SETTINGS
    )
    replay([_read_raw_records(spark, data_dir)], start_query, f"{output_dir}/progress")
    return table.read()


def stream_running_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw records and return the entries of the final report."""
    output_dir = make_output_path(spark, "running-report")
    path = f"{output_dir}/report.json"
    start_query = partial(
        running_report.report_continuously,
        report_path=path,
        privacy=PRIVACY_SETTINGS,
        settings=REPORT_SETTINGS,
    )
    replay([_read_raw_records(spark, data_dir)], start_query, f"{output_dir}/progress")
    return flatten_report(load_report(spark, path))


def stream_half_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people, provider users and seniors per country and 30-minute fetch time window."""
    output_dir = make_output_path(spark, "arrival-counts")
    table = windows.arrival_counts_table(spark, f"{output_dir}/counts")
    start_query = partial(
        windows.count_arrivals,
        table=table,
        privacy=PRIVACY_SETTINGS,
        settings=REPORT_SETTINGS,
    )
    replay([_read_raw_records(spark, data_dir)], start_query, f"{output_dir}/progress")
    return table.read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service health metrics over two-hour windows that slide every 30 minutes."""
    output_dir = make_output_path(spark, "fetch-health")
    table = windows.fetch_health_table(spark, f"{output_dir}/health")
    responses = read_table(spark, data_dir, "api_responses").drop("body")
    replay(
        [responses],
        partial(windows.watch_fetch_health, table=table),
        f"{output_dir}/progress",
    )
    return table.read()


def stream_run_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run completion notices produced from the run and response streams."""
    output_dir = make_output_path(spark, "run-completion")
    notices = Table(spark, f"{output_dir}/notices", completion.COMPLETION_NOTICE_SCHEMA)
    start_query = partial(completion.announce_completed_runs, notices_path=notices.path)
    tables = [
        read_table(spark, data_dir, name) for name in ("fetch_runs", "api_responses")
    ]
    replay(tables, start_query, f"{output_dir}/progress")
    return notices.read()


def _read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records, pruning identifiers that no streaming job uses to avoid copying them."""
    pruned_address = struct("address.country", "address.city")
    return read_table(spark, data_dir, "raw_persons").select(
        "record_id",
        "fetched_at",
        "gender",
        "email",
        "birthday",
        when(col("address").isNotNull(), pruned_address).alias("address"),
    )
