"""Named queries that run the end-to-end jobs on a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from veilframe.anonymize.policy import build_person_policy
from veilframe.anonymize.screening import accepted, validate_typed_records
from veilframe.dataset import (
    PRIVACY_SETTINGS,
    build_job_settings,
    read_table,
    load_recorded_runs,
    create_working_copy,
)
from veilframe.plans import merges, runs
from veilframe.reporting.cumulative import refresh_report
from veilframe.reporting.report import flatten_report, load_report
from veilframe.session import get_or_create_secret
from veilframe.workspace import make_output_path


def batch_run_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all successful runs to the persons table and return the written report's entries."""
    output_dir = make_output_path(spark, "batch")
    create_working_copy(spark, data_dir, output_dir)
    job = build_job_settings(output_dir)
    runs.run_batch(*load_recorded_runs(spark, data_dir), job)
    return flatten_report(load_report(spark, job.report_path))


def scheduled_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest scheduled runs into a new table and return each run's outcome and record counts."""
    job = build_job_settings(make_output_path(spark, "scheduled"))
    outcomes = runs.run_scheduled(*load_recorded_runs(spark, data_dir), job)
    return outcomes.select(
        "run_id",
        "outcome",
        "fetched_records",
        "anonymized_records",
        "stored_records",
        "table_rows",
    )


def incremental_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's entries after a second load, aggregated without rereading the first."""
    output_dir = make_output_path(spark, "incremental")
    persons = create_working_copy(spark, data_dir, output_dir)
    job = build_job_settings(output_dir)
    refresh_report(persons, job.report_path, job.report)
    raw = read_table(spark, data_dir, "raw_persons")
    persons.append(
        accepted(
            validate_typed_records(
                raw, build_person_policy(PRIVACY_SETTINGS, ["record_id"])
            )
        ),
        load="raw",
    )
    refresh_report(persons, job.report_path, job.report)
    return flatten_report(load_report(spark, job.report_path))


def report_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw records, in three loads, into a table of daily counts, and return it."""
    table = merges.daily_counts_table(spark, make_output_path(spark, "daily-counts"))
    raw = read_table(spark, data_dir, "raw_persons")
    for load_no, load in merges.split_loads_by_landing_time(
        raw, [_may_2025_timestamp(10), _may_2025_timestamp(20)]
    ).items():
        merges.merge_daily_counts(table, load, load_no)
    return table.read()


def latest_person_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw records, in two loads, into a table with one row per person, and return it.

    Set ``spark.veilframe.secret`` to get the same pseudonyms in every session.
    """
    table = merges.latest_persons_table(
        spark, make_output_path(spark, "latest-persons")
    )
    raw = read_table(spark, data_dir, "raw_persons")
    secret = get_or_create_secret(spark)
    for load_no, load in merges.split_loads_by_landing_time(
        raw, [_may_2025_timestamp(15)]
    ).items():
        merges.upsert_latest_persons(table, load, load_no, secret, PRIVACY_SETTINGS)
    return table.read().drop("fetched_at")


def _may_2025_timestamp(day: int) -> dt.datetime:
    return dt.datetime(2025, 5, day, tzinfo=dt.timezone.utc)
