"""Helpers for a data folder of named Parquet tables, and defaults for the named queries."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from veilframe import schemas
from veilframe.anonymize.policy import PrivacySettings
from veilframe.plans.runs import JobSettings
from veilframe.reporting.questions import ReportSettings
from veilframe.sources.paging import RecordedService
from veilframe.sources.tables import Table

# Reference date for ages and target email provider used by the named queries.
AS_OF = dt.date(2025, 6, 1)
PROVIDER = "mailbay.example"

# Makes the named queries reproducible. Data shared outside the team needs a secret seed instead.
PUBLIC_SEED = "42"

PRIVACY_SETTINGS = PrivacySettings(seed=PUBLIC_SEED, as_of=AS_OF)
REPORT_SETTINGS = ReportSettings(provider=PROVIDER)

_TABLE_SCHEMAS = {
    "api_responses": schemas.RESPONSES_SCHEMA,
    "countries": schemas.COUNTRIES_SCHEMA,
    "directory_entries": schemas.DIRECTORY_SCHEMA,
    "fetch_runs": schemas.RUNS_SCHEMA,
    "field_catalog": schemas.FIELD_CATALOG_SCHEMA,
    "json_persons": schemas.JSON_LINES_SCHEMA,
    "raw_persons": schemas.RAW_RECORDS_SCHEMA,
    "stored_persons": schemas.PERSONS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = (
        spark.read.schema(_TABLE_SCHEMAS[name])
        if name in _TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def load_recorded_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RecordedService]:
    """Return the fetch runs and a service that replays their recorded API responses."""
    service = RecordedService(read_table(spark, data_dir, "api_responses"))
    return read_table(spark, data_dir, "fetch_runs"), service


def create_working_copy(spark: SparkSession, data_dir: str, output_dir: str) -> Table:
    """Copy ``stored_persons`` to a table in ``output_dir``, since data folders are read-only."""
    persons_table = Table(spark, f"{output_dir}/persons", schemas.PERSONS_SCHEMA)
    persons_table.append(read_table(spark, data_dir, "stored_persons"), load="initial")
    return persons_table


def build_job_settings(output_dir: str) -> JobSettings:
    """Build settings for a job that writes its persons table and report to ``output_dir``."""
    return JobSettings(
        f"{output_dir}/persons",
        f"{output_dir}/report.json",
        privacy=PRIVACY_SETTINGS,
        report=REPORT_SETTINGS,
    )
