"""Named data quality queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from veilframe.dataset import (
    AS_OF,
    build_job_settings,
    read_table,
    load_recorded_runs,
    table_path,
    create_working_copy,
)
from veilframe.quality import (
    deliveries,
    json_audit,
    raw_audit,
    repair,
    replays,
    validation,
)
from veilframe.schemas import PERSONS_SCHEMA
from veilframe.sources.tables import Table
from veilframe.workspace import make_output_path


def field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing keys and invalid values per policy field in the accepted JSON records."""
    return json_audit.field_audit(read_table(spark, data_dir, "json_persons"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and types in the JSON records to detect any the policy doesn't cover."""
    return json_audit.schema_drift(read_table(spark, data_dir, "json_persons"))


def raw_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records, redeliveries and data quality issues per fetch day."""
    return raw_audit.quality_by_day(read_table(spark, data_dir, "raw_persons"), AS_OF)


def residual_identifier_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw records whose city or email provider contains their own name, phone or address."""
    return raw_audit.find_residual_identifiers(
        read_table(spark, data_dir, "raw_persons")
    )


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a country's record count is unusually high or low."""
    return raw_audit.detect_volume_anomalies(read_table(spark, data_dir, "raw_persons"))


def replayed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find API responses that duplicate an earlier page of records."""
    return replays.replayed_pages(read_table(spark, data_dir, "api_responses"))


def stored_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that fail each of the table's seven validation checks."""
    stored_df = spark.read.parquet(table_path(data_dir, "stored_persons"))
    return validation.validate_persons(
        stored_df, read_table(spark, data_dir, "countries")
    )


def import_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the export from other sites into a new table and count rows by site and outcome."""
    output_dir = make_output_path(spark, "import")
    return validation.import_with_quarantine(
        Table(spark, f"{output_dir}/persons", PERSONS_SCHEMA),
        table_path(data_dir, "incoming_persons"),
        f"{output_dir}/quarantine",
        count_by=["source_site"],
    )


def stored_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the persons table with identifiers from unvalidated imports removed."""
    output_dir = make_output_path(spark, "repair")
    persons = create_working_copy(spark, data_dir, output_dir)
    repair.repair_table(persons, build_job_settings(output_dir))
    return persons.read()


def failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run that can't be stored, with its first failed page and that page's error."""
    return deliveries.find_first_failed_pages(*load_recorded_runs(spark, data_dir))


def run_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each complete run for short pages and records outside its gender or birthday filter."""
    return deliveries.audit_deliveries(*load_recorded_runs(spark, data_dir))
