"""Named queries that de-identify the tables in a data directory."""

from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from veilframe.anonymize import sensitivity
from veilframe.anonymize.policy import (
    PASSTHROUGH_FIELDS,
    apply_policy,
    keep,
    mask,
    mask_identifiers,
    build_person_policy,
)
from veilframe.anonymize.screening import (
    COORDINATE_FIELDS,
    accepted,
    select_rejected_records,
    validate_json_text,
    validate_typed_records,
)
from veilframe.anonymize.store import append_accepted_records
from veilframe.dataset import AS_OF, PRIVACY_SETTINGS, PUBLIC_SEED, read_table
from veilframe.functions import dates, jitter
from veilframe.functions.bands import band
from veilframe.functions.contacts import email_provider
from veilframe.records import deduplicate_records
from veilframe.schemas import BIGINT, PERSONS_SCHEMA, persons_schema_with_keys
from veilframe.sources.tables import Table
from veilframe.workspace import make_output_path


def email_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the email provider from each raw record."""
    raw_df = read_table(spark, data_dir, "raw_persons")
    return raw_df.select(
        "record_id", email_provider(col("email")).alias("email_provider")
    )


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw record's age in completed years and its ten-year age band."""
    raw_df = read_table(spark, data_dir, "raw_persons")
    ages_df = raw_df.select("record_id", dates.age(col("birthday"), AS_OF).alias("age"))
    return ages_df.withColumn("age_group", dates.age_to_band(col("age")))


def coordinate_jitter(
    spark: SparkSession, data_dir: str, seed: str = PUBLIC_SEED
) -> DataFrame:
    """Return each raw record's coordinates after the default jitter, with per-axis step counts."""
    apply_jitter = partial(
        jitter.jitter_by_steps, row_key=[col("record_id")], seed=seed
    )
    return read_table(spark, data_dir, "raw_persons").select(
        "record_id",
        jitter.jitter_step_count(col("address.latitude")).alias("lat_steps"),
        jitter.jitter_step_count(col("address.longitude")).alias("lon_steps"),
        *(
            apply_jitter(col("address")[axis], axis=axis).alias(axis)
            for axis in COORDINATE_FIELDS
        ),
    )


def coordinate_jitter_within_radius(
    spark: SparkSession, data_dir: str, seed: str = PUBLIC_SEED
) -> DataFrame:
    """Add uniform noise of at most 10 km per axis to each deduplicated record's coordinates."""
    apply_jitter = partial(
        jitter.jitter_within_radius, row_key=[col("record_id")], seed=seed
    )
    raw_df = read_table(spark, data_dir, "raw_persons")
    return deduplicate_records(
        raw_df, "address.latitude", "address.longitude"
    ).withColumns(
        {axis: apply_jitter(col(axis), axis=axis) for axis in COORDINATE_FIELDS}
    )


def flatten_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the top-level and nested policy fields of each valid JSON record."""
    json_df = read_table(spark, data_dir, "json_persons")
    passthrough_policy = dict.fromkeys(PERSONS_SCHEMA.names, keep)
    return accepted(
        validate_json_text(json_df, "payload", passthrough_policy, carry=["line_id"])
    )


def retain_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the raw record fields that may be published unchanged."""
    allowlist_policy = dict.fromkeys(PASSTHROUGH_FIELDS, keep)
    return apply_policy(read_table(spark, data_dir, "raw_persons"), allowlist_policy)


def mask_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask every direct identifier in another site's export, regardless of its value."""
    incoming_df = read_table(spark, data_dir, "incoming_persons")
    return mask_identifiers(incoming_df, PRIVACY_SETTINGS, also_keep=["source_site"])


def anonymize_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-identify the typed raw records, write them to a new table and read it back."""
    raw_df = read_table(spark, data_dir, "raw_persons")
    table = Table(
        spark,
        make_output_path(spark, "persons"),
        persons_schema_with_keys(record_id=BIGINT),
    )
    key_cols = ["record_id"]
    append_accepted_records(
        validate_typed_records(
            raw_df, build_person_policy(PRIVACY_SETTINGS, key_cols), carry=key_cols
        ),
        table,
    )
    return table.read()


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the read, de-identified and stored counts for one write, plus the table row count."""
    raw_df = read_table(spark, data_dir, "raw_persons")
    table = Table(spark, make_output_path(spark, "persons"), PERSONS_SCHEMA)
    metrics = append_accepted_records(
        validate_typed_records(
            raw_df, build_person_policy(PRIVACY_SETTINGS, ["record_id"])
        ),
        table,
    )
    metric_cols = [
        lit(count).cast("long").alias(name) for name, count in asdict(metrics).items()
    ]
    return table.read().agg(*metric_cols, F.count("*").alias("table_rows"))


def anonymize_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-identify the JSON records into a new table, skipping invalid ones, and read it back."""
    json_df = read_table(spark, data_dir, "json_persons")
    table = Table(
        spark,
        make_output_path(spark, "persons"),
        persons_schema_with_keys(line_id=BIGINT),
    )
    key_cols = ["line_id"]
    append_accepted_records(
        validate_json_text(
            json_df,
            "payload",
            build_person_policy(PRIVACY_SETTINGS, key_cols),
            key_cols,
        ),
        table,
    )
    return table.read()


def reject_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine JSON records that can't be de-identified, storing only the key and reason."""
    json_df = read_table(spark, data_dir, "json_persons")
    key_cols = ["line_id"]
    rejected_df = select_rejected_records(
        validate_json_text(
            json_df,
            "payload",
            build_person_policy(PRIVACY_SETTINGS, key_cols),
            key_cols,
        ),
        *key_cols,
    )
    quarantine = Table(spark, make_output_path(spark, "quarantine"), rejected_df.schema)
    quarantine.append(rejected_df)
    return quarantine.read()


def custom_policy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-identify the customer table with a custom policy that buckets account balances."""
    policy = {
        "c_custkey": keep,
        "c_name": mask,
        "c_acctbal": lambda balance: band(balance, width=1000),
        "c_mktsegment": keep,
    }
    return apply_policy(read_table(spark, data_dir, "customer"), policy)


def select_by_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an export's masked and unmasked columns as two tables, and profile their columns."""
    annotated_df = sensitivity.declare_columns(
        read_table(spark, data_dir, "incoming_persons"),
        read_table(spark, data_dir, "field_catalog"),
    )
    output_dir = make_output_path(spark, "by-sensitivity")
    profiles = []
    for group, df in sensitivity.write_by_sensitivity(annotated_df, output_dir).items():
        profiles.append(sensitivity.profile_columns(df).withColumn("side", lit(group)))
    return reduce(DataFrame.unionByName, profiles).select(
        "field_name", "side", "position", "filled_rows", "clear_rows"
    )
