"""Streaming ingestion jobs that de-identify records on arrival."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from veilframe.anonymize.policy import (
    PrivacySettings,
    generalize_records,
    build_person_policy,
)
from veilframe.anonymize.screening import (
    accepted,
    select_rejected_records,
    validate_json_text,
    validate_response_records,
)
from veilframe.plans.runs import JobSettings
from veilframe.reporting.cumulative import CumulativeReport
from veilframe.reporting.views import define_views
from veilframe.schemas import (
    BIGINT,
    INT,
    STRING,
    TIMESTAMP,
    struct_of,
    persons_schema_with_keys,
)
from veilframe.sources.envelopes import BAD_RESPONSES_SCHEMA, bad_responses
from veilframe.sources.tables import Table
from veilframe.streaming.runtime import (
    Progress,
    deduplicate_stream,
    start_foreach_batch_query,
)
from veilframe.workspace import cached

PERSONS_BY_RESPONSE_SCHEMA = persons_schema_with_keys(response_id=BIGINT, record_no=INT)
PERSONS_BY_LINE_SCHEMA = persons_schema_with_keys(line_id=BIGINT, landed_at=TIMESTAMP)
REJECTED_LINES_SCHEMA = struct_of(line_id=BIGINT, landed_at=TIMESTAMP, reason=STRING)

DISTINCT_RECORDS_SCHEMA = struct_of(
    record_id=BIGINT,
    gender=STRING,
    country=STRING,
    city=STRING,
    email_provider=STRING,
    age_group=STRING,
)


def ingest_responses(
    responses: DataFrame, job: JobSettings, set_aside_path: str, progress: Progress
) -> StreamingQuery:
    """Append person records from valid responses to the table, and refresh the views and report.

    Invalid responses are recorded in a quarantine table at ``set_aside_path`` and don't fail the job.
    """
    spark = responses.sparkSession
    persons = Table(spark, job.table_path, PERSONS_BY_RESPONSE_SCHEMA)
    quarantine = Table(spark, set_aside_path, BAD_RESPONSES_SCHEMA)
    report = CumulativeReport(persons, job.report)
    # After this call, every append refreshes the catalog table that backs the views.
    define_views(persons, job.database)

    def process_batch(batch_df: DataFrame, load: str) -> None:
        with cached(batch_df):
            persons.append(accepted(batch_df), load)
            quarantine.append(bad_responses(batch_df), load)
        report.write(job.report_path)

    validated = validate_response_records(responses, job.privacy)
    return start_foreach_batch_query(
        validated, process_batch, progress, [persons, quarantine]
    )


def ingest_json_lines(
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    privacy: PrivacySettings,
    progress: Progress,
) -> StreamingQuery:
    """De-identify and append valid lines, and quarantine invalid ones without their payload."""
    persons = Table(lines.sparkSession, table_path, PERSONS_BY_LINE_SCHEMA)
    quarantine = Table(lines.sparkSession, quarantine_path, REJECTED_LINES_SCHEMA)
    passthrough_cols = ["line_id", "landed_at"]

    def process_batch(batch_df: DataFrame, load: str) -> None:
        with cached(batch_df):
            persons.append(accepted(batch_df), load)
            quarantine.append(
                select_rejected_records(batch_df, *passthrough_cols), load
            )

    validated = validate_json_text(
        lines, "payload", build_person_policy(privacy, ["line_id"]), passthrough_cols
    )
    return start_foreach_batch_query(
        validated, process_batch, progress, [persons, quarantine]
    )


def distinct_records(raw: DataFrame, privacy: PrivacySettings) -> DataFrame:
    """Deduplicate a stream's valid records, generalizing them before they reach the state store."""
    generalized = generalize_records(raw, privacy, "record_id").withColumnsRenamed(
        {"email": "email_provider", "birthday": "age_group"}
    )
    return deduplicate_stream(
        generalized.select(DISTINCT_RECORDS_SCHEMA.names), "record_id"
    )


def ingest_distinct_records(
    raw: DataFrame, table_path: str, privacy: PrivacySettings, progress: Progress
) -> StreamingQuery:
    """Append each record to the table on first delivery, and ignore redeliveries."""
    table = Table(raw.sparkSession, table_path, DISTINCT_RECORDS_SCHEMA)
    return start_foreach_batch_query(
        distinct_records(raw, privacy), table.append, progress, [table]
    )
