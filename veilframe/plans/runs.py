"""Fetch and de-identify person records, store each run atomically, and refresh the report.

Only the final response for each requested page is parsed, once. Response bodies are never
persisted, and intermediate data is already de-identified. Run outcomes are committed with the rows.
"""

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from veilframe.anonymize.policy import PrivacySettings
from veilframe.anonymize.screening import accepted, validate_response_records
from veilframe.operators.running import running_total
from veilframe.reporting.cumulative import refresh_report
from veilframe.reporting.questions import ReportSettings
from veilframe.reporting.views import define_views
from veilframe.schemas import (
    BIGINT,
    INT,
    PERSONS_SCHEMA,
    RUNS_SCHEMA,
    STRING,
    TIMESTAMP,
    struct_of,
)
from veilframe.sources.paging import (
    PAGE_KEY,
    FetchSettings,
    Service,
    highest_attempt,
    plan_requests,
)
from veilframe.sources.tables import Table, generate_load_name
from veilframe.workspace import materialized

log = logging.getLogger(__name__)

# One outcome per run. A failed run reports its first failed page and zero records.
RUN_OUTCOMES_SCHEMA = struct_of(
    run_id=BIGINT,
    scheduled_at=TIMESTAMP,
    outcome=STRING,
    fetched_records=BIGINT,
    anonymized_records=BIGINT,
    stored_records=BIGINT,
    failed_page=INT,
    problem=STRING,
    message=STRING,
)

_OUTCOMES_ATTACHMENT = "runs"


@dataclass(frozen=True)
class JobSettings:
    """Output locations and processing settings for a job.

    Attributes:
        table_path: Directory of the persons table, created if absent.
        report_path: Path of the JSON report, overwritten each time.
        database: Where the table and its views are registered; by default one per table path.
    """

    table_path: str
    report_path: str
    database: str | None = None
    fetch: FetchSettings = FetchSettings()
    privacy: PrivacySettings = field(default_factory=PrivacySettings)
    report: ReportSettings = ReportSettings()


def create_single_run(
    spark: SparkSession,
    run_id: int,
    total_persons: int,
    gender: str = "",
    birthday_start: str | None = None,
) -> DataFrame:
    """Create a runs DataFrame containing a single run, scheduled now."""
    values = (
        run_id,
        dt.datetime.now(dt.timezone.utc),
        total_persons,
        gender,
        birthday_start,
    )
    return (
        spark.range(1)
        .withColumns(dict(zip(RUNS_SCHEMA.names, map(lit, values))))
        .to(RUNS_SCHEMA)
    )


def run_batch(runs: DataFrame, service: Service, job: JobSettings) -> DataFrame:
    """Append the runs' records to the table, define the views and report on the whole table.

    Returns one ``RUN_OUTCOMES_SCHEMA`` row per run. Every call appends; see ``run_scheduled``.
    """
    persons = Table(runs.sparkSession, job.table_path, PERSONS_SCHEMA).create()
    outcomes = _store_runs(runs, service, persons, job)
    define_views(persons, job.database)
    refresh_report(persons, job.report_path, job.report)
    return outcomes


def run_scheduled(runs: DataFrame, service: Service, job: JobSettings) -> DataFrame:
    """Like ``run_batch``, but idempotent: stored runs are skipped and failed runs are retried.

    Returns the outcome of every input run, with ``table_rows`` as the running total of stored
    records over those runs in schedule order.
    """
    persons = Table(runs.sparkSession, job.table_path, PERSONS_SCHEMA)
    stored_runs = (
        persons.read_attachments(_OUTCOMES_ATTACHMENT, RUN_OUTCOMES_SCHEMA)
        .filter(col("outcome") == "stored")
        .join(runs, "run_id", "left_semi")
        .dropDuplicates(["run_id"])
    )
    outcomes = stored_runs.union(
        run_batch(runs.join(stored_runs, "run_id", "left_anti"), service, job)
    )
    return running_total(
        outcomes, ["scheduled_at", "run_id"], "stored_records", "table_rows"
    )


def failed_runs(outcomes: DataFrame) -> DataFrame:
    """Return the failed runs, each with its first failed page and that page's error."""
    failed = outcomes.filter(col("outcome") == "failed")
    return failed.select("run_id", "failed_page", "problem", "message")


def _store_runs(
    runs: DataFrame, service: Service, persons: Table, job: JobSettings
) -> DataFrame:
    responses = service.answer(plan_requests(runs), job.fetch, highest_attempt)
    load_name = generate_load_name()
    with (
        materialized(validate_response_records(responses, job.privacy)) as records,
        materialized(_compute_run_outcomes(runs, records)) as outcomes,
    ):
        failed = outcomes.filter(col("outcome") == "failed")
        discarded = records.filter(col("record_no") == 0).join(
            failed, "run_id", "left_semi"
        )
        # Usually few pages are discarded, so Spark broadcasts them. Otherwise, joining by page
        # rather than by run avoids skew when one run contains most of the records.
        with materialized(discarded.select(PAGE_KEY)) as discarded_pages:
            valid_records = accepted(records).join(
                discarded_pages, PAGE_KEY, "left_anti"
            )
            row_count = persons.append(
                valid_records, load_name, attachments={_OUTCOMES_ATTACHMENT: outcomes}
            )
    log.info("Appended %d rows to %s", row_count, persons.path)
    return persons.read_attachments(
        _OUTCOMES_ATTACHMENT, RUN_OUTCOMES_SCHEMA, load_name
    )


def _compute_run_outcomes(runs: DataFrame, records: DataFrame) -> DataFrame:
    failure = struct(col("page_no").alias("failed_page"), "problem", "message")
    failed_pages = records.filter(col("problem").isNotNull())
    failures = failed_pages.groupBy("run_id").agg(F.min(failure).alias("failure"))
    totals = records.groupBy("run_id").agg(
        count("record_no").alias("fetched"),
        count_if(isnull("reason")).alias("accepted"),
    )
    succeeded = col("failure").isNull()
    fetched_count, accepted_count = (
        zeroifnull(when(succeeded, col(c))) for c in ("fetched", "accepted")
    )
    return (
        runs.join(totals, "run_id", "left")
        .join(failures, "run_id", "left")
        .select(
            "run_id",
            "scheduled_at",
            when(succeeded, "stored").otherwise("failed").alias("outcome"),
            fetched_count.alias("fetched_records"),
            accepted_count.alias("anonymized_records"),
            accepted_count.alias("stored_records"),
            "failure.*",
        )
    )
