"""Update the six-part report incrementally from raw records, without storing or rereading them."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from veilframe.anonymize.policy import PrivacySettings, generalize_records
from veilframe.reporting import report
from veilframe.reporting.questions import ReportSettings
from veilframe.sources import files
from veilframe.sources.tables import KeyedTable
from veilframe.streaming.runtime import Progress, start_foreach_batch_query


def report_continuously(
    raw: DataFrame,
    report_path: str,
    privacy: PrivacySettings,
    settings: ReportSettings,
    progress: Progress,
) -> StreamingQuery:
    """Overwrite the report with cumulative results after each micro-batch.

    Only the report's aggregate counts are stored with the checkpoint.
    Each batch upserts just the counts that it changes.
    """
    spark = raw.sparkSession
    counts_path = f"{progress.path}/tally"
    counts_table = KeyedTable(
        spark, counts_path, report.COUNTS_SCHEMA, report.COUNTS_KEY, keep_history=False
    )

    def publish_report() -> None:
        report.save_report(
            report.build_report_from_counts(counts_table.read(), settings), report_path
        )

    def process_batch(persons: DataFrame, load: str) -> None:
        counts_table.merge(
            report.tally(persons, settings), load, report.count_merge_aggregates()
        )
        publish_report()

    if not files.exists(spark, report_path):
        publish_report()
    generalized = generalize_records(raw, privacy).select(
        "country", "email", "birthday"
    )
    return start_foreach_batch_query(
        generalized, process_batch, progress, [counts_table]
    )
