"""Emit a completion notice for each run once all of its planned pages have a valid response."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from veilframe.schemas import BIGINT, INT, TIMESTAMP, struct_of
from veilframe.sources.envelopes import parse_envelopes
from veilframe.sources.paging import PAGE_KEY, plan_pages
from veilframe.sources.tables import KeyedTable, Table
from veilframe.streaming.runtime import Progress, start_foreach_batch_query
from veilframe.workspace import materialized

COMPLETION_NOTICE_SCHEMA = struct_of(run_id=BIGINT, scheduled_at=TIMESTAMP, pages=INT)

_ANSWERED_PAGES_SCHEMA = StructType(
    [*COMPLETION_NOTICE_SCHEMA, *struct_of(answered=BIGINT)]
)
_IS_COMPLETE = "answered = pages"


def announce_completed_runs(
    runs: DataFrame, responses: DataFrame, notices_path: str, progress: Progress
) -> StreamingQuery:
    """Append one notice per completed run. Either stream may lag the other by any amount."""
    spark = runs.sparkSession
    notices = Table(spark, notices_path, COMPLETION_NOTICE_SCHEMA)
    counts_table = KeyedTable(
        spark,
        f"{progress.path}/unfinished",
        _ANSWERED_PAGES_SCHEMA,
        ["run_id"],
        expired=_IS_COMPLETE,
        keep_history=False,
    )

    def sum_by_run(pages: DataFrame) -> DataFrame:
        return pages.groupBy(COMPLETION_NOTICE_SCHEMA.names).agg(
            F.sum("answered").alias("answered")
        )

    def process_batch(pages: DataFrame, load: str) -> None:
        with materialized(
            sum_by_run(pages.withColumn("answered", lit(1)))
        ) as batch_counts:
            totals = sum_by_run(
                batch_counts.unionByName(counts_table.read(of=batch_counts))
            )
            # Upsert the counts last, so a batch that fails between the writes replays on the old counts.
            notices.append(totals.filter(_IS_COMPLETE), load)
            counts_table.upsert(totals, load)

    return start_foreach_batch_query(
        _get_answered_pages(runs, responses),
        process_batch,
        progress,
        [notices, counts_table],
    )


def _get_answered_pages(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Emit each planned page once, as soon as both its run and a valid response have arrived.

    The streams are unioned and aggregated by page. Unlike a join, this keeps one state entry per
    page, combines duplicate responses before the shuffle, and spreads a large run across all tasks.
    The batch timestamp is only used as an identifier, so it is safe for the clock to move backwards.
    """
    batch_time = current_timestamp()
    planned_pages = plan_pages(runs).select(
        *COMPLETION_NOTICE_SCHEMA.names, "page_no", batch_time.alias("planned")
    )
    valid_responses = parse_envelopes(responses).filter(col("problem").isNull())
    answered_pages = valid_responses.select(*PAGE_KEY, batch_time.alias("answered"))

    def is_new(timestamp_col: str) -> Column:
        """Check whether the page's plan or response arrived in the current batch and no other."""
        return (F.min(timestamp_col) == batch_time) & (
            F.max(timestamp_col) == batch_time
        )

    has_plan_and_response = F.min("planned").isNotNull() & F.min("answered").isNotNull()
    return (
        planned_pages.unionByName(answered_pages, allowMissingColumns=True)
        .groupBy(PAGE_KEY)
        .agg(
            *(F.min(name).alias(name) for name in ("scheduled_at", "pages")),
            (has_plan_and_response & (is_new("planned") | is_new("answered"))).alias(
                "is_due"
            ),
        )
        .filter("is_due")
    )
