"""Event-time window aggregations, upserted into keyed tables so that late data updates them.

There is no watermark: late rows are always counted in their window, and the latest windows are
visible immediately. The state has one entry per window and key, so it grows with time, not volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from veilframe.anonymize.policy import PrivacySettings, generalize_records
from veilframe.reporting.questions import ReportSettings
from veilframe.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, struct_of
from veilframe.sources.envelopes import FIRST_ERROR_STATUS
from veilframe.sources.tables import KeyedTable
from veilframe.streaming.runtime import Progress, start_foreach_batch_query

ARRIVAL_COUNTS_SCHEMA = struct_of(
    window_start=TIMESTAMP,
    country=STRING,
    user_count=BIGINT,
    provider_users=BIGINT,
    senior_count=BIGINT,
)

FETCH_HEALTH_SCHEMA = struct_of(
    window_start=TIMESTAMP,
    requests=BIGINT,
    retries=BIGINT,
    timeouts=BIGINT,
    http_errors=BIGINT,
    error_rate=DOUBLE,
    mean_elapsed_ms=DOUBLE,
)


def arrival_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, path, ARRIVAL_COUNTS_SCHEMA, keys=("window_start", "country")
    )


def count_arrivals(
    raw: DataFrame,
    table: KeyedTable,
    privacy: PrivacySettings,
    settings: ReportSettings,
    progress: Progress,
    length: str = "30 minutes",
) -> StreamingQuery:
    """Count users, provider users and senior provider users per country and fetch-time window."""
    uses_provider = col("email") == settings.provider
    counts_df = (
        generalize_records(raw, privacy, "fetched_at")
        .groupBy(window("fetched_at", length)["start"].alias("window_start"), "country")
        .agg(
            count("*").alias("user_count"),
            count_if(uses_provider).alias("provider_users"),
            count_if(uses_provider & settings.is_senior(col("birthday"))).alias(
                "senior_count"
            ),
        )
    )
    return start_foreach_batch_query(counts_df, table.upsert, progress, [table])


def fetch_health_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, FETCH_HEALTH_SCHEMA, keys=("window_start",))


def watch_fetch_health(
    responses: DataFrame,
    table: KeyedTable,
    progress: Progress,
    length: str = "2 hours",
    slide_duration: str = "30 minutes",
) -> StreamingQuery:
    """Track the service's request volume, error rate and latency over a sliding window."""
    timeouts = count_if(col("http_status").isNull())
    http_errors = count_if(col("http_status") >= FIRST_ERROR_STATUS)
    window_start = window("fetched_at", length, slide_duration)["start"].alias(
        "window_start"
    )
    health_df = responses.groupBy(window_start).agg(
        count("*").alias("requests"),
        count_if(col("attempt") > 1).alias("retries"),
        timeouts.alias("timeouts"),
        http_errors.alias("http_errors"),
        ((timeouts + http_errors) / count("*")).alias("error_rate"),
        avg("elapsed_ms").alias("mean_elapsed_ms"),
    )
    return start_foreach_batch_query(health_df, table.upsert, progress, [table])
