"""Detect pages replayed by a cache, which would cause duplicate records to be stored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, sha2, struct, unhex

from veilframe.functions.dates import MICROS_PER_SECOND, micros_between
from veilframe.operators.joins import join_summary
from veilframe.sources.envelopes import parse_envelopes
from veilframe.workspace import materialize


def replayed_pages(responses: DataFrame) -> DataFrame:
    """Return valid, non-empty responses that duplicate an earlier body, with the original's ID.

    Bodies are compared by their SHA-256 digest, so they are read once and never shuffled.
    """
    digests = materialize(
        parse_envelopes(responses).select(
            "response_id",
            "run_id",
            "fetched_at",
            "record_count",
            unhex(sha2("body", 256)).alias("digest"),
        )
    )
    pages = digests.filter(col("record_count") > 0)
    duplicate_digests = (
        pages.groupBy("digest")
        .agg(
            count("*").alias("copies"),
            F.min(struct("fetched_at", "response_id")).alias("original"),
        )
        .filter(col("copies") > 1)
    )
    gap_micros = micros_between(col("original.fetched_at"), col("fetched_at"))
    return (
        join_summary(pages, duplicate_digests, ["digest"], "copies")
        .filter(col("response_id") != col("original.response_id"))
        .select(
            "response_id",
            "run_id",
            col("original.response_id").alias("original_response_id"),
            "record_count",
            call_function("div", gap_micros, lit(MICROS_PER_SECOND)).alias(
                "gap_seconds"
            ),
        )
    )
