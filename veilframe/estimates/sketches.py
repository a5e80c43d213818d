"""Estimates from mergeable sketches."""

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from veilframe.functions.contacts import (
    MALFORMED_EMAIL,
    email_provider,
    has_mailbox,
    mailbox,
)
from veilframe.functions.dates import birth_date, utc_day
from veilframe.functions.keyed import keyed_hash
from veilframe.records import deduplicate_records, filter_has_address

# 2**15 registers give a standard error of about 0.6% in at most 32 KB.
_HLL_PRECISION = 15

# Per-task sketches are pre-aggregated into this many groups before the final single-task merge.
_MERGE_GROUPS = 256

# A frequent-items sketch tracking n items has a count error below (this factor / n) * total rows.
_FREQUENCY_ERROR_FACTOR = 3.5


def build_daily_hll_sketches(raw_df: DataFrame, secret: str) -> DataFrame:
    """Build a HyperLogLog sketch of normalized email addresses per country and fetch day.

    Addresses are added as keyed hashes, which prevents membership tests without the secret.
    Sketches built with the same secret can be merged, including across loads.
    """
    sketch = hll_sketch_agg(keyed_hash(secret, mailbox(col("email"))), _HLL_PRECISION)
    return (
        filter_has_address(raw_df)
        .filter(col("fetched_at").isNotNull() & has_mailbox(col("email")))
        .groupBy("address.country", utc_day(col("fetched_at")).alias("fetch_day"))
        .agg(sketch.alias("sketch"))
    )


def estimate_rolling_distinct_people(
    sketches_df: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate daily and trailing-window distinct people for each country and day with a sketch."""
    exploded_df = sketches_df.withColumn(
        "days_later", explode(lit(list(range(window_days))))
    )
    is_same_day = col("days_later") == 0
    return (
        exploded_df.groupBy(
            "country", date_add("fetch_day", "days_later").alias("fetch_day")
        )
        .agg(
            bool_or(is_same_day).alias("has_sketch"),
            hll_sketch_estimate(hll_union_agg(when(is_same_day, col("sketch")))).alias(
                "day_people"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_people"),
        )
        .filter("has_sketch")
        .drop("has_sketch")
    )


def estimate_frequent_providers(
    persons_df: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Estimate user counts for providers with at least ``min_share`` of users with a known provider.

    Counts are accurate to ``max_error`` of that total, so providers up to ``2 * max_error`` below
    the threshold may be included. Only sketches are shuffled, regardless of domain cardinality.
    """
    max_items_tracked = lit(math.ceil(_FREQUENCY_ERROR_FACTOR / max_error))
    threshold = min_share - max_error
    partial_sketches_df = (
        persons_df.filter(col("email") != MALFORMED_EMAIL)
        .withColumn("part", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("part")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("email"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("users"),
        )
    )
    # Group by a constant so that empty input yields no rows instead of a null sketch.
    merged_df = partial_sketches_df.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("users").alias("total_users"),
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / threshold))
    )
    return merged_df.select(
        inline(top_k).alias("email_provider", "user_count"), "total_users"
    ).filter(col("user_count") >= threshold * col("total_users"))


def estimate_age_quantiles(
    raw_df: DataFrame,
    as_of: dt.date,
    percentiles: Sequence[int] = (10, 50, 90),
    min_records: int = 20,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles of age in days per provider with at least ``min_records`` valid birth dates."""
    records_df = deduplicate_records(
        raw_df,
        email_provider(col("email")).alias("email_provider"),
        datediff(lit(as_of), birth_date(col("birthday"))).alias("days"),
    )
    quantiles = percentile_approx(
        "days", [p / 100 for p in percentiles], round(1 / rank_error)
    )
    return (
        records_df.groupBy("email_provider")
        .agg(
            count("days").alias("record_count"),
            *(quantiles[i].alias(f"p{p}_days") for i, p in enumerate(percentiles)),
        )
        .filter(col("record_count") >= min_records)
    )
