"""Track how report metrics and the underlying age bands change over time."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from veilframe.functions.counts import percentage, total_of
from veilframe.functions.dates import age_band
from veilframe.operators.shares import count_users
from veilframe.records import deduplicate_records
from veilframe.reporting.questions import ReportSettings


def report_history(
    persons: DataFrame, day_col: str, settings: ReportSettings
) -> DataFrame:
    """Compute the three headline metrics cumulatively, as of the end of each day with data.

    Both windows have one row per day in each partition, so partition size is bounded by the
    number of days rather than the data volume.
    """
    uses_provider = col("email") == settings.provider
    daily_counts = persons.groupBy(day_col, "country").agg(
        count("*").alias("users"),
        count_if(uses_provider).alias("provider_users"),
        count_if(uses_provider & settings.is_senior(col("birthday"))).alias("seniors"),
    )
    running_total = F.sum("provider_users").over(
        Window.partitionBy("country").orderBy(day_col)
    )
    # Running totals never decrease, so each day's top country has the lowest rank key seen so far.
    is_eligible = col("country").isNotNull() & (col("so_far") > 0)
    rank_key = when(is_eligible, struct(-col("so_far"), "country"))
    in_country = col("country") == settings.country
    daily_totals = (
        daily_counts.withColumn("so_far", running_total)
        .groupBy(day_col)
        .agg(
            F.sum("users").alias("users"),
            total_of(col("users"), in_country).alias("country_users"),
            total_of(col("provider_users"), in_country).alias("country_provider_users"),
            F.sum("seniors").alias("seniors"),
            F.min(rank_key).alias("best"),
        )
    )
    day_window = Window.orderBy(day_col)
    share = percentage(
        F.sum("country_provider_users").over(day_window),
        F.sum("country_users").over(day_window),
    )
    return daily_totals.select(
        day_col,
        F.sum("users").over(day_window).alias("table_rows"),
        coalesce(share, lit(0.0)).alias("germany_percentage"),
        F.sum("seniors").over(day_window).alias("senior_count"),
        F.min("best").over(day_window)["country"].alias("top_country"),
    )


def age_band_staleness(
    raw: DataFrame, base_date: dt.date, as_of_dates: Sequence[dt.date]
) -> DataFrame:
    """Compute age band transitions from ``base_date`` to each of the ``as_of_dates``."""
    birthday = col("birthday")
    # There are far fewer distinct birthdays than people, so aggregate before parsing.
    birthday_counts = count_users(deduplicate_records(raw, birthday), birthday)
    transitions = (
        birthday_counts.withColumn("as_of", explode(lit(list(as_of_dates))))
        .groupBy(
            "as_of",
            age_band(birthday, base_date).alias("from_group"),
            age_band(birthday, col("as_of")).alias("to_group"),
        )
        .agg(F.sum("user_count").alias("user_count"))
    )
    band_total = F.sum("user_count").over(Window.partitionBy("as_of", "from_group"))
    return transitions.withColumn("share", col("user_count") / band_total)
