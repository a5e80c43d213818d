"""Volume, data quality and identifier leak checks on typed records before de-identification."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    ceil,
    collect_list,
    collect_set,
    concat,
    count_if,
    floor,
    greatest,
    inline,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from veilframe.functions.contacts import domain_or_null, is_email
from veilframe.functions.dates import MICROS_PER_SECOND, age, micros_between, utc_day
from veilframe.functions.geo import is_valid_coordinate
from veilframe.functions.text import ascii_lower
from veilframe.records import deduplicate_records, filter_has_address
from veilframe.workspace import materialize

GENDERS = ("female", "male", "other")
MAX_PLAUSIBLE_AGE = 125

# Shorter identifiers cause false positives in substring matching.
MIN_IDENTIFIER_LENGTH = 4


def quality_by_day(
    raw: DataFrame, as_of: dt.date, late_after: dt.timedelta = dt.timedelta(hours=1)
) -> DataFrame:
    """Count distinct records, redeliveries and failures of each quality check per fetch day."""
    delay_micros = micros_between(F.col("fetched_at"), F.col("landed_at"))
    has_valid_location = is_valid_coordinate(
        F.col("address.latitude"), F.col("address.longitude")
    )
    failure_conditions = {
        "late": delay_micros > int(late_after.total_seconds() * MICROS_PER_SECOND),
        "bad_email": ~is_email(F.col("email")),
        "bad_birthday": F.col("age").isNull(),
        "odd_age": ~F.col("age").between(0, MAX_PLAUSIBLE_AGE),
        "odd_gender": F.col("gender").isNull() | ~F.col("gender").isin(*GENDERS),
        "no_address": F.col("address").isNull(),
        "bad_location": F.col("address").isNotNull() & ~has_valid_location,
    }
    records = (
        raw.withColumn("age", age(F.col("birthday"), as_of))
        .groupBy(
            "record_id",
            utc_day(F.col("fetched_at")).alias("fetch_day"),
            *(condition.alias(name) for name, condition in failure_conditions.items()),
        )
        .agg(F.count("*").alias("copies"))
    )
    return records.groupBy("fetch_day").agg(
        F.count("*").alias("record_count"),
        F.sum(F.col("copies") - 1).alias("redelivered"),
        *(count_if(name).alias(name) for name in failure_conditions),
    )


def find_residual_identifiers(raw: DataFrame) -> DataFrame:
    """Find retained fields that would leak one of the same record's identifiers after masking."""
    retained = {"city": F.col("address.city"), "email": domain_or_null(F.col("email"))}
    masked = {
        **{name: F.col(name) for name in ("firstname", "lastname", "phone")},
        **{name: F.col("address")[name] for name in ("street", "zipcode")},
    }
    normalized_df = filter_has_address(raw).select(
        "record_id",
        *(ascii_lower(col).alias(name) for name, col in {**retained, **masked}.items()),
    )
    findings = [
        when(
            (length(identifier) >= MIN_IDENTIFIER_LENGTH)
            & F.col(field).contains(F.col(identifier)),
            struct(
                lit(field).alias("kept_field"), lit(identifier).alias("masked_field")
            ),
        )
        for field in retained
        for identifier in masked
    ]
    findings_df = normalized_df.select("record_id", inline(array(*findings)))
    return findings_df.filter(F.col("kept_field").isNotNull()).distinct()


def detect_volume_anomalies(raw: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Find daily counts over ``threshold`` median absolute deviations from the country's median.

    A day on which only other countries sent records counts as zero. Each country's counts are
    collected into one array, whose length is bounded by the number of days.
    """
    valid_df = raw.filter(
        F.col("fetched_at").isNotNull() & F.col("address.country").isNotNull()
    )
    daily_counts = materialize(
        deduplicate_records(
            valid_df, "address.country", utc_day(F.col("fetched_at")).alias("fetch_day")
        )
        .groupBy("country", "fetch_day")
        .agg(F.count("*").alias("record_count"))
    )
    zero_filled_days = transform(
        array_except("all_days", F.col("sent")["fetch_day"]),
        lambda day: struct(
            day.alias("fetch_day"), lit(0).cast("long").alias("record_count")
        ),
    )
    counts = F.col("days")["record_count"]
    median = F.col("usual_count")
    score = (F.col("record_count") - median) / greatest("spread", lit(1.0))
    return (
        daily_counts.groupBy("country")
        .agg(collect_list(struct("fetch_day", "record_count")).alias("sent"))
        .withColumn("all_days", daily_counts.agg(collect_set("fetch_day")).scalar())
        .select("country", concat("sent", zero_filled_days).alias("days"))
        .withColumn("usual_count", _median(counts))
        .withColumn(
            "spread", _median(transform(counts, lambda count: F.abs(count - median)))
        )
        .select("country", inline("days"), "usual_count", "spread")
        .withColumn("score", score)
        .filter(F.abs("score") > threshold)
    )


def _median(values: Column) -> Column:
    sorted_values = sort_array(values)
    mid = (array_size(values) - 1) / 2
    lower, upper = (
        sorted_values[index.cast("int")] for index in (floor(mid), ceil(mid))
    )
    return (lower + upper) / 2
