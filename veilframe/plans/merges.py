"""Tables maintained incrementally by merging each new load of raw records.

Merges are idempotent per load number. Duplicates of a record share its landing time, so loads that
are split by landing time never count a record twice.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, substring

from veilframe.anonymize.policy import PrivacySettings, generalize_records
from veilframe.functions.contacts import email_provider, has_mailbox, mailbox
from veilframe.functions.dates import utc_day
from veilframe.functions.keyed import keyed_hash
from veilframe.operators.shares import count_users
from veilframe.records import deduplicate_records, filter_has_address
from veilframe.schemas import BIGINT, DATE, INT, STRING, TIMESTAMP, struct_of
from veilframe.sources.tables import KeyedTable

DAILY_COUNTS_SCHEMA = struct_of(
    fetch_day=DATE,
    country=STRING,
    email_provider=STRING,
    user_count=BIGINT,
    first_load=INT,
    last_load=INT,
)

LATEST_PERSONS_SCHEMA = struct_of(
    record_id=BIGINT,
    person_key=STRING,
    gender=STRING,
    country=STRING,
    email_provider=STRING,
    age_group=STRING,
    times_seen=BIGINT,
    fetched_at=TIMESTAMP,
)


def split_loads_by_landing_time(
    raw: DataFrame, cutoffs: Sequence[dt.datetime]
) -> dict[int, DataFrame]:
    """Split records into loads numbered from 1. Each cutoff is the next load's inclusive start."""
    landed_at = col("landed_at")
    starts = [lit(True), *(landed_at >= cutoff for cutoff in cutoffs)]
    ends = [*(landed_at < cutoff for cutoff in cutoffs), lit(True)]
    return {
        n: raw.filter(start & end)
        for n, (start, end) in enumerate(zip(starts, ends), start=1)
    }


def daily_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of user counts per fetch day, country and email provider."""
    return KeyedTable(
        spark,
        path,
        DAILY_COUNTS_SCHEMA,
        keys=("fetch_day", "country", "email_provider"),
    )


def merge_daily_counts(table: KeyedTable, raw: DataFrame, load_no: int) -> None:
    """Merge a load into the daily counts. Late-arriving records count towards their fetch day."""
    records = deduplicate_records(
        filter_has_address(raw),
        utc_day(col("fetched_at")).alias("fetch_day"),
        "address.country",
        email_provider(col("email")).alias("email_provider"),
    )
    load_cols = dict.fromkeys(("first_load", "last_load"), lit(load_no))
    table.merge(
        count_users(records, *table.keys).withColumns(load_cols),
        f"load-{load_no}",
        combine=[
            F.sum("user_count").alias("user_count"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        ],
    )


def latest_persons_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table with one de-identified row per person, keyed by pseudonym."""
    return KeyedTable(spark, path, LATEST_PERSONS_SCHEMA, keys=("person_key",))


def upsert_latest_persons(
    table: KeyedTable,
    raw: DataFrame,
    load_no: int,
    secret: str,
    privacy: PrivacySettings,
) -> None:
    """Upsert a load, keeping each person's most recently fetched record across all loads.

    A person is identified by mailbox. Their pseudonym is its hash keyed with ``secret``, which must
    be the same for all loads. Records missing a mailbox or an address are dropped.
    """
    pseudonym = substring(keyed_hash(secret, mailbox(col("email"))), 1, 32).alias(
        "person_key"
    )
    records = (
        generalize_records(
            raw.filter(has_mailbox(col("email"))),
            privacy,
            "record_id",
            "fetched_at",
            pseudonym,
        )
        .withColumnsRenamed({"email": "email_provider", "birthday": "age_group"})
        .withColumn("times_seen", lit(1))
        .select(LATEST_PERSONS_SCHEMA.names)
        .distinct()
    )
    # Structs compare field by field with nulls first, so the maximum is the most recent record.
    record_cols = [
        "fetched_at",
        "record_id",
        "gender",
        "country",
        "email_provider",
        "age_group",
    ]
    latest = F.max(struct(*record_cols))
    agg_exprs = [
        F.sum("times_seen").alias("times_seen"),
        *(latest[c].alias(c) for c in record_cols),
    ]
    table.merge(
        records.groupBy("person_key").agg(*agg_exprs), f"load-{load_no}", agg_exprs
    )
