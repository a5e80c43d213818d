import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit, struct, timestamp_seconds, when

from tests import plain
from tests.samples import make_dataframe, make_raw_record
from tests.support import collect_sorted_rows
from veilframe.dataset import AS_OF, table_path
from veilframe.estimates import queries, sketches
from veilframe.estimates.identities import resolve_identities
from veilframe.schemas import RAW_RECORDS_SCHEMA


@pytest.fixture(params=["sample_dir", "rough_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def distinct_records(data_dir):
    records = pq.read_table(table_path(data_dir, "raw_persons")).to_pylist()
    return {record["record_id"]: record for record in records}.values()


def test_shared_contact_links_at_most_25_records(spark):
    at_limit = [make_raw_record(n, email=None, phone="555-0001") for n in range(25)]
    over_limit = [
        make_raw_record(n, email="none@b.test", phone=None) for n in range(100, 126)
    ]
    clusters = collect_sorted_rows(
        resolve_identities(
            make_dataframe(spark, at_limit * 2 + over_limit, RAW_RECORDS_SCHEMA)
        )
    )
    assert clusters == [(n, 0, 25) for n in range(25)] + [
        (n, n, 1) for n in range(100, 126)
    ]


def test_approx_distinct_people_is_close_to_exact_count(spark, data_dir):
    emails_by_country_day = defaultdict(set)
    for record in distinct_records(data_dir):
        if (
            record["address"]
            and record["fetched_at"]
            and (email := plain.mailbox(record["email"]))
        ):
            emails_by_country_day[
                record["address"]["country"], record["fetched_at"].date()
            ].add(email)
    estimates = collect_sorted_rows(queries.approx_distinct_people(spark, data_dir))
    assert {row[:2] for row in estimates} == emails_by_country_day.keys()
    for country, day, day_people, week_people in estimates:
        week_emails = set().union(
            *(
                emails_by_country_day.get((country, day - dt.timedelta(n)), ())
                for n in range(7)
            )
        )
        assert day_people == pytest.approx(
            len(emails_by_country_day[country, day]), rel=0.05, abs=2
        )
        assert week_people == pytest.approx(len(week_emails), rel=0.05, abs=2)


def test_high_cardinality_hll_sketches_stay_small_and_merge_across_batches(spark):
    def build_batch_sketches(first_id):
        raw_df = spark.range(first_id, first_id + 150_000).select(
            concat("id", lit("@b.test")).alias("email"),
            timestamp_seconds(lit(0)).alias("fetched_at"),
            struct(lit("A").alias("country")).alias("address"),
        )
        return sketches.build_daily_hll_sketches(raw_df, "test")

    assert len(build_batch_sketches(0).first().sketch) < 33_000
    (row,) = sketches.estimate_rolling_distinct_people(
        build_batch_sketches(0).union(build_batch_sketches(50_000))
    ).collect()
    assert row.day_people == row.week_people == pytest.approx(200_000, rel=0.03)


def test_frequent_provider_estimates_stay_within_error_bounds_with_long_tail(spark):
    true_counts = {"big": 100_000, "just enough": 2_000, "too few": 1_599, "": 3_000}
    email = when(col("id") >= 400_000, when(col("id") % 2 == 0, "****@****"))
    permuted_id = col("id") * 7919 % 400_000
    upper_bound = 0
    for name, count in true_counts.items():
        upper_bound += count
        email = email.when(permuted_id < upper_bound, name)
    persons_df = spark.range(0, 450_000, numPartitions=5).select(
        email.otherwise(col("id").cast("string")).alias("email")
    )
    actual = collect_sorted_rows(sketches.estimate_frequent_providers(persons_df))
    assert [name for name, *_ in actual] == ["", "big", "just enough"]
    assert all(
        abs(n - true_counts[name]) <= 200 and total == 400_000
        for name, n, total in actual
    )


def test_provider_counts_are_exact_at_low_cardinality(spark, rough_dir):
    emails = pq.read_table(table_path(rough_dir, "stored_persons"))["email"].to_pylist()
    counts = Counter(email for email in emails if email not in (None, "****@****"))
    expected = sorted((*entry, counts.total()) for entry in counts.items())
    assert (
        collect_sorted_rows(queries.approx_top_providers(spark, rough_dir)) == expected
    )


def test_age_quantile_rank_error_is_within_one_percent(spark, data_dir):
    ages_by_provider = defaultdict(list)
    for record in distinct_records(data_dir):
        if birth_date := plain.born(record["birthday"]):
            ages_by_provider[plain.provider(record["email"])].append(
                (AS_OF - birth_date).days
            )
    actual = collect_sorted_rows(queries.approx_age_quantiles(spark, data_dir))
    expected_counts = [
        (provider, len(days))
        for provider, days in ages_by_provider.items()
        if len(days) >= 20
    ]
    assert [row[:2] for row in actual] == sorted(expected_counts)
    for provider, count, *estimates in actual:
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert estimate in ages_by_provider[provider]
            assert (
                sum(days < estimate for days in ages_by_provider[provider])
                <= (quantile + 0.01) * count
            )
            assert (
                sum(days <= estimate for days in ages_by_provider[provider])
                >= (quantile - 0.01) * count
            )
