"""Tests for physical plan properties that determine query performance on a cluster."""

import re

import pytest
from pyspark.sql.functions import expr, lit

from tests.samples import make_stored_person
from tests.support import get_executed_plan, get_shuffle_metrics
from veilframe.anonymize.policy import build_person_policy
from veilframe.anonymize.screening import (
    accepted,
    validate_response_records,
    validate_typed_records,
)
from veilframe.catalog import get_named_queries
from veilframe.dataset import PRIVACY_SETTINGS, PROVIDER, read_table
from veilframe.privacy.anonymity import (
    INCREMENTAL_ATTRIBUTES,
    k_anonymity_profile,
    provider_disclosure,
)
from veilframe.reporting.distributions import demographic_cube
from veilframe.session import session_settings
from veilframe.workspace import materialize

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda name: get_executed_plan(get_named_queries()[name](spark, sample_dir))


def formatted(df, capsys, mode="formatted"):
    df.explain(mode)
    return capsys.readouterr().out


def make_synthetic_persons(spark, n_rows, **column_exprs):
    """Build synthetic persons that differ only in columns given as SQL expressions over ``id``."""
    defaults = {name: lit(value) for name, value in make_stored_person().items()}
    overrides = {name: expr(sql) for name, sql in column_exprs.items()}
    return materialize(
        spark.range(0, n_rows, numPartitions=4).withColumns(defaults | overrides)
    )


def test_typed_record_validation_avoids_shuffle_and_prunes_masked_columns(
    spark, sample_dir, capsys
):
    raw_df = read_table(spark, sample_dir, "raw_persons")
    plan = formatted(
        accepted(
            validate_typed_records(
                raw_df, build_person_policy(PRIVACY_SETTINGS, ["record_id"])
            )
        ),
        capsys,
    )
    assert not re.search("Exchange|Python", plan)
    assert not re.search("ReadSchema:.*(name|phone|street|zipcode|image|website)", plan)


def test_response_bodies_are_parsed_once_with_codegen_and_no_shuffle(
    spark, sample_dir, capsys
):
    responses_df = read_table(spark, sample_dir, "api_responses")
    persons_df = accepted(validate_response_records(responses_df, PRIVACY_SETTINGS))
    plan = formatted(persons_df, capsys)
    assert "Exchange" not in plan
    # The Python UDF and the fallback parse only receive JSON that the initial parse rejected.
    assert re.findall(r"rewrite_json\((\w+)#", plan) == ["_refused"]
    assert len(re.findall(r"\) \w*EvalPython", plan)) == 1
    initial_parse, fallback_parse = re.findall("parseJson.*", plan)
    assert "body" in initial_parse and "body" not in fallback_parse
    method_sizes = re.findall(
        r"maxMethodCodeSize:(-?\d+)", formatted(persons_df, capsys, "codegen")
    )
    assert method_sizes and all(
        0 < int(size) < JIT_HUGE_METHOD_LIMIT for size in method_sizes
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("country_provider_percentage", "EqualTo(country,Germany)"),
        ("top_provider_countries", "EqualTo(email,mailbay.example)"),
        ("seniors_with_provider", "EqualTo(email,mailbay.example)"),
        ("source_filters", "EqualTo(gender,female)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "demographic_cube",
        "full_report",
        "k_anonymity_profile",
        "report_history",
        "top_countries_per_provider",
    ],
)
def test_table_is_scanned_once_without_cross_join(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", plan)


@pytest.mark.parametrize(
    "name", ["full_report", "top_provider_countries", "top_countries_per_provider"]
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit .*Partial", plan_of(name))


def test_paged_source_read_does_not_deserialize_record_array(plan_of):
    assert "ArrayType(VariantType" not in plan_of("paged_source_read")


def test_source_paged_rest_has_no_shuffle_sort_or_window(plan_of):
    assert not re.search(r"\bExchange|Sort|Window", plan_of("source_paged_rest"))


def test_country_filter_on_email_shares_is_pushed_down_to_every_scan(
    spark, sample_dir, plan_of
):
    shares_df = get_named_queries()["email_by_country"](spark, sample_dir)
    assert sorted(re.findall("ReadSchema: (.*)", get_executed_plan(shares_df))) == [
        "struct<country:string,email:string>",
        "struct<country:string>",
    ]
    for plan in (
        get_executed_plan(shares_df.filter("country = 'Germany'")),
        plan_of("parameterized_sql"),
    ):
        scans = re.findall("FileScan.*", plan)
        assert scans and all("EqualTo(country,Germany)" in scan for scan in scans)


def test_demographic_cube_does_not_shuffle_providers_per_grouping_set(spark):
    persons_df = make_synthetic_persons(
        spark, 5000, city="concat('Town ', id % 50)", email="concat(id DIV 50, '.test')"
    )
    # Each row is a distinct cube cell, shuffled once for the count and once to group by provider.
    assert (
        5000
        <= sum(get_shuffle_metrics(demographic_cube(persons_df, PROVIDER)))
        < 3 * 5000
    )


def test_k_anonymity_profile_shuffles_fewer_bytes_than_naive_group_by(spark):
    persons_df = make_synthetic_persons(spark, 5000, latitude="id / 100")
    group_keys = [
        column for columns in INCREMENTAL_ATTRIBUTES.values() for column in columns
    ]
    (baseline_bytes,) = get_shuffle_metrics(
        persons_df.groupBy(group_keys).count(), "dataSize"
    )
    assert (
        max(get_shuffle_metrics(k_anonymity_profile(persons_df), "dataSize"))
        < 0.8 * baseline_bytes
    )


def test_k_anonymity_profile_aggregates_duplicate_rows_before_shuffle(spark):
    assert (
        max(
            get_shuffle_metrics(
                k_anonymity_profile(make_synthetic_persons(spark, 5000))
            )
        )
        <= 4
    )


def test_provider_disclosure_shuffles_cell_counts_once_for_common_providers(spark):
    persons_df = make_synthetic_persons(
        spark, 5000, city="concat('Town ', id % 50)", email="concat(id DIV 50, '.test')"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert 5000 <= sum(get_shuffle_metrics(provider_disclosure(persons_df))) < 6000


def test_provider_disclosure_does_not_broadcast_full_summaries(spark):
    persons_df = make_synthetic_persons(spark, 5000, email="concat(id, '.test')")
    assert (
        get_executed_plan(provider_disclosure(persons_df)).count("SortMergeJoin") == 2
    )
