"""Tests for JSON exceeding Spark's parser limits. Inputs are synthetic, many deliberately malformed."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, format_string, lit, repeat

from tests.samples import make_dataframe, make_json_person, response, run
from tests.support import collect_sorted_rows
from veilframe.dataset import build_job_settings
from veilframe.functions import json_limits
from veilframe.functions.json_limits import normalize_json_text
from veilframe.functions.json_values import parse_strict_json
from veilframe.plans.runs import run_batch
from veilframe.schemas import RESPONSES_SCHEMA, RUNS_SCHEMA
from veilframe.sources.envelopes import bad_responses, decode_persons, parse_envelopes
from veilframe.sources.paging import RecordedService

EDGE_CASE_JSON_MEMBERS = [
    '"id": ' + "7" * 1100,
    '"extra": ' + "[" * 1100 + "]" * 1100,
    '"extra": ' + '{"a":' * 100_000 + "1" + "}" * 100_000,
    '"' + "k" * 60_000 + '": 1',
    '"firstname": "Overruled"',
]


def page(member):
    edge_case_json = (
        f'{{{member}, "firstname": "Odd", "address": {{"latitude": 1.5{"0" * 1100}}}}}'
    )
    return f'{{"status": "OK", "data": [{json.dumps(make_json_person())}, {edge_case_json}]}}'


def test_record_exceeding_parser_limits_does_not_fail_page_or_run(spark, tmp_path):
    run_ids = range(len(EDGE_CASE_JSON_MEMBERS))
    responses_df = make_dataframe(
        spark,
        [response(n, body=page(EDGE_CASE_JSON_MEMBERS[n])) for n in run_ids],
        RESPONSES_SCHEMA,
    )
    envelopes_df = parse_envelopes(responses_df)
    assert bad_responses(envelopes_df).collect() == []
    persons_df = decode_persons(envelopes_df, ["run_id"]).select(
        "run_id", "id", "firstname", "latitude"
    )
    expected_persons = [(None, "Odd", 1.5), (7, "Oswina", 51.25)]
    assert collect_sorted_rows(persons_df) == [
        (n, *person) for n in run_ids for person in expected_persons
    ]

    runs_df = make_dataframe(spark, [run(n, 2) for n in run_ids], RUNS_SCHEMA)
    outcomes_df = run_batch(
        runs_df, RecordedService(responses_df), build_job_settings(str(tmp_path))
    )
    assert collect_sorted_rows(outcomes_df.select("outcome", "stored_records")) == [
        ("stored", 2)
    ] * len(run_ids)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_malformed_json_is_rejected_at_any_nesting_depth(spark):
    malformed = [
        '"a": ' + "[" * 1100 + inner + "]" * 1100
        for inner in ("1 2", "NaN", "{]", '"\n"')
    ]
    malformed += ['"a": 0' + "7" * 1100, '"a": 1}], "b": [{"c": 1}]}, {"d": [{"e": 1']
    responses_df = make_dataframe(
        spark,
        [response(n, body=page(member)) for n, member in enumerate(malformed)],
        RESPONSES_SCHEMA,
    )
    assert collect_sorted_rows(parse_envelopes(responses_df).select("problem")) == [
        ("bad_json",)
    ] * len(malformed)


@pytest.mark.parametrize(
    ("letter", "written", "read"),
    [
        ("x", (50_000, 20_000_000), (50_000, 20_000_000)),
        ("x", (50_001, 20_000_001), (50_000, 20_000_000)),
        ("😀", (25_000, 1), (25_000, 1)),
        ("😀", (25_001, 1), (24_968 + 64, 1)),
    ],
)
def test_keys_and_strings_are_truncated_only_above_spark_limits(
    spark, letter, written, read
):
    key, value = (repeat(lit(letter), col("id").cast("int") + size) for size in written)
    json_col = format_string('{"a": 1, "a": {"%s": "%s"}}', key, value)
    json_df = spark.range(1, numPartitions=1).select(json_col.alias("text"))
    parsed_df, parsed = parse_strict_json(json_df, col("text"))
    members_df = parsed_df.select(explode(parsed["a"].members()))
    assert collect_sorted_rows(
        members_df.selectExpr("length(key)", "length(string(value))")
    ) == [read]


JSON_VALUE_STRATEGY = st.recursive(
    st.sampled_from([None, True, 1, -2.5, "", '"]\\', "é"]),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from("a{"), children),
)


@given(
    JSON_VALUE_STRATEGY,
    st.integers(0, 30),
    st.sampled_from(["", "", *'[]{}",:\\ 1']),
    st.integers(0, 1),
)
@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
def test_depth_limited_validation_matches_stdlib_parser(
    value, offset, inserted, n_deleted
):
    original_json = json.dumps([[[value]]])
    mutated_json = (
        original_json[:offset] + inserted + original_json[offset + n_deleted :]
    )
    try:
        assert json.loads(mutated_json) == json.loads(normalize_json_text(mutated_json))
    except ValueError:
        assert normalize_json_text(mutated_json) is None
    is_valid = normalize_json_text(mutated_json) is not None
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(json_limits, "MAX_DEPTH", 2)
        assert (normalize_json_text(mutated_json) is not None) == is_valid
