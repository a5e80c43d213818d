import datetime as dt
import json
from dataclasses import replace
from random import Random

import pytest
from pyspark.sql.functions import length

from tests import plain
from tests.rough_data import random_malformed_record
from tests.samples import make_dataframe, make_json_person, make_raw_record
from tests.support import collect_sorted_rows
from veilframe.anonymize import sensitivity
from veilframe.anonymize.policy import (
    PrivacySettings,
    apply_policy,
    keep,
    mask,
    build_person_policy,
)
from veilframe.anonymize.screening import (
    accepted,
    select_rejected_records,
    validate_json_text,
    validate_typed_records,
)
from veilframe.anonymize.store import WriteMetrics, append_accepted_records
from veilframe.functions.jitter import jitter_within_radius
from veilframe.schemas import (
    FIELD_CATALOG_SCHEMA,
    IDENTIFIERS,
    PERSONS_SCHEMA,
    RAW_RECORDS_SCHEMA,
)
from veilframe.sources.tables import Table

PRIVACY_SETTINGS = PrivacySettings(seed="test", as_of=dt.date(2025, 6, 1))

# Synthetic payloads on which lenient and strict JSON parsers disagree.
JSON_EDGE_CASES = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "{",
        "{}",
        " \n{ }\t",
        "{}{}",
        "{},{}",
        "{}]",
    ),
    *(
        "{} x",
        "{},0]",
        "﻿{}",
        "{}\x0c",
        "{'city': 'x'}",
        "{city: 1}",
        '{"a": 1,}',
        "{} // x",
    ),
    *(
        '{"latitude": NaN}',
        '{"latitude": -Infinity}',
        '{"latitude": 01}',
        '{"latitude": +1}',
    ),
    *(
        '{"latitude": 1.}',
        '{"latitude": 1e400}',
        '{"latitude": 5E-1}',
        '{"latitude": -0}',
    ),
    *(
        '{"latitude": 12345678901234567890123}',
        '{"latitude": 0.1234567890123456789012345}',
    ),
    *(
        '{"city": "a\tb"}',
        '{"city": "\\x41"}',
        '{"\\u0063ity": "\\ud83d\\ude00\\u0000\\/"}',
    ),
    *(
        '{"city": "first", "city": "last"}',
        '{"city": "first", "city": null}',
        '{"City": "x"}',
    ),
    '{"address": {"city": "lost"}, "address": {"phone": 1, "phone": 2}}',
    '{"address": {"address": {"city": "too deep"}, "streetname": "wrong case"}}',
    '{"latitude": null, "address": {"latitude": "hidden by the top level"}}',
    '{"latitude": [1, "a", {"b": 1, "B": 2}, 1e-38, 99999999999999999999999999999999999999]}',
]


def anonymize_texts(spark, texts, policy=None):
    lines_df = make_dataframe(spark, enumerate(texts), "line_id bigint, payload string")
    policy = policy or build_person_policy(PRIVACY_SETTINGS, ["line_id"])
    return validate_json_text(lines_df, "payload", policy, ["line_id"])


def anonymize_records(spark, records, privacy=PRIVACY_SETTINGS):
    raw_df = make_dataframe(spark, records, RAW_RECORDS_SCHEMA)
    return validate_typed_records(
        raw_df, build_person_policy(privacy, ["record_id"]), ["record_id"]
    )


def test_json_validation_matches_python_reference(spark):
    rng = Random(0)
    texts = JSON_EDGE_CASES + [
        json.dumps(random_malformed_record(rng)) for _ in range(3000)
    ]
    rows = anonymize_texts(spark, texts).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.line_id]
        fields_or_reason = plain.extract_policy_fields(
            plain.parse_json_or_missing(text)
        )
        assert row.reason == (
            fields_or_reason if isinstance(fields_or_reason, str) else None
        ), text
        for name in PERSONS_SCHEMA.names if row.reason is None else []:
            if name not in fields_or_reason:
                assert row[name] is None, text
            elif name in ("latitude", "longitude"):
                assert plain.is_step_jitter(row[name], fields_or_reason[name]), text
            else:
                assert row[name] == plain.expected_stored_text(
                    name, fields_or_reason[name], PRIVACY_SETTINGS.as_of
                ), text


def test_typed_record_retains_only_data_allowed_by_policy(spark):
    (row,) = accepted(
        anonymize_records(spark, [make_raw_record(1, latitude=2.0, phone=None)])
    ).collect()
    assert list(row.asDict()) == ["record_id", *PERSONS_SCHEMA.names]
    assert row[1:7] == (
        "female",
        "Germany",
        "Tarnby",
        "DE",
        "mailbay.example",
        "[30-40]",
    )
    assert abs(row.latitude - 2) == pytest.approx(0.179955)
    assert {row[name] for name in IDENTIFIERS} == {"****"}


def test_typed_and_json_records_produce_same_row(spark):
    from_json_df = anonymize_texts(spark, [json.dumps(make_json_person())])
    assert collect_sorted_rows(from_json_df) == collect_sorted_rows(
        anonymize_records(spark, [make_raw_record(0)])
    )


def test_output_row_is_independent_of_masked_values_and_other_rows(spark):
    modified_record = make_raw_record(1, **dict.fromkeys(IDENTIFIERS, "changed"))
    batch_rows = collect_sorted_rows(
        anonymize_records(spark, [modified_record, make_raw_record(2), modified_record])
    )
    assert (
        batch_rows[:2]
        == collect_sorted_rows(anonymize_records(spark, [make_raw_record(1)])) * 2
    )


def test_rejected_records_contain_only_key_and_reason(spark):
    validated_df = anonymize_records(
        spark, [make_raw_record(1), make_raw_record(2, address=None)]
    )
    assert collect_sorted_rows(select_rejected_records(validated_df, "record_id")) == [
        (2, "bad_address")
    ]


def test_settings_control_age_band_width_and_jitter(spark):
    privacy = replace(
        PRIVACY_SETTINGS, band_years=5, jitter=jitter_within_radius, radius_km=1
    )
    (row,) = anonymize_records(spark, [make_raw_record(1)], privacy).collect()
    assert row.birthday == "[35-40]"
    assert 0 < abs(row.latitude - 51.25) < 0.009


def test_default_settings_use_current_date_and_secret_random_seed(spark):
    birth_date = dt.date.today() - dt.timedelta(days=365 * 25)
    defaults = PrivacySettings()
    (row,) = anonymize_records(
        spark, [make_raw_record(1, birthday=str(birth_date))], defaults
    ).collect()
    assert row.birthday == "[20-30]"
    assert defaults.seed != PrivacySettings().seed
    assert defaults.seed not in repr(defaults)


def test_null_top_level_column_takes_precedence_and_missing_column_is_null(spark):
    schema = (
        "city string, unnamed int, address struct<city: string, streetName: string>"
    )
    df = make_dataframe(
        spark, [(None, 1, {"city": "Tarnby", "streetName": None})], schema
    )
    result_df = apply_policy(df, {"city": keep, "streetname": mask, "phone": mask})
    assert result_df.dtypes == [
        ("city", "string"),
        ("streetname", "string"),
        ("phone", "string"),
    ]
    assert collect_sorted_rows(result_df) == [(None, "****", None)]


def test_custom_rule_applies_to_json_records(spark):
    texts = ['{"address": {"note": "abc"}, "secret": 1}', "{}"]
    validated_df = anonymize_texts(spark, texts, {"note": length})
    assert collect_sorted_rows(accepted(validated_df)) == [(0, 3), (1, None)]


def test_append_reports_read_anonymized_and_stored_counts(spark, tmp_path, caplog):
    table = Table(spark, str(tmp_path), PERSONS_SCHEMA)
    validated_df = anonymize_records(
        spark,
        [make_raw_record(1), make_raw_record(1), make_raw_record(2, address=None)],
    )
    with caplog.at_level("INFO", "veilframe"):
        assert append_accepted_records(validated_df, table) == WriteMetrics(3, 2, 2)
    assert "stored_records=2" in caplog.text and "Brackwold" not in caplog.text
    assert append_accepted_records(anonymize_records(spark, []), table) == WriteMetrics(
        0, 0, 0
    )
    assert table.read().count() == 2


def test_write_by_sensitivity_splits_columns_by_flag_and_preserves_metadata(
    spark, tmp_path
):
    df = make_dataframe(
        spark, [(1, "Oswina", 35, "x")], "id int, `a.name` string, age int, Note string"
    )
    entries = [
        ("age", 1, False),
        ("a.name", 2, True),
        ("id", 3, False),
        ("note", 4, True),
    ]
    catalog = [
        (name, position, "", f"About {name}", is_masked)
        for name, position, is_masked in entries
    ]
    annotated_df = sensitivity.declare_columns(
        df, make_dataframe(spark, catalog, FIELD_CATALOG_SCHEMA)
    )
    splits = sensitivity.write_by_sensitivity(annotated_df, str(tmp_path))
    assert collect_sorted_rows(splits["unmasked"]) == [(35, 1)]
    assert collect_sorted_rows(splits["masked"]) == [("Oswina",)]
    assert splits["masked"].schema[0].metadata == {
        "comment": "About a.name",
        "is_masked": True,
    }


def test_split_without_columns_has_empty_profile(spark, tmp_path):
    df = spark.range(3).withMetadata("id", {"is_masked": False})
    splits = sensitivity.write_by_sensitivity(df, str(tmp_path))
    assert collect_sorted_rows(sensitivity.profile_columns(splits["masked"])) == []
    assert collect_sorted_rows(sensitivity.profile_columns(splits["unmasked"])) == [
        ("id", 1, 3, 3)
    ]
