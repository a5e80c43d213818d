"""Validate and de-identify records in a single pass.

A validated DataFrame has the passthrough (``carry``) columns, one column per policy rule, and a
``reason`` that is null unless the record is rejected. Invalid records never fail the job.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from veilframe.anonymize.policy import (
    NESTED_STRUCT_FIELD,
    Policy,
    PrivacySettings,
    resolve_field_path,
    build_person_policy,
    build_policy_columns,
)
from veilframe.functions.json_values import (
    VariantPath,
    parse_strict_json,
    with_column_evaluated_once,
)
from veilframe.schemas import json_key
from veilframe.sources.envelopes import explode_records, parse_envelopes

COORDINATE_FIELDS = ("latitude", "longitude")

# Fields that are only valid as JSON strings. For example, an array of addresses is not an email.
_STRICT_STRING_FIELDS = ("email", "birthday")


def validate_typed_records(
    df: DataFrame, policy: Policy, carry: Sequence[str] = ()
) -> DataFrame:
    """Validate and de-identify typed records, rejecting a null address if the policy reads it."""
    needs_address = any(len(resolve_field_path(df.schema, name)) > 1 for name in policy)
    is_address_missing = (
        col(NESTED_STRUCT_FIELD).isNull() if needs_address else lit(False)
    )
    reason = when(is_address_missing, "bad_address")
    return df.select(
        *carry, *build_policy_columns(df.schema, policy), reason.alias("reason")
    )


def validate_json_records(
    df: DataFrame, record: VariantPath, policy: Policy, carry: Sequence[str] = ()
) -> DataFrame:
    """Validate and de-identify parsed JSON. A missing key yields null regardless of its rule."""
    resolved_df, fields = resolve_json_fields(df, record, list(policy))
    temp_cols = {name: f"_value_{index}" for index, name in enumerate(policy)}
    typed_df = resolved_df.withColumns(
        {temp_cols[name]: _read_field(fields[name], name) for name in policy}
    )
    anonymized_df = typed_df.withColumns(
        {temp_cols[name]: policy[name](col(temp_cols[name])) for name in policy}
    )
    # Reference each result twice so Spark doesn't inline its rule into the conditional, where
    # common subexpression elimination would not apply.
    output_cols = [
        when(
            fields[name].exists() & isnotnull(temp_cols[name]), col(temp_cols[name])
        ).alias(name)
        for name in policy
    ]
    return anonymized_df.select(*carry, *output_cols, "reason")


def validate_json_text(
    df: DataFrame, json_col: str, policy: Policy, carry: Sequence[str] = ()
) -> DataFrame:
    """Parse, validate and de-identify records stored as one JSON string per row."""
    return validate_json_records(*parse_strict_json(df, col(json_col)), policy, carry)


def validate_response_records(
    responses_df: DataFrame, settings: PrivacySettings
) -> DataFrame:
    """Validate and de-identify person records in landed responses, in one pass with no shuffle.

    Each row also includes its response's identifiers, ``problem``, ``message`` and
    ``record_count``. A response with no records yields a rejected row with a null ``record_no``.
    """
    response_cols = [
        "response_id",
        "run_id",
        "page_no",
        "attempt",
        "problem",
        "message",
        "record_count",
    ]
    records_df, record = explode_records(
        parse_envelopes(responses_df), response_cols, keep_empty=True
    )
    policy = build_person_policy(settings, row_key=["response_id", "record_no"])
    return validate_json_records(
        records_df, record, policy, carry=[*response_cols, "record_no"]
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the de-identified rows that passed validation."""
    return validated_df.filter(col("reason").isNull()).drop("reason")


def select_rejected_records(validated_df: DataFrame, *key_cols: str) -> DataFrame:
    """Return only the keys and reason of rejected records, keeping payloads out of quarantine."""
    return validated_df.filter(col("reason").isNotNull()).select(*key_cols, "reason")


def resolve_json_fields(
    df: DataFrame, record: VariantPath, field_names: Sequence[str]
) -> tuple[DataFrame, dict[str, VariantPath]]:
    """Resolve each field from the top level if present (even as null), otherwise from the address.

    Returns the DataFrame with a rejection ``reason`` column, and a mapping from each field name
    to its ``VariantPath`` in that DataFrame.
    """
    keys = [json_key(name) for name in field_names]
    extracted_df = with_column_evaluated_once(df, "_top", record.pick(keys))
    extracted_df = with_column_evaluated_once(
        extracted_df, "_nested", record[NESTED_STRUCT_FIELD].pick(keys)
    )
    top_level = col("_top")
    nested = col("_nested")
    resolved_cols = {
        f"_field_{index}": coalesce(top_level[key], nested[key])
        for index, key in enumerate(keys)
    }
    fields = {
        name: VariantPath(col(column))
        for name, column in zip(field_names, resolved_cols)
    }

    needs_address = reduce(or_, (top_level[key].isNull() for key in keys))
    coordinates = [fields[name] for name in COORDINATE_FIELDS if name in fields]
    type_mismatches = (~value.is_number() & value.has_value() for value in coordinates)
    reason = (
        when(top_level.isNull(), "not_object")
        .when(
            nested.isNull() & record[NESTED_STRUCT_FIELD].exists() & needs_address,
            "bad_address",
        )
        .when(reduce(or_, type_mismatches, lit(False)), "bad_coordinate")
    )
    return (
        with_column_evaluated_once(
            extracted_df.withColumns(resolved_cols), "reason", reason
        ),
        fields,
    )


def _read_field(value: VariantPath, name: str) -> Column:
    if name in COORDINATE_FIELDS:
        return value.number()
    return value.string() if name in _STRICT_STRING_FIELDS else value.text()
