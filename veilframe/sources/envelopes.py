"""Validate API responses and extract their records.

A valid response has an HTTP status below 400 and a body such as ``{"status": "OK", "data": [...]}``,
where ``data`` may also be null or missing. Each body is parsed once, and a malformed element of
``data`` does not affect the others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat_ws,
    count,
    format_string,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    when,
)
from pyspark.sql.types import StructType

from veilframe.functions.json_values import VariantPath, parse_strict_json
from veilframe.schemas import (
    BIGINT,
    ENVELOPE_SCHEMA,
    INT,
    RAW_PERSON_SCHEMA,
    STRING,
    json_key,
    struct_of,
)

# The envelope's success status, and the fallback for API errors that have no message.
STATUS_OK = "OK"
DEFAULT_ERROR_MESSAGE = "Unknown API error"

FIRST_ERROR_STATUS = 400

BAD_RESPONSES_SCHEMA = struct_of(
    response_id=BIGINT,
    run_id=BIGINT,
    page_no=INT,
    attempt=INT,
    problem=STRING,
    message=STRING,
)

# Reader for each schema type. Array elements stay as JSON so each can be validated independently.
_READERS = {
    "string": VariantPath.string,
    "long": VariantPath.integer,
    "double": VariantPath.number,
    "array": VariantPath.elements,
}


def parse_envelopes(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Parse responses, adding ``problem``, ``message``, ``record_count`` and ``records`` columns.

    ``problem`` is null for a valid response. With ``strict``, any invalid response fails the job.
    A null ``response_id`` represents a page with no response and is flagged as "missing".
    Spark prunes any of the new columns that are not used downstream.
    """
    status = col("http_status")
    parsed, body = parse_strict_json(
        responses, when(status < FIRST_ERROR_STATUS, col("body"))
    )
    envelope = _typed_columns(body, ENVELOPE_SCHEMA)
    data = body["data"]
    error_type = (
        when(isnull("response_id"), "missing")
        .when(isnotnull("network_error"), "network_error")
        .when(status.isNull(), "timeout")
        .when(status >= FIRST_ERROR_STATUS, "http_error")
        .when(~body.is_object(), "bad_json")
        .when(~envelope["status"].eqNullSafe(STATUS_OK), "api_error")
        .when(data.length().isNull() & data.has_value(), "bad_data")
    )
    is_valid = col("problem").isNull()
    is_api_error = col("problem") == "api_error"
    message = coalesce(envelope["message"], lit(DEFAULT_ERROR_MESSAGE))
    envelopes = parsed.withColumn("problem", error_type).select(
        *responses.columns,
        "problem",
        coalesce("network_error", when(is_api_error, message)).alias("message"),
        coalesce(when(is_valid, data.length()), lit(0))
        .cast("long")
        .alias("record_count"),
        when(is_valid, envelope["data"]).alias("records"),
    )
    if not strict:
        return envelopes
    error_message = concat_ws(
        ": ", format_string("Response %d", "response_id"), "problem", "message"
    )
    return envelopes.filter(assert_true(is_valid, error_message).isNull())


def observe_response_counts(envelopes: DataFrame, metrics: Observation) -> DataFrame:
    """Attach ``responses`` and ``bad_responses`` count metrics, collected by the next action."""
    return envelopes.observe(
        metrics, count("*").alias("responses"), count("problem").alias("bad_responses")
    )


def bad_responses(envelopes: DataFrame) -> DataFrame:
    """Return the invalid responses with their error details, omitting the body."""
    return envelopes.filter(col("problem").isNotNull()).select(
        BAD_RESPONSES_SCHEMA.names
    )


def explode_records(
    envelopes: DataFrame, carry: Sequence[str], keep_empty: bool = False
) -> tuple[DataFrame, VariantPath]:
    """Explode ``records``, returning rows with a 0-based ``record_no`` and a path to the record.

    With ``keep_empty``, a response with no records produces one row with a null ``record_no``.
    """
    explode = posexplode_outer if keep_empty else posexplode
    # With a plain column, Spark would infer an empty-array filter that evaluates it twice more.
    records = F.slice("records", 1, 2**31 - 1)
    exploded = envelopes.select(*carry, explode(records).alias("record_no", "record"))
    return exploded, VariantPath(col("record"))


def decode_persons(envelopes: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Flatten the records into typed columns. Missing values and type mismatches become null."""
    exploded, record = explode_records(envelopes, carry)
    columns = [
        value.alias(name)
        for name, value in _typed_columns(record, RAW_PERSON_SCHEMA).items()
    ]
    return exploded.select(*carry, "record_no", *columns)


def _typed_columns(value: VariantPath, schema: StructType) -> dict[str, Column]:
    """Return a typed column per leaf field in schema order, keeping the first if names collide."""
    columns = {}
    for field in schema:
        field_value = value[json_key(field.name)]
        if isinstance(field.dataType, StructType):
            leaf_columns = _typed_columns(field_value, field.dataType)
        else:
            leaf_columns = {
                field.name: _READERS[field.dataType.typeName()](field_value)
            }
        for name, column in leaf_columns.items():
            columns.setdefault(name, column)
    return columns
