"""Audit untyped JSON records for policy field issues and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    struct,
    when,
)

from veilframe.anonymize.policy import NESTED_STRUCT_FIELD
from veilframe.anonymize.screening import COORDINATE_FIELDS, resolve_json_fields
from veilframe.functions.contacts import is_email
from veilframe.functions.dates import birth_date
from veilframe.functions.json_values import VariantPath, parse_strict_json
from veilframe.schemas import (
    ADDRESS_SCHEMA,
    PERSONS_SCHEMA,
    RAW_PERSON_SCHEMA,
    json_key,
)

# The ``parent`` value for top-level keys.
TOP_LEVEL = ""


def field_audit(lines: DataFrame) -> DataFrame:
    """Count accepted lines per policy field and issue, including zero counts."""
    resolved, fields = resolve_json_fields(
        *parse_strict_json(lines, col("payload")), PERSONS_SCHEMA.names
    )
    value_checks = {
        ("email", "malformed"): ~is_email(col("_email")),
        ("birthday", "unparseable"): birth_date(col("_birthday")).isNull(),
        **{
            (axis, "null_value"): ~fields[axis].has_value()
            for axis in COORDINATE_FIELDS
        },
    }
    issues = {
        **{(name, "missing"): ~value.exists() for name, value in fields.items()},
        **{
            (name, issue): fields[name].exists() & invalid
            for (name, issue), invalid in value_checks.items()
        },
    }
    counts = [
        struct(
            lit(json_key(name)).alias("field_name"),
            lit(issue).alias("issue"),
            count_if(condition).alias("line_count"),
        )
        for (name, issue), condition in issues.items()
    ]
    return (
        resolved.filter(col("reason").isNull())
        .withColumns(
            {
                "_email": fields["email"].string(),
                "_birthday": fields["birthday"].string(),
            }
        )
        .agg(array(*counts).alias("counts"))
        .select(inline("counts"))
    )


def explode_members(
    lines: DataFrame, *passthrough_cols: str
) -> tuple[DataFrame, VariantPath]:
    """Explode top-level and address keys into rows of ``parent``, ``field_name`` and ``value``."""
    parsed, record = parse_strict_json(lines, col("payload"))
    member_map = create_map(
        lit(TOP_LEVEL),
        record.members(),
        lit(NESTED_STRUCT_FIELD),
        record[NESTED_STRUCT_FIELD].members(),
    )
    members = parsed.select(
        *passthrough_cols, explode(member_map).alias("parent", "members")
    ).select(
        *passthrough_cols, "parent", explode("members").alias("field_name", "value")
    )
    return members, VariantPath(col("value"))


def schema_drift(lines: DataFrame) -> DataFrame:
    """Report each observed key and JSON type, when it was seen, and whether the key is declared."""
    members, value = explode_members(lines, "landed_at")
    return (
        members.groupBy("parent", "field_name", value.type_name().alias("json_type"))
        .agg(
            count("*").alias("line_count"),
            F.min("landed_at").alias("first_seen"),
            F.max("landed_at").alias("last_seen"),
        )
        .withColumn("declared", _is_declared(col("parent"), col("field_name")))
    )


def _is_declared(parent: Column, key: Column) -> Column:
    in_person, in_address = (
        key.isin(*map(json_key, s.names)) for s in (RAW_PERSON_SCHEMA, ADDRESS_SCHEMA)
    )
    return when(parent == TOP_LEVEL, in_person).otherwise(in_address)
