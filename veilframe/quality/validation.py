"""Validate that stored and incoming rows are properly de-identified."""

import logging
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    when,
)

from veilframe.anonymize.sensitivity import MASK, masked_columns
from veilframe.functions.bands import is_age_band
from veilframe.functions.contacts import MALFORMED_EMAIL
from veilframe.functions.counts import total_of
from veilframe.schemas import PERSONS_SCHEMA
from veilframe.sources.exchange import compare_schemas, read_export
from veilframe.sources.tables import Table, generate_load_name
from veilframe.workspace import cached

log = logging.getLogger(__name__)


def privacy_violations() -> dict[str, Column]:
    """Return named conditions that flag identifying data in a persons row, most severe first."""
    return {
        "unmasked_identifier": reduce(
            or_, (col(c) != MASK for c in masked_columns(PERSONS_SCHEMA))
        ),
        "email_not_domain": col("email").contains("@")
        & (col("email") != MALFORMED_EMAIL),
        "birthday_not_band": ~is_age_band(col("birthday")),
    }


def validate_persons(persons: DataFrame, countries: DataFrame) -> DataFrame:
    """Return one row per check with its failed row count. Raises if a column is missing."""
    schema_diff = compare_schemas(persons.schema, PERSONS_SCHEMA)
    if schema_diff.missing:
        raise ValueError(f"The table lacks declared columns: {schema_diff}")
    if schema_diff:
        log.warning("The table differs from the declared schema: %s", schema_diff)

    violations = privacy_violations()
    in_range = col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    row_checks = {
        "unmasked_identifier": violations["unmasked_identifier"],
        "email_not_domain": violations["email_not_domain"],
        "coordinate_out_of_range": ~in_range,
        "missing_value": reduce(
            or_, (col(name).isNull() for name in PERSONS_SCHEMA.names)
        ),
    }
    # These checks need a regex or a join, so evaluate them once per distinct value.
    value_checks = {
        "birthday_not_band": violations["birthday_not_band"],
        "unknown_country": col("country").isNotNull() & col("codes").isNull(),
        "code_mismatch": ~array_contains("codes", col("country_code")),
    }
    flags = [check.alias(name) for name, check in row_checks.items()]
    country_codes = countries.groupBy("country").agg(
        collect_set("country_code").alias("codes")
    )
    check_names = [*row_checks, *value_checks]
    return (
        persons.groupBy("birthday", "country", "country_code", *flags)
        .count()
        .join(country_codes, "country", "left")
        .withColumns(value_checks)
        .agg(*(total_of(col("count"), col(name)).alias(name) for name in check_names))
        .unpivot([], check_names, "check_name", "failed_rows")
        .withColumn("passed", col("failed_rows") == 0)
    )


def import_with_quarantine(
    persons: Table,
    path: str,
    quarantine_path: str,
    load: str | None = None,
    count_by: Sequence[str] = (),
) -> DataFrame:
    """Append an export's properly de-identified rows and quarantine the rest with a reason.

    Returns the number of rows written by this call, grouped by ``count_by`` and ``outcome``.
    Rejected rows are stored unmodified, so the quarantine must be protected like raw data. Given
    a ``load`` name, the import is idempotent, and a rerun returns no counts.
    """
    df, schema_diff = read_export(persons, path)
    null_cols = {
        name: lit(None).cast(PERSONS_SCHEMA[name].dataType)
        for name in schema_diff.missing
    }
    reason = coalesce(
        *(when(check, name) for name, check in privacy_violations().items())
    )
    flagged_df = df.withColumns(null_cols).select(*df.columns, reason.alias("reason"))

    load = load or generate_load_name()
    quarantine = Table(persons.spark, quarantine_path, flagged_df.schema)
    outcome = coalesce("reason", lit("imported")).alias("outcome")

    def append_rows(table: Table, rows: DataFrame) -> DataFrame:
        """Commit the rows together with their counts, then read the committed counts back."""
        counts = rows.groupBy(*count_by, outcome).agg(count("*").alias("row_count"))
        written = table.append(rows, load, attachments={"counts": counts})
        log.info("Wrote %d rows of %s to %s", written, path, table.path)
        return (
            table.read_attachments("counts", counts.schema, load)
            if written
            else counts.limit(0)
        )

    with cached(flagged_df):
        reject_counts = append_rows(
            quarantine, flagged_df.filter(col("reason").isNotNull())
        )
        return reject_counts.union(
            append_rows(persons, flagged_df.filter(col("reason").isNull()))
        )
