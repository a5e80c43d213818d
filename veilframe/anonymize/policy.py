"""Privacy policies that map allowlisted columns to rules. All other columns are dropped.

A rule is any Column-to-Column function, so a policy is applied as a single projection: it needs
no shuffle and works on both batch and streaming DataFrames.
"""

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_date, lit, when
from pyspark.sql.types import StructType

from veilframe.anonymize.sensitivity import MASK, masked_columns
from veilframe.functions.bands import AGE_BAND_YEARS, is_age_band
from veilframe.functions.contacts import MALFORMED_EMAIL, email_provider
from veilframe.functions.dates import age_band
from veilframe.functions.jitter import RADIUS_KM, jitter_by_steps
from veilframe.functions.keyed import new_secret
from veilframe.records import filter_has_address
from veilframe.schemas import PERSONS_SCHEMA

Rule = Callable[[Column], Column]
Policy = Mapping[str, Rule]

# Fallback struct for fields that are missing from a record's top level.
NESTED_STRUCT_FIELD = "address"

# Person fields that are published unchanged.
PASSTHROUGH_FIELDS = ("gender", "country", "city", "country_code")


def keep(value: Column) -> Column:
    """Pass the value through unchanged."""
    return value


def mask(_value: Column) -> Column:
    """Return a constant mask that hides the value, length and nullness. The input is never read."""
    return lit(MASK)


@dataclass(frozen=True)
class PrivacySettings:
    """Configuration for the persons policy.

    Attributes:
        seed: Secret seed for coordinate jitter. Anyone who knows it can partly reverse the jitter.
        as_of: Reference date for computing ages. Defaults to each batch's processing date.
        band_years: Width of the age bands in years.
        jitter: ``jitter_by_steps`` or ``jitter_within_radius``.
        radius_km: Radius passed to the jitter function, in kilometers.
    """

    seed: str = field(default_factory=new_secret, repr=False)
    as_of: dt.date | None = None
    band_years: int = AGE_BAND_YEARS
    jitter: Callable[..., Column] = jitter_by_steps
    radius_km: int = RADIUS_KM

    def age_day(self) -> Column:
        return current_date() if self.as_of is None else lit(self.as_of)

    def age_band(self, birthday: Column) -> Column:
        """Generalize a birth date string to an age band."""
        return age_band(birthday, self.age_day(), self.band_years)


def build_person_policy(settings: PrivacySettings, row_key: Sequence[str]) -> Policy:
    """Build the persons table policy. ``row_key`` lists the columns that identify a row."""
    apply_jitter = partial(
        settings.jitter,
        row_key=[col(name) for name in row_key],
        seed=settings.seed,
        radius_km=settings.radius_km,
    )
    return {
        **_build_generalization_policy(settings),
        "latitude": partial(apply_jitter, axis="latitude"),
        "longitude": partial(apply_jitter, axis="longitude"),
        **dict.fromkeys(masked_columns(PERSONS_SCHEMA), mask),
    }


def build_repair_policy(privacy: PrivacySettings) -> Policy:
    """Build rules that de-identify residual PII, leaving compliant values and nulls unchanged."""

    def repair_email(email: Column) -> Column:
        is_full_address = email.contains("@") & (email != MALFORMED_EMAIL)
        return when(is_full_address, email_provider(email)).otherwise(email)

    def repair_birthday(birthday: Column) -> Column:
        text = birthday.cast("string")
        return when(~is_age_band(text), privacy.age_band(text)).otherwise(text)

    def mask_non_null(value: Column) -> Column:
        return when(value.isNotNull(), MASK)

    return {
        "email": repair_email,
        "birthday": repair_birthday,
        **dict.fromkeys(masked_columns(PERSONS_SCHEMA), mask_non_null),
    }


def mask_identifiers(
    df: DataFrame, privacy: PrivacySettings, also_keep: Sequence[str] = ()
) -> DataFrame:
    """Remove residual PII from supposedly de-identified rows, using the persons schema.

    Columns are matched case-insensitively. Flagged columns are masked, full email addresses are
    reduced to their provider and birth dates to their age band. Columns outside the schema are
    dropped unless listed in ``also_keep``.
    """
    rules = {
        **dict.fromkeys([*PERSONS_SCHEMA.names, *map(str.lower, also_keep)], keep),
        **build_repair_policy(privacy),
        **dict.fromkeys(masked_columns(PERSONS_SCHEMA), mask),
    }
    applicable_rules = {
        name: rule
        for name, rule in rules.items()
        if resolve_field_path(df.schema, name)
    }
    return apply_policy(df, applicable_rules)


def resolve_field_path(schema: StructType, name: str) -> tuple[str, ...]:
    """Return a field's top-level path, falling back to the nested struct, or ``()`` if not found.

    Names are matched case-insensitively, as in Spark's column resolution.
    """
    top_level_types = {column.name.lower(): column.dataType for column in schema}
    if name.lower() in top_level_types:
        return (name,)
    nested_type = top_level_types.get(NESTED_STRUCT_FIELD)
    if isinstance(nested_type, StructType) and name.lower() in map(
        str.lower, nested_type.names
    ):
        return (NESTED_STRUCT_FIELD, name)
    return ()


def build_policy_columns(schema: StructType, policy: Policy) -> list[Column]:
    """Build one de-identified column per rule. Fields not in the schema are null, not masked."""
    columns = []
    for name, rule in policy.items():
        path = resolve_field_path(schema, name)
        if path:
            value = rule(col(".".join(f"`{part}`" for part in path)))
        else:
            # The rule's expression is never evaluated; it only determines the null's data type.
            value = when(lit(False), rule(lit(None).cast("string")))
        columns.append(value.alias(name))
    return columns


def apply_policy(df: DataFrame, policy: Policy) -> DataFrame:
    """De-identify every row of a typed DataFrame."""
    return df.select(build_policy_columns(df.schema, policy))


def generalize_records(
    raw_df: DataFrame, settings: PrivacySettings, *carry: Column | str
) -> DataFrame:
    """Reduce records with an address to the reporting columns: passthrough, provider, age band."""
    return filter_has_address(raw_df).select(
        *carry,
        *build_policy_columns(raw_df.schema, _build_generalization_policy(settings)),
    )


def _build_generalization_policy(settings: PrivacySettings) -> Policy:
    passthrough_rules = dict.fromkeys(PASSTHROUGH_FIELDS, keep)
    return {**passthrough_rules, "email": email_provider, "birthday": settings.age_band}
