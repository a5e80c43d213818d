"""Build the six-section report: three metrics for one email provider, and three distributions.

The report is derived from *aggregated counts*, computed in a single scan of the persons table.
The counts are additive, so the report can be updated incrementally without rereading old rows.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from veilframe.functions.counts import percentage, total_of
from veilframe.operators.groups import top_n_with_ties
from veilframe.reporting.questions import ReportSettings
from veilframe.schemas import BIGINT, STRING, struct_of
from veilframe.sources import files

# Report keys, in output order. They are fixed regardless of the configured provider and country.
COUNTRY_SHARE_SECTION = "germany_gmail_percentage"
TOP_COUNTRIES_SECTION = "top_gmail_countries"
SENIORS_SECTION = "seniors_with_gmail"
PROVIDERS_SECTION = "email_provider_stats"
COUNTRIES_SECTION = "country_stats"
AGE_GROUPS_SECTION = "age_group_stats"

# Maps each distribution section to the name of the label field in its records.
_DISTRIBUTIONS = {
    PROVIDERS_SECTION: "email_provider",
    COUNTRIES_SECTION: "country",
    AGE_GROUPS_SECTION: "age_group",
}

REPORT_SCHEMA = ", ".join(
    [
        f"{COUNTRY_SHARE_SECTION} double",
        f"{TOP_COUNTRIES_SECTION} array<struct<rank: bigint, country: string, user_count: bigint>>",
        f"{SENIORS_SECTION} bigint",
        *(
            f"{section} array<struct<{label}: string, user_count: bigint, percentage: double>>"
            for section, label in _DISTRIBUTIONS.items()
        ),
    ]
)

COUNTS_KEY = ("dimension", "label")
COUNTS_SCHEMA = struct_of(
    dimension=STRING, label=STRING, user_count=BIGINT, provider_users=BIGINT
)


def tally(
    persons: DataFrame,
    settings: ReportSettings,
    dimensions: Sequence[str] = ("email", "country", "birthday"),
    per: Sequence[str] = (),
) -> DataFrame:
    """Count users and provider users by dimension value, optionally grouped by the ``per`` columns.

    The "senior" dimension is always included. Its labels are "true", "false" and null.
    """
    return (
        persons.withColumns(
            {
                "senior": settings.is_senior(col("birthday")).cast("string"),
                "uses_provider": col("email") == settings.provider,
            }
        )
        .unpivot([*per, "uses_provider"], [*dimensions, "senior"], *COUNTS_KEY)
        .groupBy(*per, *COUNTS_KEY)
        .agg(
            count("*").alias("user_count"),
            count_if("uses_provider").alias("provider_users"),
        )
    )


def count_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial counts from ``tally``."""
    return [F.sum(name).alias(name) for name in ("user_count", "provider_users")]


def build_report(
    persons: DataFrame, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Build a one-row report with a column per section. Empty input gives zeros and empty lists."""
    return build_report_from_counts(tally(persons, settings), settings)


def build_report_from_counts(counts: DataFrame, settings: ReportSettings) -> DataFrame:
    """Build the report from ``tally`` output, which must be computed with the same settings."""
    section, label = col("section"), col("label")
    user_count = col("user_count")
    provider_users = col("provider_users")
    entry = struct(
        "rank", label.isNull().alias("unlabelled"), label, user_count, provider_users
    )
    aggregated = _section_entries(counts, settings).agg(
        total_of(user_count, section == SENIORS_SECTION).alias("total"),
        total_of(user_count, section == COUNTRY_SHARE_SECTION).alias("country_users"),
        total_of(provider_users, section == COUNTRY_SHARE_SECTION).alias(
            "country_provider_users"
        ),
        total_of(
            provider_users, (section == SENIORS_SECTION) & (label == "true")
        ).alias(SENIORS_SECTION),
        *(
            sort_array(collect_list(when(section == name, entry))).alias(name)
            for name in (TOP_COUNTRIES_SECTION, *_DISTRIBUTIONS)
        ),
    )
    country_share = percentage(col("country_provider_users"), col("country_users"))
    return aggregated.select(
        coalesce(country_share, lit(0.0)).alias(COUNTRY_SHARE_SECTION),
        transform(TOP_COUNTRIES_SECTION, _top_country_record).alias(
            TOP_COUNTRIES_SECTION
        ),
        SENIORS_SECTION,
        *(
            _distribution_records(name, label_name)
            for name, label_name in _DISTRIBUTIONS.items()
        ),
    )


def save_report(report: DataFrame, path: str) -> None:
    """Write the report as a single JSON object, overwriting any existing file."""
    (row,) = report.collect()
    text = json.dumps(row.asDict(recursive=True), indent=2)
    files.write_text(report.sparkSession, path, text)


def load_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved report into a one-row DataFrame."""
    return spark.read.json(path, schema=REPORT_SCHEMA, multiLine=True, mode="FAILFAST")


def flatten_report(report: DataFrame) -> DataFrame:
    """Flatten a report to one row per scalar or array element, with ``section`` and ``position``."""

    def flatten_section(section: str, **fields: str) -> Column:
        return transform(
            section,
            lambda record, index: _flat_row(
                section,
                index + 1,
                **{column: record[name] for column, name in fields.items()},
            ),
        )

    rows = concat(
        array(
            _flat_row(COUNTRY_SHARE_SECTION, 1, percentage=col(COUNTRY_SHARE_SECTION))
        ),
        flatten_section(
            TOP_COUNTRIES_SECTION, rank="rank", label="country", user_count="user_count"
        ),
        array(_flat_row(SENIORS_SECTION, 1, user_count=col(SENIORS_SECTION))),
        *(
            flatten_section(
                section, label=label, user_count="user_count", percentage="percentage"
            )
            for section, label in _DISTRIBUTIONS.items()
        ),
    )
    return report.select(inline(rows))


def _section_entries(counts: DataFrame, settings: ReportSettings) -> DataFrame:
    """Select the count rows used in the report, adding ``section`` and the ``rank`` within it."""
    dimension = col("dimension")
    section = col("section")
    label = col("label")
    section_filters = {
        COUNTRY_SHARE_SECTION: (dimension == "country") & (label == settings.country),
        TOP_COUNTRIES_SECTION: (dimension == "country") & (col("provider_users") > 0),
        SENIORS_SECTION: dimension == "senior",
        PROVIDERS_SECTION: dimension == "email",
        COUNTRIES_SECTION: dimension == "country",
        AGE_GROUPS_SECTION: dimension == "birthday",
    }
    # These sections have a row limit, with ties broken by label. In a section that is neither
    # limited nor sorted by count, all rows tie at rank 1 and are retained.
    limits = {
        PROVIDERS_SECTION: settings.list_length,
        COUNTRIES_SECTION: settings.list_length,
    }
    if settings.age_groups is not None:
        limits[AGE_GROUPS_SECTION] = settings.age_groups
    max_ranks = {
        **dict.fromkeys(section_filters, 1),
        TOP_COUNTRIES_SECTION: settings.top_rank,
        **limits,
    }

    rank_metric = when(section == TOP_COUNTRIES_SECTION, col("provider_users")).when(
        section.isin(PROVIDERS_SECTION, COUNTRIES_SECTION), col("user_count")
    )
    sort_keys = [
        rank_metric.desc(),
        when(section.isin(*limits), label).asc_nulls_last(),
    ]
    sections = array(
        *(when(condition, name) for name, condition in section_filters.items())
    )
    entries = counts.withColumn("section", explode(sections)).filter(
        section.isNotNull()
    )
    max_rank = coalesce(
        *(when(section == name, cutoff) for name, cutoff in max_ranks.items())
    )
    top_entries = top_n_with_ties(
        entries, ["section"], sort_keys, max(max_ranks.values())
    )
    return top_entries.filter(col("rank") <= max_rank)


def _top_country_record(entry: Column) -> Column:
    return struct(
        entry["rank"].alias("rank"),
        entry["label"].alias("country"),
        entry["provider_users"].alias("user_count"),
    )


def _distribution_records(section: str, label_name: str) -> Column:
    return transform(
        section,
        lambda entry: struct(
            entry["label"].alias(label_name),
            entry["user_count"].alias("user_count"),
            percentage(entry["user_count"], col("total")).alias("percentage"),
        ),
    ).alias(section)


def _flat_row(section: str, position: Column | int, **values: Column) -> Column:
    types = {
        "rank": "bigint",
        "label": "string",
        "user_count": "bigint",
        "percentage": "double",
    }
    return struct(
        lit(section).alias("section"),
        lit(position).alias("position"),
        *(
            lit(values.get(name)).cast(data_type).alias(name)
            for name, data_type in types.items()
        ),
    )
