"""Per-country summary reports, each published as one JSON document."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    substring,
    when,
)

from veilframe.functions.counts import percentage, total_of
from veilframe.operators.groups import top_n_per_group
from veilframe.reporting.questions import ReportSettings
from veilframe.reporting.report import tally
from veilframe.sources import files

COUNTRY_REPORT_SCHEMA = (
    "country string, user_count bigint, provider_users bigint, provider_percentage double, "
    "senior_count bigint, top_providers array<string>, top_city string, top_age_group string"
)

# The senior dimension has three labels: true, false and null (unknown age).
_SENIOR_LABELS = 3


def country_reports(persons: DataFrame, settings: ReportSettings) -> DataFrame:
    """Return provider usage, senior count and most common values for each non-null country."""
    dimension = col("dimension")
    label = col("label")
    users = col("user_count")
    provider_users = col("provider_users")
    valid_df = persons.filter(col("country").isNotNull())
    counts = tally(
        valid_df, settings, dimensions=("email", "city", "birthday"), per=["country"]
    )
    is_senior_dim = dimension == "senior"
    top_labels = top_n_per_group(
        counts.filter(label.isNotNull() | is_senior_dim),
        ["country", "dimension"],
        [users.desc(), label],
        max(settings.list_length, _SENIOR_LABELS),
    )
    is_top_provider = (dimension == "email") & (col("position") <= settings.list_length)
    providers = sort_array(
        collect_list(when(is_top_provider, struct("position", "label")))
    )
    return top_labels.groupBy("country").agg(
        total_of(users, is_senior_dim).alias("user_count"),
        total_of(provider_users, is_senior_dim).alias("provider_users"),
        percentage(
            total_of(provider_users, is_senior_dim), total_of(users, is_senior_dim)
        ).alias("provider_percentage"),
        total_of(provider_users, is_senior_dim & (label == "true")).alias(
            "senior_count"
        ),
        providers["label"].alias("top_providers"),
        _most_common_label("city").alias("top_city"),
        _most_common_label("birthday").alias("top_age_group"),
    )


def publish_country_reports(reports: DataFrame, folder: str) -> str:
    """Atomically publish a new edition that replaces all previous ones, and return its path.

    Documents are partitioned by a slug of the country plus a hash of its exact name, so special
    characters, long names and case differences can't cause path collisions. Previous editions
    are moved to ``files.archive_folder`` so that readers find one document per country.
    """
    spark = reports.sparkSession
    slug = substring(regexp_replace("country", "[^A-Za-z0-9]+", "_"), 1, 40)
    keyed_df = reports.withColumn(
        "document", concat_ws("-", slug, sha2("country", 256))
    )
    editions = _list_editions(spark, folder)
    edition_number = int(editions[-1].removeprefix("edition-")) + 1 if editions else 1
    edition_path = f"{folder}/edition-{edition_number:06d}"
    with files.staged_folder(spark, edition_path) as staging_path:
        # There are few rows, but each writes its own file, so repartition across all cores.
        partitioned_df = keyed_df.repartition(
            spark.sparkContext.defaultParallelism, "document"
        )
        partitioned_df.write.partitionBy("document").json(
            staging_path, ignoreNullFields=False
        )
    for previous_edition in editions:
        files.move_to_archive(spark, f"{folder}/{previous_edition}", folder)
    return edition_path


def read_country_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the country reports from the latest edition."""
    editions = _list_editions(spark, folder)
    if not editions:
        raise FileNotFoundError(f"No country reports have been published in {folder}")
    reader = spark.read.schema(COUNTRY_REPORT_SCHEMA)
    return reader.json(
        f"{folder}/{editions[-1]}", recursiveFileLookup=True, mode="FAILFAST"
    )


def _list_editions(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in files.list_names(spark, folder)
        if re.fullmatch(r"edition-\d+", name)
    ]


def _most_common_label(dimension: str) -> Column:
    is_first = (col("dimension") == dimension) & (col("position") == 1)
    return F.max(when(is_first, col("label")))
