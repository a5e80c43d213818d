"""Named queries that measure and reduce disclosure risk for the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from veilframe.dataset import AS_OF, PROVIDER, read_table
from veilframe.functions.dates import age
from veilframe.privacy import (
    anonymity,
    attacks,
    generalization,
    locations,
    median_split,
    releases,
)
from veilframe.records import deduplicate_records, filter_valid_location
from veilframe.sources.exchange import export_parquet
from veilframe.workspace import make_output_path


def k_anonymity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows in groups of fewer than five for each cumulative attribute set."""
    return anonymity.k_anonymity_profile(_persons(spark, data_dir))


def provider_disclosure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute email provider l-diversity and t-closeness for each group of five or more."""
    return anonymity.provider_disclosure(_persons(spark, data_dir))


def linkage_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each directory entry's risk of linkage on country, city, gender and age band."""
    directory = read_table(spark, data_dir, "directory_entries")
    return attacks.linkage_risk(directory, _persons(spark, data_dir), AS_OF)


def jitter_reversal_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which directory entries can be matched to stored rows by coordinates alone."""
    directory = read_table(spark, data_dir, "directory_entries")
    return attacks.jitter_reversal_risk(directory, _persons(spark, data_dir))


def jitter_displacement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report displacement and unmoved record counts per country under the default jitter."""
    return locations.jitter_displacement(
        _load_locations(spark, data_dir, "address.country")
    )


def isolated_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with fewer than four neighbours within 10 km."""
    return locations.find_isolated_locations(
        _load_locations(spark, data_dir, "address.country")
    )


def spatial_cloaking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generalize each record's location to a grid cell shared by at least ten records."""
    return locations.cloak_locations(_load_locations(spark, data_dir))


def median_split_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return age and location ranges per country that each cover at least ten records."""
    age_col = age(col("birthday"), AS_OF).alias("age")
    records = _load_locations(spark, data_dir, "address.country", age_col)
    return median_split.median_split_groups(records.filter(col("age").isNotNull()))


def generalization_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the finest location, age, gender and provider levels making 95% of rows 5-anonymous."""
    return generalization.find_minimal_generalizations(
        read_table(spark, data_dir, "raw_persons"),
        read_table(spark, data_dir, "countries"),
        AS_OF,
    )


def small_group_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored rows that are 5-anonymous after suppression and return the group sizes."""
    released, groups = releases.suppress_small_groups(_persons(spark, data_dir))
    export_parquet(released, make_output_path(spark, "released-persons"))
    return groups


def small_cell_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provider counts per country, pooled so no count below five is shown or derivable."""
    return releases.pool_small_counts(_persons(spark, data_dir))


def noisy_counts_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the provider's user counts per country and age band, with Laplace noise."""
    countries = read_table(spark, data_dir, "countries")
    path = make_output_path(spark, "noisy-counts")
    return releases.release_noisy_counts(
        _persons(spark, data_dir), countries, PROVIDER, path
    )


def _persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_persons")


def _load_locations(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    valid_records = filter_valid_location(read_table(spark, data_dir, "raw_persons"))
    return deduplicate_records(
        valid_records, "address.latitude", "address.longitude", *columns
    )
