"""Named queries for identity resolution and approximate aggregates over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from veilframe.dataset import AS_OF, read_table
from veilframe.estimates import identities, sketches
from veilframe.session import get_or_create_secret
from veilframe.sources.tables import Table
from veilframe.workspace import make_output_path


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster raw records by person using transitive matches on email and phone number."""
    return identities.resolve_identities(read_table(spark, data_dir, "raw_persons"))


def approx_distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per country and day, then estimate daily and weekly distinct people from them.

    Set ``spark.veilframe.secret`` to make the sketches mergeable across sessions.
    """
    raw_df = read_table(spark, data_dir, "raw_persons")
    daily_df = sketches.build_daily_hll_sketches(raw_df, get_or_create_secret(spark))
    sketch_table = Table(
        spark, make_output_path(spark, "people-sketches"), daily_df.schema
    )
    sketch_table.append(daily_df)
    return sketches.estimate_rolling_distinct_people(sketch_table.read())


def approx_top_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate user counts for providers with at least half a percent of the stored users."""
    return sketches.estimate_frequent_providers(
        read_table(spark, data_dir, "stored_persons")
    )


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 of age in days for each provider with enough records."""
    return sketches.estimate_age_quantiles(
        read_table(spark, data_dir, "raw_persons"), AS_OF
    )
