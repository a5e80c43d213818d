"""User distributions by email provider, country, age and location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    grouping,
    isnotnull,
    least,
    lit,
    pmod,
    rank,
    row_number,
    when,
)

from veilframe.functions.counts import total_of
from veilframe.functions.geo import is_valid_coordinate
from veilframe.operators.groups import top_n_with_ties
from veilframe.operators.joins import null_safe_join
from veilframe.operators.shares import (
    count_users,
    group_totals,
    share_of_total,
    share_within_group,
)


def email_provider_stats(persons: DataFrame) -> DataFrame:
    return share_of_total(persons, col("email").alias("email_provider"))


def country_stats(persons: DataFrame) -> DataFrame:
    return share_of_total(persons, "country")


def age_group_stats(persons: DataFrame) -> DataFrame:
    return share_of_total(persons, col("birthday").alias("age_group"))


def email_by_country(persons: DataFrame) -> DataFrame:
    return share_within_group(persons, "country", col("email").alias("email_provider"))


def top_countries_per_provider(persons: DataFrame, limit: int = 3) -> DataFrame:
    """Return each provider's top countries, including ties, with their share of its users."""
    keys = ["email_provider"]
    counts = count_users(persons, col("email").alias("email_provider"), "country")
    top_countries = top_n_with_ties(counts, keys, [desc("user_count")], limit)
    return null_safe_join(
        top_countries, group_totals(counts, keys, "total"), keys
    ).select(
        "email_provider",
        "country",
        "rank",
        "user_count",
        (col("user_count") / col("total")).alias("provider_share"),
    )


def demographic_cube(persons: DataFrame, provider: str) -> DataFrame:
    """Count users, ``provider`` users and distinct providers by location, gender and age band.

    ``rolled_up`` is a bitmask of rolled-up dimensions that distinguishes subtotals from nulls:
    8 for country, 4 for city, 2 for gender and 1 for age band. City is never grouped without
    country.
    """
    dimensions = ["country", "city", "gender", "age_group"]
    # Pre-aggregate at the finest grain so the twelve grouping sets don't process repeated rows.
    counts = count_users(
        persons.withColumnRenamed("birthday", "age_group"), *dimensions, "email"
    )
    # Each location level reuses the finer level's shuffle, so the table is scanned once.
    # Each location and provider has one row per gender and age band, regardless of user count.
    other_dims = ["gender", "age_group", "email"]
    city_counts = counts.repartition("country", "city", "email")
    country_counts = group_totals(city_counts, ["country", *other_dims], "user_count")
    country_counts = country_counts.repartition("country", "email")
    global_counts = group_totals(country_counts, other_dims, "user_count").repartition(
        "email"
    )
    return (
        _location_subtotals(city_counts, ["country", "city"], provider, rolled_up=0)
        .unionByName(
            _location_subtotals(country_counts, ["country"], provider, rolled_up=4)
        )
        .unionByName(_location_subtotals(global_counts, [], provider, rolled_up=12))
        .select("rolled_up", *dimensions, "user_count", "provider_users", "providers")
    )


def _location_subtotals(
    counts: DataFrame, geo_cols: list[str], provider: str, rolled_up: int
) -> DataFrame:
    """Compute one location level's four grouping sets: with and without gender and age band.

    Each provider is counted at its first row in each group. This allows partial aggregation before
    the shuffle, whereas a distinct count would shuffle one row per provider and group.
    """
    # Duplicate each row with a null gender so one sort by age serves all four grouping sets.
    expanded_df = (
        counts.withColumn("left_out", explode(lit([rolled_up, rolled_up + 2])))
        .withColumn("gender", when(col("left_out") == rolled_up, col("gender")))
        .withMetadata("gender", counts.schema["gender"].metadata)
    )
    # Put city first in the sort key, since it resolves most comparisons.
    group_cols = [*reversed(geo_cols), "left_out", "gender"]
    age_window = Window.partitionBy(*group_cols, "email").orderBy("age_group")
    ranked_df = expanded_df.withColumns(
        {
            "number": row_number().over(age_window),
            "first_of_age": rank().over(age_window),
        }
    )
    age_rolled_up = grouping("age_group")
    first_row = when(age_rolled_up == 1, 1).otherwise(col("first_of_age"))
    user_count = col("user_count")
    return (
        ranked_df.groupingSets(
            [[*group_cols, "age_group"], group_cols], *group_cols, "age_group"
        )
        .agg(
            (col("left_out") + age_rolled_up).alias("rolled_up"),
            F.sum(user_count).alias("user_count"),
            total_of(user_count, col("email") == provider).alias("provider_users"),
            count_if((col("number") == first_row) & isnotnull("email")).alias(
                "providers"
            ),
        )
        .withColumns(
            {name: lit(None) for name in ("country", "city") if name not in geo_cols}
        )
    )


def grid_density(persons: DataFrame, provider: str) -> DataFrame:
    """Count users per one-degree grid cell, with the provider's share of its 3x3 neighbourhood."""
    latitude = col("latitude")
    longitude = col("longitude")
    cells = (
        persons.filter(is_valid_coordinate(latitude, longitude))
        .groupBy(
            least(floor(latitude).cast("int"), lit(89)).alias("cell_lat"),
            _wrap_longitude(floor(longitude).cast("int")).alias("cell_lon"),
        )
        .agg(
            count("*").alias("users"),
            count_if(col("email") == provider).alias("matches"),
        )
    )
    # Replicate each cell's counts to its neighbours. Cells with no users of their own are dropped.
    offsets = explode(lit([-1, 0, 1]))
    exploded_df = cells.withColumn("north", offsets).withColumn("east", offsets)
    is_centre = (col("north") == 0) & (col("east") == 0)
    return (
        exploded_df.groupBy(
            (col("cell_lat") + col("north")).alias("cell_lat"),
            _wrap_longitude(col("cell_lon") + col("east")).alias("cell_lon"),
        )
        .agg(
            total_of(col("users"), is_centre).alias("user_count"),
            total_of(col("matches"), is_centre).alias("provider_users"),
            F.sum("users").alias("area_users"),
            (F.sum("matches") / F.sum("users")).alias("area_share"),
        )
        .filter(col("user_count") > 0)
    )


def _wrap_longitude(cell_lon: Column) -> Column:
    return pmod(cell_lon + 180, lit(360)) - 180
