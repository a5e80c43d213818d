"""The three business questions about one email provider."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
)

from veilframe.functions.bands import band_labels, band_lower_bound
from veilframe.functions.counts import percentage, total_of
from veilframe.operators.groups import top_n_with_ties
from veilframe.operators.shares import count_users


@dataclass(frozen=True)
class ReportSettings:
    """Filters and limits used by the reports.

    Attributes:
        provider: The email provider, matched exactly.
        country: The country whose share of provider users is reported.
        top_rank: Inclusive rank cutoff for the provider's top countries.
        senior_age: Lower bound of the first senior age band.
        senior_bands: Number of ten-year bands that count as senior, or None for no upper limit.
        list_length: Number of top providers and countries to list.
        age_groups: Number of age bands to list, in lexicographic order, or None for all.
    """

    provider: str = "gmail.com"
    country: str = "Germany"
    top_rank: int = 3
    senior_age: int = 60
    senior_bands: int | None = 5
    list_length: int = 5
    age_groups: int | None = 10

    def is_senior(self, age_group: Column) -> Column:
        """Return whether an age band counts as senior, or null if the age is unknown."""
        if self.senior_bands is None:
            return band_lower_bound(age_group) >= self.senior_age
        return age_group.isin(band_labels(self.senior_age, self.senior_bands))


def country_provider_percentage(
    persons: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Return one row with the provider's percentage of the country's users (0.0 if it has none)."""
    counts = persons.filter(col("country") == settings.country).agg(
        count("*").alias("country_users"),
        count_if(col("email") == settings.provider).alias("provider_users"),
    )
    share = percentage(col("provider_users"), col("country_users"))
    return counts.withColumn("percentage", coalesce(share, lit(0.0)))


def top_provider_countries(persons: DataFrame, settings: ReportSettings) -> DataFrame:
    """Return the provider's top countries by user count. Ties can produce more rows than ranks."""
    counts = count_users(persons.filter(col("email") == settings.provider), "country")
    top_countries = top_n_with_ties(counts, [], [desc("user_count")], settings.top_rank)
    return top_countries.select("rank", "country", "user_count").orderBy(
        "rank", asc_nulls_last("country")
    )


def seniors_with_provider(persons: DataFrame, settings: ReportSettings) -> DataFrame:
    """Return one row counting the provider's seniors with and without the upper age limit."""
    counts = count_users(persons.filter(col("email") == settings.provider), "birthday")
    user_count = col("user_count")
    age_group = col("birthday")
    unbounded_settings = replace(settings, senior_bands=None)
    return counts.agg(
        total_of(user_count, settings.is_senior(age_group)).alias("senior_count"),
        total_of(user_count, unbounded_settings.is_senior(age_group)).alias(
            "all_senior_count"
        ),
    )
