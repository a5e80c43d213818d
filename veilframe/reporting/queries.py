"""Named reporting queries over the person records in a data directory."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from veilframe.anonymize.policy import generalize_records
from veilframe.dataset import (
    AS_OF,
    PRIVACY_SETTINGS,
    PROVIDER,
    REPORT_SETTINGS,
    read_table,
    table_path,
    create_working_copy,
)
from veilframe.functions.counts import total_of
from veilframe.functions.dates import utc_day
from veilframe.operators import shares
from veilframe.reporting import (
    distributions,
    history,
    per_country,
    questions,
    report,
    views,
)
from veilframe.schemas import PERSONS_SCHEMA
from veilframe.sources.tables import Table
from veilframe.workspace import materialize, make_output_path

CITY_PROVIDERS_SQL = """
    WITH pairs AS (
        SELECT city, email, count(*) AS user_count
        FROM persons
        WHERE country = :country
        GROUP BY city, email
        HAVING count(*) >= :min_users
    )
    SELECT city, shares.email_provider, pairs.user_count, shares.country_percentage
    FROM pairs JOIN email_by_country AS shares ON pairs.email <=> shares.email_provider
    WHERE shares.country = :country
"""


def email_provider_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of stored users per email provider."""
    return distributions.email_provider_stats(_persons(spark, data_dir))


def country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of stored users per country."""
    return distributions.country_stats(_persons(spark, data_dir))


def age_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of stored users per age band."""
    return distributions.age_group_stats(_persons(spark, data_dir))


def email_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored users per country and provider, with their percentage within the country."""
    return distributions.email_by_country(_persons(spark, data_dir))


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population pyramid: stored user count and percentage per gender and age band."""
    age_group = col("birthday").alias("age_group")
    return shares.share_of_total(_persons(spark, data_dir), "gender", age_group)


def share_within_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored users per city, with their percentage within the city's country."""
    return shares.share_within_group(_persons(spark, data_dir), "country", "city")


def country_provider_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of users in Germany who use the provider."""
    return questions.country_provider_percentage(
        _persons(spark, data_dir), REPORT_SETTINGS
    )


def top_provider_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three countries by the provider's user count, including ties."""
    return questions.top_provider_countries(_persons(spark, data_dir), REPORT_SETTINGS)


def seniors_with_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the provider's users aged 60 to 109, and those aged 60 or over."""
    return questions.seniors_with_provider(_persons(spark, data_dir), REPORT_SETTINGS)


def top_countries_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three countries for each provider, including ties."""
    return distributions.top_countries_per_provider(_persons(spark, data_dir))


def demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users and provider usage by country, city, gender and age band, with subtotals."""
    return distributions.demographic_cube(_persons(spark, data_dir), PROVIDER)


def geo_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users on a one-degree grid, with provider usage smoothed over neighbouring cells."""
    return distributions.grid_density(_persons(spark, data_dir), PROVIDER)


def full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six-part report as a single row with nested arrays."""
    return report.build_report(_persons(spark, data_dir), REPORT_SETTINGS)


def report_json_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the six-part report as a JSON file, and return the file's entries as rows."""
    path = f"{make_output_path(spark, 'report')}/report.json"
    report.save_report(full_report(spark, data_dir), path)
    return report.flatten_report(report.load_report(spark, path))


def report_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a report document for every country, and return the documents as rows."""
    output_dir = make_output_path(spark, "country-reports")
    reports = per_country.country_reports(_persons(spark, data_dir), REPORT_SETTINGS)
    per_country.publish_country_reports(reports, output_dir)
    return per_country.read_country_reports(spark, output_dir)


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's cumulative headline metrics for each day on which raw records landed."""
    raw = read_table(spark, data_dir, "raw_persons")
    persons = generalize_records(
        raw, PRIVACY_SETTINGS, utc_day(col("landed_at")).alias("landed_day")
    )
    return history.report_history(persons, "landed_day", REPORT_SETTINGS)


def age_band_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count age band transitions after nine months and after five years."""
    as_of_dates = [dt.date(2026, 2, 28), dt.date(2030, 6, 1)]
    return history.age_band_staleness(
        read_table(spark, data_dir, "raw_persons"), AS_OF, as_of_dates
    )


def view_head(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows of each reporting view, in that view's sort order."""
    persons = _persons(spark, data_dir)
    previews = [
        view.head(view.compute(persons), limit)
        .withColumnRenamed("country_percentage", "percentage")
        .withColumn("view_name", lit(view.name))
        for view in views.REPORTING_VIEWS
    ]
    label_cols = ["country", "email_provider", "age_group"]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), previews
    ).select("view_name", "position", *label_cols, "user_count", "percentage")


def reporting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each view's rows and users before and after appending another site's export."""
    persons = create_working_copy(spark, data_dir, make_output_path(spark, "views"))
    database = views.define_views(persons)
    counts_before = materialize(_count_view_rows(spark, database, "before"))
    persons.append(read_table(spark, data_dir, "incoming_persons"))
    return counts_before.join(_count_view_rows(spark, database, "after"), "view_name")


def parameterized_sql(
    spark: SparkSession, data_dir: str, country: str = "Germany", min_users: int = 2
) -> DataFrame:
    """Run ad hoc SQL listing the providers in each city of a country, with their national share."""
    database = views.define_views(
        Table(spark, table_path(data_dir, "stored_persons"), PERSONS_SCHEMA)
    )
    parameters = {"country": country, "min_users": min_users}
    return views.run_sql(spark, database, CITY_PROVIDERS_SQL, parameters)


def _persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_persons")


def _count_view_rows(spark: SparkSession, database: str, suffix: str) -> DataFrame:
    view_counts = [
        spark.table(f"{database}.{name}").agg(
            lit(name).alias("view_name"),
            count("*").alias(f"rows_{suffix}"),
            total_of(col("user_count")).alias(f"users_{suffix}"),
        )
        for name in views.list_views(spark, database)
    ]
    return reduce(DataFrame.unionByName, view_counts)
