"""Audit the service's responses for each run, using the latest attempt of each page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nullif, struct

from veilframe.functions.dates import birth_date
from veilframe.sources.envelopes import explode_records, parse_envelopes
from veilframe.sources.paging import (
    PAGE_KEY,
    FetchSettings,
    Service,
    highest_attempt,
    plan_pages,
    plan_requests,
)


def find_first_failed_pages(
    runs: DataFrame, service: Service, settings: FetchSettings = FetchSettings()
) -> DataFrame:
    """Return the lowest-numbered failed page and its error for each run that cannot be stored."""
    pages = parse_envelopes(
        service.answer(plan_requests(runs), settings, highest_attempt)
    )
    page = struct("page_no", "attempt", "http_status", "problem", "message")
    failed_pages = pages.filter(col("problem").isNotNull())
    return (
        failed_pages.groupBy("run_id")
        .agg(F.min(page).alias("page"))
        .select("run_id", "page.*")
    )


def audit_deliveries(
    runs: DataFrame, service: Service, settings: FetchSettings = FetchSettings()
) -> DataFrame:
    """Count fetched records, short pages and filter violations for each run with no failed pages.

    Records are joined to their run's filters on the page key, so a very large run is distributed
    across all tasks.
    """
    pages = parse_envelopes(
        service.answer(plan_requests(runs), settings, highest_attempt)
    )
    exploded, record = explode_records(pages, [*PAGE_KEY, "problem"], keep_empty=True)
    delivered = exploded.select(
        *PAGE_KEY,
        "problem",
        "record_no",
        record["gender"].string().alias("gender"),
        birth_date(record["birthday"].string()).alias("born"),
    )
    requested = plan_pages(runs).select(
        *PAGE_KEY,
        "quantity",
        nullif(col("gender"), lit("")).alias("wanted_gender"),
        birth_date(col("birthday_start")).alias("earliest"),
    )
    page_metrics = {
        "bad_pages": count("problem"),
        "fetched_records": count("record_no"),
        "short_pages": (count("record_no") < col("quantity")).cast("long"),
        "wrong_gender": count_if(col("gender") != col("wanted_gender")),
        "born_too_early": count_if(col("born") < col("earliest")),
    }
    totals = (
        delivered.join(requested, PAGE_KEY)
        .groupBy(*PAGE_KEY, "quantity")
        .agg(*(metric.alias(name) for name, metric in page_metrics.items()))
        .groupBy("run_id")
        .agg(*(F.sum(name).alias(name) for name in page_metrics))
    )
    audited = runs.select("run_id", "total_persons").join(totals, "run_id", "left")
    return (
        audited.fillna(0, list(page_metrics)).filter("bad_pages = 0").drop("bad_pages")
    )
