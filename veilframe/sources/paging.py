"""Plan each run's page requests, fetch them from a service, and report the outcome of every page."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    assert_true,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    create_map,
    explode,
    format_string,
    greatest,
    isnull,
    least,
    lit,
    map_concat,
    sequence,
    struct,
    when,
)

from veilframe.sources.envelopes import decode_persons, parse_envelopes
from veilframe.workspace import materialize

# The service's maximum page size, and the default earliest birth date.
PAGE_SIZE = 1000
DEFAULT_BIRTHDAY_START = "1900-01-01"

# HTTP statuses that indicate a transient, retryable failure.
RETRY_STATUSES = (429, 500, 502, 503, 504)

PAGE_KEY = ["run_id", "page_no"]


@dataclass(frozen=True)
class FetchSettings:
    """Retry, backoff and timeout settings for page requests.

    A page fails immediately if the service requests a delay longer than ``longest_pause_seconds``.
    """

    retries: int = 3
    backoff_factor: float = 0.5
    timeout_seconds: float = 30.0
    longest_pause_seconds: float = 600.0

    def __post_init__(self) -> None:
        if self.retries < 0:
            raise ValueError("retries must not be negative")

    def pause_after(self, attempt: int) -> float:
        """Return the seconds to wait after a failed attempt, using capped exponential backoff."""
        return min(
            self.backoff_factor * 2 ** min(attempt - 1, 64), self.longest_pause_seconds
        )


# Takes all attempts, without response bodies, and returns each page's final attempt and response_id.
AttemptRule = Callable[[DataFrame, FetchSettings], DataFrame]


def highest_attempt(attempts: DataFrame, _settings: FetchSettings) -> DataFrame:
    """Select each page's highest-numbered attempt, breaking ties by the largest response ID."""
    last_attempt = F.max(struct("attempt", "response_id")).alias("last")
    return attempts.groupBy(PAGE_KEY).agg(last_attempt).select(*PAGE_KEY, "last.*")


def end_of_retries(attempts: DataFrame, settings: FetchSettings) -> DataFrame:
    """Select each page's first attempt that triggers no retry, even if it has no response."""
    attempt = col("attempt")
    status = col("http_status")
    should_retry = (status.isNull() | status.isin(*RETRY_STATUSES)) & (
        attempt <= settings.retries
    )
    allowed = sequence(lit(1), lit(settings.retries + 1))
    final_attempt = array_min(
        array_except(allowed, collect_set(when(should_retry, attempt)))
    )
    responses = F.filter("answers", lambda response: response.attempt == attempt)
    return (
        attempts.filter(attempt.between(1, settings.retries + 1))
        .groupBy(PAGE_KEY)
        .agg(
            final_attempt.alias("attempt"),
            collect_set(struct("attempt", "response_id")).alias("answers"),
        )
        .select(
            *PAGE_KEY,
            "attempt",
            array_max(responses)["response_id"].alias("response_id"),
        )
    )


class Service(Protocol):
    """Interface for serving page requests. A live service never returns the same records twice."""

    is_live: ClassVar[bool]

    def answer(
        self, requests: DataFrame, settings: FetchSettings, rule: AttemptRule
    ) -> DataFrame:
        """Return each request's final response, with a null ``response_id`` if there is none."""


@dataclass(frozen=True)
class RecordedService:
    """Serves requests from recorded responses, without network calls or backoff delays.

    Final attempts are selected without the body column, so only their bodies are parsed. The IDs of
    the selected responses, or failing that the excluded ones, are broadcast if there are at most
    ``max_broadcast_ids``. Bodies are shuffled only if both sets exceed that limit.
    """

    responses: DataFrame
    max_broadcast_ids: int = 2_000_000
    is_live: ClassVar[bool] = False

    def answer(
        self, requests: DataFrame, settings: FetchSettings, rule: AttemptRule
    ) -> DataFrame:
        final_attempts = rule(self.responses.drop("body"), settings)
        pages = materialize(
            requests.select(PAGE_KEY).join(final_attempts, PAGE_KEY, "left")
        )
        page_stats = pages.agg(count("response_id"), F.min("run_id"), F.max("run_id"))
        response_count, min_run, max_run = page_stats.first()

        keys = ["response_id", *PAGE_KEY]
        # The range filter is pushed down to the scan, which skips files from earlier runs.
        recorded = self.responses.filter(
            col("run_id").between(lit(min_run), lit(max_run))
        )
        if response_count <= self.max_broadcast_ids:
            selected = recorded.join(broadcast(pages), keys, "left_semi")
        else:
            excluded = materialize(recorded.select(keys).join(pages, keys, "left_anti"))
            can_broadcast = excluded.count() <= self.max_broadcast_ids
            recorded = recorded.dropna(subset=keys)
            selected = recorded.join(
                broadcast(excluded) if can_broadcast else excluded, keys, "left_anti"
            )
        return selected.unionByName(
            pages.filter("response_id IS NULL"), allowMissingColumns=True
        )


def page_count(total_persons: Column) -> Column:
    """Return the number of pages a run needs."""
    return greatest(ceil(total_persons / PAGE_SIZE), lit(0)).cast("int")


def plan_pages(runs: DataFrame) -> DataFrame:
    """Return one row per planned page, with ``page_no``, ``pages`` and the ``quantity`` to request."""
    total = col("total_persons")
    remaining = total - (col("page_no") - 1) * PAGE_SIZE
    return (
        runs.filter(total > 0)
        .withColumn("pages", page_count(total))
        .withColumn("page_no", explode(sequence(lit(1), "pages")))
        .withColumn("quantity", least(remaining, lit(PAGE_SIZE)))
    )


def plan_requests(runs: DataFrame) -> DataFrame:
    """Return each planned page with its request ``parameters``, keyed by API parameter name."""
    base_params = create_map(
        lit("_quantity"),
        col("quantity").cast("string"),
        lit("_birthday_start"),
        coalesce("birthday_start", lit(DEFAULT_BIRTHDAY_START)),
    )
    params_with_gender = map_concat(
        base_params, create_map(lit("_gender"), col("gender"))
    )
    params = when(col("gender") != "", params_with_gender).otherwise(base_params)
    return plan_pages(runs).select(*PAGE_KEY, "quantity", params.alias("parameters"))


def read_pages(
    runs: DataFrame, service: Service, settings: FetchSettings = FetchSettings()
) -> DataFrame:
    """Return one row per planned page, with its ``attempts``, ``outcome`` and ``record_count``.

    A failed page does not block other pages, and no extra requests are made for partial pages.
    """
    requests = plan_requests(runs)
    pages = parse_envelopes(service.answer(requests, settings, end_of_retries))
    return requests.join(pages, PAGE_KEY).select(
        *PAGE_KEY,
        "quantity",
        coalesce("attempt", lit(1)).alias("attempts"),
        _page_outcome().alias("outcome"),
        "record_count",
    )


def fetch_persons(
    runs: DataFrame,
    service: Service,
    settings: FetchSettings = FetchSettings(),
    skip_failed_pages: bool = False,
) -> DataFrame:
    """Fetch typed person records from one response per page, keyed by run, page and ``record_no``.

    A page that still fails after its retries fails the read, unless ``skip_failed_pages`` is set.
    """
    responses = service.answer(plan_requests(runs), settings, end_of_retries)
    # Materialize live responses so that task retries on a failed page don't refetch the task's pages.
    pages = parse_envelopes(materialize(responses) if service.is_live else responses)
    if not skip_failed_pages:
        error_prefix = format_string("Run %d, page %d failed", *PAGE_KEY)
        error_message = concat_ws(": ", error_prefix, _page_outcome(), "message")
        pages = pages.filter(assert_true(isnull("problem"), error_message).isNull())
    return decode_persons(pages, carry=PAGE_KEY)


def _page_outcome() -> Column:
    is_bad_body = col("problem").isin("bad_json", "api_error", "bad_data")
    return when(is_bad_body, "bad_body").otherwise(coalesce("problem", lit("ok")))
