"""Fetch pages from the live HTTP API in parallel on the executors."""

import datetime as dt
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from http.client import HTTPConnection, HTTPException, HTTPResponse
from typing import ClassVar, NamedTuple
from urllib.error import HTTPError, URLError
from urllib.parse import urlencode, urlsplit
from urllib.request import (
    HTTPHandler,
    HTTPSHandler,
    OpenerDirector,
    Request,
    build_opener,
)

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from veilframe.schemas import RESPONSES_SCHEMA
from veilframe.sources.paging import (
    PAGE_KEY,
    RETRY_STATUSES,
    AttemptRule,
    FetchSettings,
    plan_requests,
)
from veilframe.sources.tables import Table


class _HttpResult(NamedTuple):
    """The result of one request. Status and body are None if no complete response was received."""

    status: int | None = None
    body: str | None = None
    retry_after: float = 0
    network_error: str | None = None


class KeepAliveHandler(HTTPHandler, HTTPSHandler):
    """Reuses one persistent connection per host; by default ``urllib`` opens one per request."""

    def __init__(self) -> None:
        HTTPSHandler.__init__(self)
        self._connections: dict[tuple[str, str], HTTPConnection] = {}

    def do_open(
        self, http_class: type, request: Request, **options: object
    ) -> HTTPResponse:
        if request.host != urlsplit(request.full_url).netloc:
            # Delegate proxied requests to the standard handler.
            return HTTPHandler.do_open(self, http_class, request, **options)
        origin = request.type, request.host
        if origin not in self._connections:
            self._connections[origin] = http_class(
                request.host, timeout=request.timeout, **options
            )
        connection = self._connections[origin]
        was_open = connection.sock is not None
        try:
            headers = dict(request.header_items())
            connection.request(
                request.get_method(), request.selector, request.data, headers
            )
            response = connection.getresponse()
        except (OSError, HTTPException) as error:
            connection.close()
            # The server may have closed an idle connection. Reconnect without using up a retry.
            if was_open and not isinstance(error, TimeoutError):
                return self.do_open(http_class, request, **options)
            raise
        response.url, response.msg = request.full_url, response.reason
        return response


def reusing_opener() -> OpenerDirector:
    return build_opener(KeepAliveHandler)


@dataclass(frozen=True)
class HttpService:
    """HTTP client for the ``{base_url}/persons`` endpoint.

    Attributes:
        base_url: An HTTP or HTTPS URL.
        connections: Maximum number of concurrent requests across the cluster.
        opener: Factory for each task's ``urllib`` opener. Override for proxies or authentication.
        sleep: Function used to wait between attempts.
    """

    base_url: str
    connections: int = 8
    opener: Callable[[], OpenerDirector] = reusing_opener
    sleep: Callable[[float], None] = time.sleep
    is_live: ClassVar[bool] = True

    def __post_init__(self) -> None:
        if urlsplit(self.base_url).scheme not in ("http", "https"):
            raise ValueError(
                "The service's address must start with http:// or https://"
            )

    def answer(
        self, requests: DataFrame, settings: FetchSettings, rule: AttemptRule
    ) -> DataFrame:
        """Fetch each page and return its last attempt, which is the one any rule would select."""
        return self._fetch(requests, settings, kept=slice(-1, None))

    def respond(self, requests: DataFrame, settings: FetchSettings) -> DataFrame:
        """Return one row per attempt. Evaluate only once, as API responses are nondeterministic."""
        return self._fetch(requests, settings, kept=slice(None))

    def _fetch(
        self, requests: DataFrame, settings: FetchSettings, kept: slice
    ) -> DataFrame:
        return (
            requests.select(*PAGE_KEY, "parameters")
            .repartition(self.connections, *PAGE_KEY)
            .mapInArrow(
                partial(self._fetch_partition, settings, kept), RESPONSES_SCHEMA
            )
            .withColumn("response_id", xxhash64(*PAGE_KEY, "attempt", "fetched_at"))
        )

    def _fetch_partition(
        self, settings: FetchSettings, kept: slice, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        opener = self.opener()
        schema = to_arrow_schema(RESPONSES_SCHEMA)
        for batch in batches:
            for request in batch.to_pylist():
                # Emit one batch per page so a task holds only a few response bodies in memory.
                attempts = list(self._fetch_page(opener, request, settings))
                yield pa.RecordBatch.from_pylist(attempts[kept], schema)

    def _fetch_page(
        self, opener: OpenerDirector, request: dict, settings: FetchSettings
    ) -> Iterator[dict]:
        url = f"{self.base_url.rstrip('/')}/persons?{urlencode(request['parameters'])}"
        for attempt in range(1, settings.retries + 2):
            start_time = time.monotonic()
            result = _get(opener, url, settings.timeout_seconds)
            now = dt.datetime.now(dt.timezone.utc)
            yield {
                "run_id": request["run_id"],
                "page_no": request["page_no"],
                "attempt": attempt,
                "fetched_at": now,
                "landed_at": now,
                "elapsed_ms": round((time.monotonic() - start_time) * 1000),
                "http_status": result.status,
                "body": result.body,
                "network_error": result.network_error,
            }
            if (
                attempt > settings.retries
                or result.status not in (None, *RETRY_STATUSES)
                or result.retry_after > settings.longest_pause_seconds
            ):
                return
            self.sleep(max(settings.pause_after(attempt), result.retry_after))


def land_responses(
    runs: DataFrame,
    service: HttpService,
    folder: str,
    settings: FetchSettings = FetchSettings(),
) -> int:
    """Fetch each run's pages and append every raw attempt to a landing folder for downstream jobs."""
    responses = service.respond(plan_requests(runs), settings)
    return Table(runs.sparkSession, folder, RESPONSES_SCHEMA).append(responses)


def _get(opener: OpenerDirector, url: str, timeout: float) -> _HttpResult:
    try:
        try:
            response = opener.open(url, timeout=timeout)
        except HTTPError as error_response:
            response = error_response
        with response:
            retry_header = response.headers.get("Retry-After", "")
            retry_after = float(retry_header) if retry_header.isdecimal() else 0
            return _HttpResult(
                response.status, response.read().decode(errors="replace"), retry_after
            )
    except (OSError, HTTPException) as error:
        cause = error.reason if isinstance(error, URLError) else error
        if isinstance(cause, TimeoutError):
            return _HttpResult()
        return _HttpResult(network_error=f"{type(cause).__name__}: {cause}")
