"""Tests for pagination, retries and response envelopes, using mock responses and no network."""

import io
import json
from email.message import Message
from http.client import HTTPSConnection
from unittest.mock import Mock
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest
from pyspark.sql import Observation

from tests.samples import (
    make_response_body,
    make_dataframe,
    make_json_person,
    response,
    run,
)
from tests.support import collect_sorted_rows
from veilframe.quality.deliveries import find_first_failed_pages
from veilframe.schemas import RESPONSES_SCHEMA, RUNS_SCHEMA
from veilframe.sources.envelopes import (
    bad_responses,
    observe_response_counts,
    decode_persons,
    parse_envelopes,
)
from veilframe.sources.http_service import HttpService, land_responses, reusing_opener
from veilframe.sources.paging import (
    FetchSettings,
    RecordedService,
    fetch_persons,
    read_pages,
)
from veilframe.sources.tables import Table


@pytest.fixture
def log(tmp_path):
    """Return the path where Spark tasks log each request and retry delay."""
    return tmp_path / "log.jsonl"


def read_request_log(log_path):
    return [json.loads(line) for line in log_path.read_text().splitlines()]


def make_flaky_service(log_path, failures=(), connections=1, retry_after=""):
    """Build a mock service where each connection raises the given failures, then succeeds."""

    def log_event(event):
        with log_path.open("a") as log_file:
            log_file.write(json.dumps(event) + "\n")

    class FlakyOpener:
        def __init__(self):
            self.failures = list(failures)

        def open(self, url, timeout):
            log_event([url, timeout])
            if self.failures:
                failure = self.failures.pop(0)
                if not isinstance(failure, int):
                    raise URLError(failure or TimeoutError())
                raise HTTPError(
                    url, failure, "", {"Retry-After": retry_after}, io.BytesIO(b"\xff")
                )
            quantity = int(dict(parse_qsl(urlsplit(url).query))["_quantity"])
            body = json.dumps(
                {"status": "OK", "data": [{"id": n} for n in range(quantity)]}
            )
            return addinfourl(io.BytesIO(body.encode()), Message(), url, 200)

    return HttpService(
        "https://service.invalid/v2/", connections, FlakyOpener, log_event
    )


def test_each_page_is_requested_once_with_its_quantity_and_filters(spark, log):
    runs = [run(1, 2500), run(2, 3, gender="fe&male", birthday_start=None), run(3, 0)]
    persons_df = fetch_persons(
        make_dataframe(spark, runs, RUNS_SCHEMA), make_flaky_service(log, connections=3)
    )
    page_counts_df = persons_df.groupBy("run_id", "page_no").count()
    assert collect_sorted_rows(page_counts_df) == [
        (1, 1, 1000),
        (1, 2, 1000),
        (1, 3, 500),
        (2, 1, 3),
    ]
    url_template = (
        "https://service.invalid/v2/persons?_quantity={}&_birthday_start=1900-01-01"
    )
    expected_urls = [url_template.format(1000)] * 2 + [
        url_template.format(3) + "&_gender=fe%26male",
        url_template.format(500),
    ]
    assert sorted(read_request_log(log)) == [[url, 30] for url in expected_urls]


@pytest.mark.parametrize(
    ("failures", "attempts", "outcome"),
    [
        ([429, None, 503], 4, "ok"),
        ([500, 502, 504, None], 4, "timeout"),
        ([503] * 4, 4, "http_error"),
        ([404], 1, "http_error"),
        ([ConnectionRefusedError()] * 4, 4, "network_error"),
    ],
)
def test_retries_only_transient_failures_with_exponential_backoff(
    spark, log, failures, attempts, outcome
):
    (page,) = read_pages(
        make_dataframe(spark, [run(1, 2)], RUNS_SCHEMA),
        make_flaky_service(log, failures),
    ).collect()
    assert (page.attempts, page.outcome) == (attempts, outcome)
    assert page.record_count == (2 if outcome == "ok" else 0)
    assert read_request_log(log)[1::2] == [0.5, 1.0, 2.0][: attempts - 1]


def test_fetch_applies_settings_and_raises_on_failed_page(spark, log):
    settings = FetchSettings(retries=1, backoff_factor=3, timeout_seconds=7)
    service = make_flaky_service(log, [503, 503])
    with pytest.raises(Exception, match="Run 1, page 1 failed: http_error"):
        fetch_persons(
            make_dataframe(spark, [run(1, 2)], RUNS_SCHEMA), service, settings
        ).collect()
    (_, first_timeout), retry_delay, _ = read_request_log(log)
    assert (first_timeout, retry_delay) == (7, 3)


@pytest.mark.parametrize(("header", "pauses"), [("1", [1, 1, 2]), ("9999", [9999] * 3)])
def test_retry_after_header_extends_backoff(spark, log, header, pauses):
    service = make_flaky_service(log, [429] * 3, retry_after=header)
    settings = FetchSettings(longest_pause_seconds=9999)
    read_pages(
        make_dataframe(spark, [run(1, 2)], RUNS_SCHEMA), service, settings
    ).collect()
    assert read_request_log(log)[1::2] == pauses


def test_page_fails_fast_when_retry_after_exceeds_max_delay(spark, log):
    service = make_flaky_service(log, [429], retry_after="601")
    (page,) = read_pages(
        make_dataframe(spark, [run(1, 2)], RUNS_SCHEMA), service
    ).collect()
    assert (page.attempts, page.outcome, len(read_request_log(log))) == (
        1,
        "http_error",
        1,
    )


def test_network_error_is_distinguished_from_timeout_and_reports_cause(spark, log):
    service = make_flaky_service(
        log, [ConnectionRefusedError(111, "Connection refused"), None]
    )
    runs_df = make_dataframe(spark, [run(1, 1), run(2, 1)], RUNS_SCHEMA)
    assert collect_sorted_rows(
        find_first_failed_pages(runs_df, service, FetchSettings(0))[
            ["problem", "message"]
        ]
    ) == [
        ("network_error", "ConnectionRefusedError: [Errno 111] Connection refused"),
        ("timeout", None),
    ]


def test_opener_reuses_connection_and_reconnects_after_server_close(monkeypatch):
    connected_hosts = []

    def connect(connection):
        """Attach a mock socket that returns two in-memory responses followed by EOF."""
        connected_hosts.append(connection.host)
        raw_responses = iter([b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\n{}"] * 2)
        connection.sock = Mock(
            makefile=lambda mode: io.BytesIO(next(raw_responses, b""))
        )

    monkeypatch.setattr(HTTPSConnection, "connect", connect)
    monkeypatch.setenv("no_proxy", "*")
    opener = reusing_opener()
    for expected_connections in (1, 1, 2, 2):
        with opener.open("https://service.invalid/persons", timeout=1) as http_response:
            assert (http_response.read(), len(connected_hosts)) == (
                b"{}",
                expected_connections,
            )


def test_landing_stores_every_attempt_with_unique_id(spark, log, tmp_path):
    service = make_flaky_service(log, [503])
    landing_dir = str(tmp_path / "landing")
    runs = [run(1_748_736_000_000, 1001), run(2**63 - 1, 1)]
    assert (
        land_responses(
            make_dataframe(spark, runs, RUNS_SCHEMA),
            service,
            landing_dir,
            FetchSettings(200),
        )
        == 4
    )
    landed_rows = Table(spark, landing_dir, RESPONSES_SCHEMA).read().collect()
    assert len({row.response_id for row in landed_rows}) == 4
    assert sorted(row.http_status for row in landed_rows) == [200, 200, 200, 503]


def test_service_rejects_non_http_urls():
    with pytest.raises(ValueError, match="http"):
        HttpService("file:///etc")


@pytest.mark.parametrize("max_broadcast_ids", [100, 0])
def test_recorded_responses_are_replayed_in_attempt_order(spark, max_broadcast_ids):
    responses = [
        *(response(1, 1, 1, people=2), response(1, 1, 2, people=9)),
        *(response(1, 2, 1, http_status=503), response(1, 2, 3)),
        *(response(1, 3, 1, http_status=None), response(1, 3, 2, body="<html>")),
        *(response(1, 4, 2), response(1, 5, 1)),
    ]
    service = RecordedService(
        make_dataframe(spark, responses, RESPONSES_SCHEMA), max_broadcast_ids
    )
    pages_df = read_pages(
        make_dataframe(spark, [run(1, 3001)], RUNS_SCHEMA), service
    ).drop("run_id")
    assert collect_sorted_rows(pages_df) == [
        (1, 1000, 1, "ok", 2),
        (2, 1000, 2, "missing", 0),
        (3, 1000, 2, "bad_body", 0),
        (4, 1, 1, "missing", 0),
    ]


def test_bad_responses_report_first_failed_check(spark):
    cases = [
        (None, make_response_body([]), "timeout", None),
        (400, make_response_body([]), "http_error", None),
        (200, make_response_body([]) + "x", "bad_json", None),
        (200, '{"status": "OK ", "message": "Quota", "data": 1}', "api_error", "Quota"),
        (
            200,
            '{"status": "OK", "status": null, "message": 1}',
            "api_error",
            "Unknown API error",
        ),
        (399, '{"status": "\\u004fK", "data": "[]"}', "bad_data", None),
        (200, '{"status": "OK", "data": {}, "data": null}', None, None),
    ]
    responses = [
        response(n, http_status=case[0], body=case[1]) for n, case in enumerate(cases)
    ]
    actual = collect_sorted_rows(
        bad_responses(
            parse_envelopes(make_dataframe(spark, responses, RESPONSES_SCHEMA))
        )
    )
    assert [row[-2:] for row in actual] == [case[2:] for case in cases[:-1]]


def test_strict_mode_raises_with_api_error_message(spark):
    error_response = response(2, body='{"status": "ERROR", "message": "Quota used up"}')

    def decode_strict(responses):
        envelopes_df = parse_envelopes(
            make_dataframe(spark, responses, RESPONSES_SCHEMA), strict=True
        )
        return decode_persons(envelopes_df, ["response_id"])

    assert decode_strict([response(1)]).count() == 1
    with pytest.raises(Exception, match="Response 20101: api_error: Quota used up"):
        decode_strict([response(1), error_response]).collect()


def test_decoding_nulls_mistyped_fields_and_counts_bad_responses(spark):
    mistyped_person = make_json_person(
        id=1.0, email=["a@b"], zipcode=4711, latitude="1.5", longitude=True
    )
    people = [
        mistyped_person,
        None,
        make_json_person(id=2**63 - 1, latitude=47),
        make_json_person(id=2**63),
    ]
    responses_df = make_dataframe(
        spark,
        [response(1, body=make_response_body(people)), response(2, body="")],
        RESPONSES_SCHEMA,
    )
    observation = Observation()
    decoded_df = decode_persons(
        observe_response_counts(parse_envelopes(responses_df), observation), []
    )
    columns = ["record_no", "id", "zipcode", "latitude", "longitude", "city"]
    assert collect_sorted_rows(decoded_df.select(columns)) == [
        (0, None, None, None, None, "Tarnby"),
        (1, None, None, None, None, None),
        (2, 2**63 - 1, "40917", 47.0, 9.5, "Tarnby"),
        (3, None, "40917", 51.25, 9.5, "Tarnby"),
    ]
    assert observation.get == {"responses": 2, "bad_responses": 1}
