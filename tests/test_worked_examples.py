"""Test named queries on small synthetic tables against hand-calculated results."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from tests.samples import (
    BASE_TIMESTAMP,
    make_arrow_table,
    make_response_body,
    make_json_person,
    make_raw_record,
    response,
    run,
)
from tests.samples import make_stored_person as stored
from tests.support import assert_same_rows, collect_sorted_rows
from veilframe import schemas
from veilframe.catalog import get_named_queries
from veilframe.dataset import PROVIDER

SCHEMAS = {
    "api_responses": schemas.RESPONSES_SCHEMA,
    "countries": schemas.COUNTRIES_SCHEMA,
    "directory_entries": schemas.DIRECTORY_SCHEMA,
    "fetch_runs": schemas.RUNS_SCHEMA,
    "json_persons": schemas.JSON_LINES_SCHEMA,
    "raw_persons": schemas.RAW_RECORDS_SCHEMA,
    "stored_persons": schemas.PERSONS_SCHEMA,
}
COUNTRIES = [("DE", "Germany", "North")]

# Five people at one German location, one on each side of the date line, and one with a null country.
ISLAND_PERSON_FIELDS = {
    "country": "Isla",
    "city": "Oro",
    "birthday": "[100-110]",
    "latitude": -0.5,
}
SAMPLE_PERSONS = [
    *[stored()] * 3,
    *[stored(email="b.test")] * 2,
    stored(**ISLAND_PERSON_FIELDS, longitude=179.5),
    stored(**ISLAND_PERSON_FIELDS, longitude=180.0, email="b.test"),
    stored(country=None, email=None, latitude=None),
]
EXPECTED_SAMPLE_RESULTS = {
    "country_stats": [("Germany", 5, 62.5), ("Isla", 2, 25.0), (None, 1, 12.5)],
    "email_provider_stats": [(PROVIDER, 4, 50.0), ("b.test", 3, 37.5), (None, 1, 12.5)],
    "age_group_stats": [("[30-40]", 6, 75.0), ("[100-110]", 2, 25.0)],
    "share_of_total": [
        ("female", "[30-40]", 6, 75.0),
        ("female", "[100-110]", 2, 25.0),
    ],
    "share_within_group": [
        *(
            ("Germany", "Tarnby", 5, 100.0),
            ("Isla", "Oro", 2, 100.0),
            (None, "Tarnby", 1, None),
        )
    ],
    "email_by_country": [
        *(("Germany", PROVIDER, 3, 60.0), ("Germany", "b.test", 2, 40.0)),
        *(
            ("Isla", PROVIDER, 1, 50.0),
            ("Isla", "b.test", 1, 50.0),
            (None, None, 1, None),
        ),
    ],
    "country_provider_percentage": [(5, 3, 60.0)],
    "top_provider_countries": [(1, "Germany", 3), (2, "Isla", 1)],
    "top_countries_per_provider": [
        *((PROVIDER, "Germany", 1, 3, 0.75), (PROVIDER, "Isla", 2, 1, 0.25)),
        *(("b.test", "Germany", 1, 2, 2 / 3), ("b.test", "Isla", 2, 1, 1 / 3)),
        (None, None, 1, 1, 1.0),
    ],
    "geo_grid_density": [
        (51, 9, 5, 3, 5, 0.6),
        (-1, 179, 1, 1, 2, 0.5),
        (-1, -180, 1, 0, 2, 0.5),
    ],
    "k_anonymity_profile": [
        *(("country", 3, 1, 5, 1, 3), ("city", 3, 1, 5, 1, 3)),
        *(("provider", 5, 1, 3, 3, 8), ("location", 5, 1, 3, 3, 8)),
    ],
    # Total variation distance: (|3/5 - 4/8| + |2/5 - 3/8| + |0 - 1/8|) / 2.
    "provider_disclosure_audit": [
        ("Germany", "Tarnby", "female", "[30-40]", 5, 2, 0.6, 0.125)
    ],
}


@pytest.fixture
def ask(spark, tmp_path):
    """Return a helper that writes the given tables to Parquet and runs a named query on them."""

    def run_query(name, **tables):
        for table_name, rows in tables.items():
            pq.write_table(
                make_arrow_table(rows, SCHEMAS[table_name]),
                tmp_path / f"{table_name}.parquet",
            )
        return collect_sorted_rows(get_named_queries()[name](spark, str(tmp_path)))

    return run_query


def timestamp_after(**offset):
    return BASE_TIMESTAMP + dt.timedelta(**offset)


@pytest.mark.parametrize("name", EXPECTED_SAMPLE_RESULTS)
def test_query_returns_expected_results_for_sample_persons(ask, name):
    assert_same_rows(
        ask(name, stored_persons=SAMPLE_PERSONS), EXPECTED_SAMPLE_RESULTS[name]
    )


def test_each_cube_grouping_set_sums_to_total_count(ask):
    cube = ask("demographic_cube", stored_persons=SAMPLE_PERSONS)
    for grouping_id in (*range(8), *range(12, 16)):
        assert sum(row[5] for row in cube if row[0] == grouping_id) == 8
    assert cube[-1] == (15, None, None, None, None, 8, 4, 2)
    assert (7, None, None, None, None, 1, 0, 0) in cube


def test_linkage_risk_counts_candidates_and_discloses_unambiguous_provider(ask):
    entries = [
        (1, "A", "female", dt.date(1995, 6, 1), "Germany", "Tarnby"),
        (2, "B", "female", dt.date(1995, 6, 2), "Germany", "Tarnby"),
        (3, "C", "female", dt.date(1995, 6, 1), None, "Tarnby"),
    ]
    younger_persons = [
        stored(birthday="[20-30]", email=email) for email in ("c.test", "****@****")
    ]
    assert ask(
        "linkage_risk",
        stored_persons=SAMPLE_PERSONS + younger_persons,
        directory_entries=entries,
    ) == [*((1, 5, 2, None, 0.2), (2, 2, 1, "c.test", 0.5), (3, 0, 0, None, 0.0))]


def test_validation_counts_violations_per_rule(ask):
    people = [
        stored(email="****@****", birthday="[-10-0]"),
        stored(phone="", email="a@b.test", birthday="[65-75]"),
        stored(zipcode="40917", latitude=91.0, country="germany"),
    ]
    assert ask(
        "stored_table_validation", stored_persons=people, countries=COUNTRIES
    ) == [
        *(("birthday_not_band", 1, False), ("code_mismatch", 0, True)),
        *(("coordinate_out_of_range", 1, False), ("email_not_domain", 1, False)),
        *(("missing_value", 0, True), ("unknown_country", 1, False)),
        ("unmasked_identifier", 2, False),
    ]


def test_source_filters_compare_parsed_dates_and_match_gender_exactly(ask):
    birthdays = ["1950-1-1", "1949-12-31", "1990-02-30", "999-01-01"]
    raw = [
        make_raw_record(n, birthday=birthday) for n, birthday in enumerate(birthdays)
    ]
    raw += [make_raw_record(4, gender="Female"), make_raw_record(5, address=None)]
    assert ask("source_filters", raw_persons=raw) == [
        (0, "female", dt.date(1950, 1, 1), "Germany"),
        (5, "female", dt.date(1990, 3, 15), None),
    ]


def test_daily_quality_counts_distinct_records(ask):
    raw = [
        *[make_raw_record(1, email="a@@b", landed_at=timestamp_after(hours=1))] * 3,
        make_raw_record(
            2, birthday="1899-06-01", gender="F", landed_at=timestamp_after(minutes=61)
        ),
        make_raw_record(3, birthday="soon", address=None),
        make_raw_record(4, fetched_at=None, latitude=None),
    ]
    assert ask("raw_quality_by_day", raw_persons=raw) == [
        (None, 1, 0, 0, 0, 0, 0, 0, 0, 1),
        (BASE_TIMESTAMP.date(), 3, 2, 1, 1, 1, 1, 1, 1, 0),
    ]


def test_report_history_is_cumulative_by_day(ask):
    raw = [
        make_raw_record(1),
        make_raw_record(2, email="a@b.test"),
        make_raw_record(3, address=None),
    ]
    raw += [
        make_raw_record(
            4, country="Isla", birthday="1965-06-01", landed_at=timestamp_after(days=2)
        )
    ] * 2
    raw += [make_raw_record(5, email=None, landed_at=timestamp_after(days=2))]
    assert ask("report_history", raw_persons=raw) == [
        (dt.date(2025, 5, 1), 2, 50.0, 0, "Germany"),
        (dt.date(2025, 5, 3), 5, 33.33, 2, "Isla"),
    ]


def test_leap_day_birthday_does_not_change_age_band_until_march(ask):
    raw = [
        make_raw_record(1, birthday="1996-02-28"),
        *[make_raw_record(2, birthday="1996-02-29")] * 2,
    ]
    assert ask("age_band_staleness", raw_persons=raw) == [
        (dt.date(2026, 2, 28), "[20-30]", "[20-30]", 1, 0.5),
        (dt.date(2026, 2, 28), "[20-30]", "[30-40]", 1, 0.5),
        (dt.date(2030, 6, 1), "[20-30]", "[30-40]", 2, 1.0),
    ]


def test_jitter_displaces_integer_coordinates_by_last_digit_times_ten_km(ask):
    coordinates = [(10.0, 20.0), (1.0, 0.0), (60.0, 8.0), (3.0, 10.0)]
    raw = [
        make_raw_record(n, latitude=lat, longitude=lon)
        for n, (lat, lon) in enumerate(coordinates)
    ]
    actual = ask("jitter_displacement_audit", raw_persons=raw)
    assert_same_rows(actual, [("Germany", 4, 1, 2, (0 + 10 + 40 + 30) / 4, 40.0)])


def test_search_finds_minimal_generalization_for_5_anonymity(ask):
    raw = [
        make_raw_record(n, city=f"City {n}", birthday=f"{1986 + 2 * n}-01-01")
        for n in range(5)
    ]
    settings = ask("generalization_search", raw_persons=raw, countries=COUNTRIES)
    assert settings == [(1, 2, 0, 0, 1, 0)]


def test_field_audit_distinguishes_missing_from_invalid_and_skips_rejected_records(ask):
    incomplete_person = {
        key: value
        for key, value in make_json_person().items()
        if key not in ("phone", "email")
    }
    people = [
        incomplete_person,
        make_json_person(email=None, birthday=7, latitude=None),
        {"latitude": "1"},
    ]
    lines = [(n, BASE_TIMESTAMP, json.dumps(person)) for n, person in enumerate(people)]
    audit = ask("field_audit", json_persons=lines)
    assert len(audit) == 21
    assert [row for row in audit if row[2]] == [
        *(
            ("birthday", "unparseable", 1),
            ("email", "malformed", 1),
            ("email", "missing", 1),
        ),
        *(("latitude", "null_value", 1), ("phone", "missing", 1)),
    ]


def test_schema_drift_lists_keys_by_nesting_level_and_type(ask):
    payloads = [
        '{"id": 1, "address": {"City": null}}',
        '{"id": "1", "id": 2}',
        '{"id": [] }',
        "[]",
    ]
    lines = [
        (n, timestamp_after(days=n), payload) for n, payload in enumerate(payloads)
    ]
    drift = ask("schema_drift", json_persons=lines)
    assert [(*row[:4], (row[5] - row[4]).days, row[6]) for row in drift] == [
        ("", "address", "object", 1, 0, True),
        ("", "id", "array", 1, 0, True),
        ("", "id", "number", 2, 1, True),
        ("address", "City", "null", 1, 0, False),
    ]


def test_replayed_page_references_earliest_identical_page(ask):
    pages = [
        response(1, people=2, fetched_at=timestamp_after(seconds=90.9)),
        response(2, people=2),
    ]
    pages += [response(3), response(4, people=0), response(5, people=0)]
    assert ask("replayed_pages", api_responses=pages) == [(10101, 1, 20101, 2, 90)]


def test_fetch_health_counts_each_response_in_four_sliding_windows(ask):
    retry = response(
        1, 1, 2, http_status=503, elapsed_ms=300, fetched_at=timestamp_after(minutes=30)
    )
    health = ask(
        "stream_fetch_health", api_responses=[response(1, http_status=None), retry]
    )
    assert [row[1:] for row in health] == [
        (1, 0, 1, 0, 1.0, 100.0),
        *[(2, 1, 1, 1, 1.0, 200.0)] * 3,
        (1, 1, 0, 1, 1.0, 300.0),
    ]


def test_each_run_appears_in_either_failed_runs_or_delivery_audit(ask):
    people = [
        make_json_person(gender="Female"),
        make_json_person(birthday="1990-3-14", gender=None),
        7,
    ]
    filtered_run = run(1, 1001, gender="female", birthday_start="1990-03-15")
    tables = {
        "fetch_runs": [filtered_run, run(2, 3000), run(3, 1), run(4, 0)],
        "api_responses": [
            *(
                response(1, 1, 1, http_status=500),
                response(1, 1, 2, body=make_response_body(people)),
            ),
            *(response(1, 2), response(1, 3, body=""), response(2, 1), response(2, 2)),
            response(2, 2, 2, body='{"message": " Quota "}'),
        ],
    }
    assert ask("failed_runs", **tables) == [
        (2, 2, 2, 200, "api_error", " Quota "),
        (3, 1, None, None, "missing", None),
    ]
    assert ask("run_delivery_audit") == [(1, 1001, 4, 1, 1, 1), (4, 0, 0, 0, 0, 0)]
