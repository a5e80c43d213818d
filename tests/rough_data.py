"""Generate a small synthetic dataset with deliberately malformed rows.

Values are low-cardinality, so that ties, tiny groups and hot keys are common.
"""

import datetime as dt
import json
import math
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests import samples
from veilframe import schemas
from veilframe.schemas import BIGINT, DOUBLE, INT, STRING, struct_of

KNOWN_COUNTRIES = [
    ("DE", "Germany", "North"),
    ("XA", "A/B, 'C'", "North"),
    ("XB", "Île", "South"),
]

# The last two sort one way by code point and the other way in UTF-16.
COUNTRIES = ["Germany"] * 6 + [
    "A/B, 'C'",
    "Île",
    "Île",
    "germany",
    "",
    None,
    "Ａ",
    "\U0001f600",
]
CITIES = ["Tarnby"] * 4 + ["tarnby ", "Oswina's Rest", "BRACKWOLD\n", "****", "", None]
GENDERS = ["female"] * 3 + ["male"] * 3 + ["other", "Female", None]
PROVIDERS = ["mailbay.example"] * 6 + [
    "b.test",
    "c.test",
    "Mailbay.example",
    "40917.test",
    "",
]
EDGE_CASE_EMAILS = [
    None,
    "",
    "@",
    "a@",
    "@b.test",
    "a@b@c",
    "plain",
    " Same@B.test\n",
    "same@b.test",
]
BIRTHDAYS = [
    *("1990-03-15", "1990-3-5", "1965-06-01", "1965-06-02", "1915-06-02", "1915-06-01")
    * 3,
    *(
        "1996-02-29",
        "1971-11- 7",
        "2025-06-02",
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
    ),
    *("1990-02-30", "0000-01-01", "1990", "1990-01-05\n", "1990-001-05", "", None),
]
AGE_BANDS = [
    *("[30-40]", "[60-70]", "[100-110]") * 4,
    *(f"[{low}-{low + 10}]" for low in range(-10, 130, 10)),
    *(
        "[unknown]",
        "[65-75]",
        "[060-70]",
        "[60-70]\n",
        "[-0-10]",
        "1990-03-15",
        "",
        None,
    ),
    *("[10000-10010]", "[10010-10020]", "[-10000--9990]", "[99999999999-0]"),
]
# Clusters at the antimeridian, the North Pole, the origin and a town.
CLUSTER_CENTRES = [
    (-16.0, 179.97),
    (-16.0, -179.97),
    (89.96, 0.0),
    (89.96, 120.0),
    (0.0, 0.0),
    (51.0, 9.0),
]
EDGE_CASE_COORDINATES = [
    None,
    math.nan,
    math.inf,
    0.0,
    -1.0,
    0.5,
    90.0,
    -90.0,
    180.0,
    -180.0,
    181.0,
    1e-30,
]

INCOMING_SCHEMA = struct_of(
    **{
        name: DOUBLE if name in ("latitude", "longitude") else STRING
        for name in sorted({*schemas.PERSONS_SCHEMA.names, "source_site"} - {"website"})
    }
)
CUSTOMERS_SCHEMA = struct_of(
    c_custkey=BIGINT,
    c_name=STRING,
    c_nationkey=INT,
    c_acctbal=DOUBLE,
    c_mktsegment=STRING,
)


def write(output_dir: Path, empty: bool = False, seed: int = 1) -> str:
    rng = Random(seed)
    directory_entries = [
        _random_directory_entry(rng, entry_id) for entry_id in range(120)
    ]
    stored_persons = [_random_stored_person(rng) for _ in range(500)] + [
        _make_jittered_person(rng, e) for e in directory_entries[:60]
    ]
    runs = [_random_run(rng, run_id) for run_id in range(1, 41)]
    balances = [
        1000.0,
        999.99,
        -0.5,
        0.0,
        -1000.0,
        None,
        math.nan,
        math.inf,
        1e15,
        1e15 - 1,
    ]
    data_tables = {
        "raw_persons": (_random_raw_records(rng), schemas.RAW_RECORDS_SCHEMA),
        "json_persons": (
            [_random_json_line(rng, n) for n in range(300)],
            schemas.JSON_LINES_SCHEMA,
        ),
        "fetch_runs": (runs, schemas.RUNS_SCHEMA),
        "api_responses": (_random_responses(rng), schemas.RESPONSES_SCHEMA),
        "stored_persons": (
            stored_persons + [samples.make_stored_person()] * 250,
            schemas.PERSONS_SCHEMA,
        ),
        "incoming_persons": (
            [_random_incoming_person(rng) for _ in range(200)],
            INCOMING_SCHEMA,
        ),
        "directory_entries": (directory_entries, schemas.DIRECTORY_SCHEMA),
        "customer": (
            [(n, None, 1, b, " x") for n, b in enumerate(balances)],
            CUSTOMERS_SCHEMA,
        ),
    }
    catalog = [
        (column.name, position, "VARCHAR", "A note", column.metadata["is_masked"])
        for position, column in enumerate(schemas.PERSONS_SCHEMA, start=1)
    ]
    tables = {
        **{
            name: ([] if empty else rows, schema)
            for name, (rows, schema) in data_tables.items()
        },
        "countries": (KNOWN_COUNTRIES, schemas.COUNTRIES_SCHEMA),
        "field_catalog": (catalog[::-1], schemas.FIELD_CATALOG_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            samples.make_arrow_table(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def random_malformed_record(rng: Random) -> object:
    """Return a JSON value, usually a person record with missing, misplaced or wrong-type fields."""
    invalid_values = [None, True, 0, 7, 2.5, "1.5", "", ["a@b.test"], {"a": 1}]
    if rng.random() < 0.05:
        return rng.choice(invalid_values)
    record = samples.make_json_person(**_random_person_fields(rng))
    address = record["address"]
    for _ in range(rng.randrange(4)):
        source, target = rng.sample([record, address], 2)
        key = rng.choice([name for name in source if name != "address"])
        mutation = rng.randrange(4)
        if mutation == 0:
            del source[key]
        elif mutation == 1:
            target[key] = source.pop(key)
        else:
            (source if mutation == 2 else target)[key] = rng.choice(invalid_values)
    if rng.random() < 0.1:
        record.update(address)
    if rng.random() < 0.2:
        record["address"] = rng.choice(invalid_values)
    elif rng.random() < 0.1:
        record["Address"] = record.pop("address")
    return record


def _random_timestamp(rng: Random) -> dt.datetime:
    days = rng.choice([0, 1, 2, 9, 14, 19, 21, 25])
    seconds = rng.choice([0, 1800, 7000])
    return samples.BASE_TIMESTAMP + dt.timedelta(
        days, seconds, microseconds=-rng.randrange(2)
    )


def _random_coordinates(rng: Random) -> dict:
    if rng.random() < 0.25:
        return {
            "latitude": rng.choice(EDGE_CASE_COORDINATES),
            "longitude": rng.choice(EDGE_CASE_COORDINATES),
        }
    spread = rng.choice([0.0, 0.03, 0.4])
    latitude, longitude = (
        round(centre + rng.uniform(-spread, spread), 6)
        for centre in rng.choice(CLUSTER_CENTRES)
    )
    return {"latitude": latitude, "longitude": longitude}


def _random_quasi_identifiers(rng: Random) -> dict:
    is_rare = rng.random() < 0.03
    return {
        "country": f"Rare {rng.randrange(6)}" if is_rare else rng.choice(COUNTRIES),
        "city": rng.choice(CITIES),
        "gender": rng.choice(GENDERS),
        **_random_coordinates(rng),
    }


def _random_person_fields(rng: Random) -> dict:
    email = f"user{rng.randrange(300)}@{rng.choice(PROVIDERS)}"
    phones = [f"+999 {rng.randrange(1000):04d}"] * 3 + [
        "(999) 000-00",
        "000-0000",
        None,
    ]
    return {
        **_random_quasi_identifiers(rng),
        "email": rng.choice(EDGE_CASE_EMAILS) if rng.random() < 0.2 else email,
        "phone": rng.choice(phones),
        "birthday": rng.choice(BIRTHDAYS),
    }


def _random_raw_records(rng: Random) -> list[dict]:
    records = []
    for record_id in range(-5, 700):
        fetched_at = _random_timestamp(rng)
        delay = dt.timedelta(seconds=rng.choice([0, 3600, 3600.000001, 250_000]))
        timestamps = {"fetched_at": fetched_at, "landed_at": fetched_at + delay}
        null_fields = {
            name: None for name in ("fetched_at", "address") if rng.random() < 0.05
        }
        records.append(
            samples.make_raw_record(
                record_id, **_random_person_fields(rng), **timestamps
            )
            | null_fields
        )
    # One person's records, linked transitively by alternating shared emails and phone numbers.
    for chain_index, record_id in enumerate(rng.sample(range(1000, 1040), 40)):
        email = f"link{chain_index // 2}@b.test"
        phone = f"555-{(chain_index + 1) // 2:04d}"
        records.append(samples.make_raw_record(record_id, email=email, phone=phone))
    return records + rng.choices(records, k=60) + [records[3]] * 400


def _random_json_line(rng: Random, line_id: int) -> tuple:
    text = json.dumps(random_malformed_record(rng), indent=rng.choice([None, 1]))
    invalid_payloads = [None, "", text[:-1], text + " x", f"[{text}]"]
    return (
        line_id,
        _random_timestamp(rng),
        rng.choice(invalid_payloads) if rng.random() < 0.1 else text,
    )


def _random_run(rng: Random, run_id: int) -> dict:
    total_persons = rng.choice([-3, 0, 1, 5, 5, 1000, 1001, 2500])
    scheduled_at = samples.BASE_TIMESTAMP + dt.timedelta(minutes=30 * rng.randrange(3))
    return samples.run(
        run_id, total_persons, scheduled_at=scheduled_at, gender=rng.choice(GENDERS)
    )


def _random_responses(rng: Random) -> list[dict]:
    cached_body = samples.make_response_body([samples.make_json_person()] * 2)
    edge_case_bodies = [
        *(
            None,
            "",
            "<html>",
            "[]",
            cached_body[:-1],
            cached_body + "}",
            cached_body,
            cached_body,
            cached_body,
        ),
        *(samples.make_response_body(data) for data in ([], None, {}, "text")),
        *map(
            json.dumps,
            [{"status": "OK"}, {"status": "ok", "message": 5}, {"message": "No"}],
        ),
    ]
    responses = []
    for run_id in range(2, 43):
        for page_no in range(1, rng.choice([2, 3, 4, 4, 5])):
            attempts = rng.choice(
                [[1]] * 6 + [[1, 2], [2], [1, 3], [1, 2, 3, 4], range(1, 6)]
            )
            for attempt in attempts:
                statuses = [200] * (25 if attempt == attempts[-1] else 1) + [
                    None,
                    429,
                    503,
                    404,
                ]
                body = samples.make_response_body(
                    [random_malformed_record(rng) for _ in range(4)]
                )
                overrides = {
                    "http_status": rng.choice(statuses),
                    "body": (
                        rng.choice(edge_case_bodies) if rng.random() < 0.25 else body
                    ),
                    "fetched_at": _random_timestamp(rng),
                    "elapsed_ms": rng.choice([None, 3, 2**31 - 1]),
                }
                responses.append(
                    samples.response(run_id, page_no, attempt, **overrides)
                )
    rng.shuffle(responses)
    return responses


def _random_stored_person(rng: Random) -> dict:
    return samples.make_stored_person(
        **_random_quasi_identifiers(rng),
        country_code=rng.choice(["DE", "DE", "XA", "de", None]),
        email=rng.choice([*PROVIDERS, "****@****", "someone@b.test", None]),
        birthday=rng.choice(AGE_BANDS),
        **{
            rng.choice(schemas.IDENTIFIERS): rng.choice(
                ["****"] * 8 + ["", "**** ", None]
            )
        },
    )


def _random_incoming_person(rng: Random) -> dict:
    return _random_stored_person(rng) | {
        "source_site": rng.choice(["north", "North", None])
    }


def _random_directory_entry(rng: Random, entry_id: int) -> dict:
    birth_dates = [
        dt.date(1990, 3, 15),
        dt.date(1965, 6, 1),
        dt.date(2025, 6, 2),
        dt.date(1, 1, 1),
        None,
    ]
    return {
        "entry_id": entry_id,
        "birth_date": rng.choice(birth_dates),
        **_random_quasi_identifiers(rng),
    }


def _make_jittered_person(rng: Random, entry: dict) -> dict:
    """Build a stored person by applying step jitter to a directory entry's coordinates."""
    row = _random_stored_person(rng)
    for axis in ("latitude", "longitude"):
        original = entry[axis]
        if original is not None and math.isfinite(original):
            row[axis] = round(
                original + rng.choice([-1, 1]) * (hash(original) % 10) * 10 / 111.139, 6
            )
    return row
