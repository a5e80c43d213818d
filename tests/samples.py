"""Builders of small inputs. Every person, address and response here is made up for the tests."""

import datetime as dt
import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from veilframe.schemas import IDENTIFIERS, json_key

BASE_TIMESTAMP = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict | Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_arrow_table(rows: Iterable[dict | Sequence], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_person(**overrides: object) -> dict:
    """Build a complete raw person, applying each override to the matching top-level or address field."""
    address = {
        "id": 7,
        "street": "12 Quillon row",
        "streetname": "Quillon row",
        "buildingnumber": "12",
        "city": "Tarnby",
        "zipcode": "40917",
        "country": "Germany",
        "country_code": "DE",
        "latitude": 51.25,
        "longitude": 9.5,
    }
    person = {
        "id": 7,
        "firstname": "Oswina",
        "lastname": "Brackwold",
        "email": "oswina.brackwold@mailbay.example",
        "phone": "+999 00 5550 1234",
        "birthday": "1990-03-15",
        "gender": "female",
        "address": address,
        "website": "https://brackwold.test",
        "image": "https://pics.example/oswina.jpg",
    }
    for name, value in overrides.items():
        (address if name in address and name != "id" else person)[name] = value
    return person


def make_json_person(**overrides: object) -> dict:
    """Build a raw person with the service's JSON key names."""
    record = make_person(**overrides)
    if isinstance(record["address"], dict):
        record["address"] = {
            json_key(name): value for name, value in record["address"].items()
        }
    return record


def make_raw_record(record_id: int, **overrides: object) -> dict:
    return {
        "record_id": record_id,
        "fetched_at": BASE_TIMESTAMP,
        "landed_at": BASE_TIMESTAMP,
    } | make_person(**overrides)


def make_stored_person(**overrides: object) -> dict:
    return {
        "gender": "female",
        "country": "Germany",
        "city": "Tarnby",
        "country_code": "DE",
        "email": "mailbay.example",
        "birthday": "[30-40]",
        "latitude": 51.25,
        "longitude": 9.5,
        **dict.fromkeys(IDENTIFIERS, "****"),
        **overrides,
    }


def make_response_body(people: object) -> str:
    return json.dumps({"status": "OK", "code": 200, "data": people})


def run(run_id: int, total_persons: int, **overrides: object) -> dict:
    return {
        "run_id": run_id,
        "scheduled_at": BASE_TIMESTAMP,
        "total_persons": total_persons,
        "gender": "",
        "birthday_start": "1900-01-01",
        **overrides,
    }


def response(
    run_id: int,
    page_no: int = 1,
    attempt: int = 1,
    people: int = 1,
    **overrides: object,
) -> dict:
    return {
        "response_id": run_id * 10_000 + page_no * 100 + attempt,
        "run_id": run_id,
        "page_no": page_no,
        "attempt": attempt,
        "fetched_at": BASE_TIMESTAMP,
        "landed_at": BASE_TIMESTAMP,
        "elapsed_ms": 100,
        "http_status": 200,
        "body": make_response_body([make_json_person(id=n) for n in range(people)]),
        **overrides,
    }
