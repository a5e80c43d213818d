"""Scalar Python reference implementations of the privacy rules, to verify the column expressions."""

import datetime as dt
import json
import math
import re

from veilframe.schemas import IDENTIFIERS, PERSONS_SCHEMA, json_key

MISSING = object()


def parse_json_or_missing(text: str | None) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return MISSING


def provider(email: object) -> str:
    is_valid_email = isinstance(email, str) and email.count("@") == 1
    return email.partition("@")[2] if is_valid_email else "****@****"


def mailbox(email: str | None) -> str | None:
    normalized = (email or "").strip(" \t\r\n").encode().lower().decode()
    return normalized if re.fullmatch("[^@]+@[^@]+", normalized) else None


def born(birthday: object) -> dt.date | None:
    date_match = re.fullmatch(r"(\d{4})-(\d\d?)-([\d ]?\d)", str(birthday), re.ASCII)
    try:
        return dt.date(*map(int, date_match.groups())) if date_match else None
    except ValueError:
        return None


def age(birthday: object, as_of: dt.date) -> int | None:
    birth_date = born(birthday)
    return birth_date and as_of.year - birth_date.year - (
        birth_date.timetuple()[1:3] > as_of.timetuple()[1:3]
    )


def age_band(birthday: object, as_of: dt.date) -> str:
    years = age(birthday, as_of)
    return (
        "[unknown]"
        if years is None
        else f"[{years - years % 10}-{years - years % 10 + 10}]"
    )


def is_step_jitter(jittered: float | None, true: float | None) -> bool:
    """Return whether `jittered` equals the true value plus or minus its step jitter offset."""
    if true is None or not math.isfinite(true):
        return jittered is None
    offset = hash(float(true)) % 10 * 10 / 111.139
    return any(
        math.isclose(jittered, true + sign * offset, abs_tol=6e-7) for sign in (-1, 1)
    )


def extract_policy_fields(record: object) -> dict | str:
    """Return the policy fields present in a parsed record, or its rejection reason."""
    if not isinstance(record, dict):
        return "not_object"
    address = record.get("address", {})
    flattened = (address if isinstance(address, dict) else {}) | record
    fields = {
        name: flattened[json_key(name)]
        for name in PERSONS_SCHEMA.names
        if json_key(name) in flattened
    }
    if not isinstance(address, dict) and len(fields) < len(PERSONS_SCHEMA):
        return "bad_address"
    coordinate_types = {type(fields.get(axis)) for axis in ("latitude", "longitude")}
    return fields if coordinate_types <= {int, float, type(None)} else "bad_coordinate"


def expected_stored_text(name: str, value: object, as_of: dt.date) -> str | None:
    """Return the expected persons table value for a string field present in a JSON record."""
    if name in IDENTIFIERS:
        return "****"
    if name == "email":
        return provider(value)
    if name == "birthday":
        return age_band(value, as_of)
    is_string_or_null = value is None or isinstance(value, str)
    return value if is_string_or_null else json.dumps(value, separators=(",", ":"))
