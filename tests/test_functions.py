import datetime as dt
import math
import struct
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests import plain
from tests.samples import make_dataframe
from veilframe.functions import bands, contacts, dates, jitter, keyed
from veilframe.functions.counts import percentage

AS_OF = dt.date(2025, 6, 1)


@pytest.fixture
def evaluate(spark):
    """Apply a column function to values of a given Spark type and return the results in order."""

    def apply(column_func, values, spark_type="string"):
        df = make_dataframe(spark, enumerate(values), f"id bigint, value {spark_type}")
        results = df.select("id", column_func(F.col("value"))).collect()
        return [result for _, result in sorted(results, key=lambda row: row.id)]

    return apply


@pytest.fixture
def check(evaluate):
    """Assert that a column function maps each input in a dict to its expected output."""

    def assert_cases(column_func, cases, spark_type="string"):
        assert dict(zip(cases, evaluate(column_func, cases, spark_type))) == cases

    return assert_cases


def make_jitter_rule(jitter_func, axis="latitude", seed="seed"):
    return lambda value: jitter_func(value, axis=axis, row_key=[F.col("id")], seed=seed)


def test_email_provider_returns_domain_unchanged_and_masks_malformed_emails(check):
    malformed = [None, "", "plain", "a@b@c", "a@b@", "@@", "a＠b"]
    valid = {
        "u@example.com": "example.com",
        "a@": "",
        "@": "",
        "@B.example \n": "B.example \n",
    }
    check(contacts.email_provider, valid | dict.fromkeys(malformed, "****@****"))


def test_mailbox_trims_whitespace_and_lowercases_only_ascii(check):
    valid = {" \tAb@C.test\r\n": "ab@c.test", "ÄI@x": "Äi@x", "a b@c": "a b@c"}
    check(contacts.mailbox, valid | dict.fromkeys([None, " @c", "a@\n", "a@b@c", "a"]))


def test_phone_number_requires_seven_ascii_digits(check):
    check(
        contacts.phone_number,
        {"+1 (23) 45-67": "1234567", "123456": None, "１２３４５６７": None},
    )


def test_birth_date_parses_only_complete_valid_dates(check):
    valid = {
        "1990-1-5": dt.date(1990, 1, 5),
        "1990-01- 5": dt.date(1990, 1, 5),
        "0001-01-01": dt.date(1, 1, 1),
        "1582-10-10": dt.date(1582, 10, 10),
        "2000-02-29": dt.date(2000, 2, 29),
    }
    invalid = [
        *(
            None,
            "",
            "1990",
            "1990-01",
            "1900-02-29",
            "1990-13-01",
            "1990-01-00",
            "0000-01-01",
        ),
        *(
            "1990-01-05T00:00",
            "1990-01-05\n",
            " 1990-01-05",
            "1990- 1-05",
            "1990-01- 15",
        ),
        *("1990-001-005", "19900-01-05", "+1990-01-05", "１９９０-01-05"),
    ]
    check(dates.birth_date, valid | dict.fromkeys(invalid))


@pytest.mark.parametrize("as_of", [AS_OF, dt.date(2010, 2, 28), dt.date(2012, 2, 29)])
def test_age_and_age_band_match_python_reference(check, as_of):
    days = [
        dt.date(year, 1, 1) + dt.timedelta(n)
        for year in (2000, 2025)
        for n in range(366)
    ]
    birthdays = [*map(str, days), "0001-01-01", "9999-12-31", "never", None]
    check(
        lambda col: dates.age(col, as_of), {b: plain.age(b, as_of) for b in birthdays}
    )
    check(
        lambda col: dates.age_band(col, as_of),
        {b: plain.age_band(b, as_of) for b in birthdays},
    )


def test_band_floors_towards_negative_infinity(check):
    banded = {
        1000.0: "[1000-2000]",
        999.9999999999999: "[0-1000]",
        -5e-324: "[-1000-0]",
    }
    unknown = dict.fromkeys([None, math.nan, -math.inf, 1e15], "[unknown]")
    check(lambda value: bands.band(value, 1000), banded | unknown, "double")


def test_is_age_band_accepts_only_canonical_labels(check):
    valid = [
        "[0-10]",
        "[-10-0]",
        "[-20--10]",
        "[2020-2030]",
        "[10000-10010]",
        "[unknown]",
    ]
    invalid = [
        "",
        "[5-15]",
        "[10-30]",
        "[010-20]",
        "[-0-10]",
        "[10-20] ",
        "[10010-10020]",
        "1990-1-5",
    ]
    check(
        bands.is_age_band,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False) | {None: None},
    )


def test_utc_day_ignores_session_time_zone(check):
    midnight = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    microsecond = dt.timedelta(microseconds=1)
    cases = {
        midnight: dt.date(1970, 1, 1),
        midnight - microsecond: dt.date(1969, 12, 31),
    }
    check(dates.utc_day, cases, "timestamp")


def test_percentage_rounds_scaled_double(check):
    check(
        lambda total: percentage(lit(23), total),
        {4000: 0.57, 69: 33.33, 0: None},
        "bigint",
    )


def test_numeric_hash_matches_python_hash_for_finite_doubles(check):
    rng = Random(0)
    random_doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000)]
    powers = [
        sign * 2.0**exponent for exponent in range(-1074, 1024) for sign in (1, -1)
    ]
    degrees = [round(rng.uniform(-180, 180), 6) for _ in range(3000)]
    values = [
        0.0,
        *random_doubles,
        *powers,
        *(math.nextafter(p, 0) for p in powers),
        *degrees,
    ]
    expected = {value: hash(value) for value in values if math.isfinite(value)}
    check(
        jitter.numeric_hash,
        expected | dict.fromkeys([None, math.nan, -math.inf]),
        "double",
    )


def test_step_jitter_derives_offset_from_input_value(evaluate):
    values = [
        0.0,
        2.0,
        0.5,
        -1.0,
        -59.697831,
        179.999999,
        1e308,
        None,
        math.nan,
        math.inf,
    ]
    jittered = evaluate(make_jitter_rule(jitter.jitter_by_steps), values, "double")
    assert all(map(plain.is_step_jitter, jittered, values))


def test_step_jitter_directions_are_uniform_and_independent_per_axis_and_seed(evaluate):
    axis_seed_pairs = [("latitude", "a"), ("longitude", "a"), ("latitude", "b")]
    jittered = [
        evaluate(
            make_jitter_rule(jitter.jitter_by_steps, *pair), [2.0] * 8000, "double"
        )
        for pair in axis_seed_pairs
    ]
    outcomes = Counter(zip(*jittered))
    assert len(outcomes) == 8
    assert all(850 < count < 1150 for count in outcomes.values())


def test_radius_jitter_is_uniform_within_radius(evaluate):
    radius = 10 / 111.139
    jittered = evaluate(
        make_jitter_rule(jitter.jitter_within_radius), [5.0] * 8000, "double"
    )
    assert max(abs(value - 5) for value in jittered) <= radius + 1e-6
    bin_counts = Counter((value > 5, abs(value - 5) > radius / 2) for value in jittered)
    assert all(
        1800 < bin_counts[side, is_outer] < 2200
        for side in (0, 1)
        for is_outer in (0, 1)
    )


def test_radius_jitter_clamps_latitude_and_wraps_longitude(evaluate, check):
    latitudes = evaluate(
        make_jitter_rule(jitter.jitter_within_radius), [90.0] * 200, "double"
    )
    longitudes = evaluate(
        make_jitter_rule(jitter.jitter_within_radius, "longitude"),
        [180.0] * 200,
        "double",
    )
    assert 89.9 < min(latitudes) < max(latitudes) == 90
    assert min(longitudes) < 0 < max(longitudes)
    assert all(179.9 < abs(value) <= 180 for value in longitudes)
    check(
        make_jitter_rule(jitter.jitter_within_radius),
        dict.fromkeys([None, math.nan, 90.1]),
        "double",
    )


@pytest.mark.parametrize(
    "function", [jitter.jitter_by_steps, jitter.jitter_within_radius]
)
def test_jitter_is_independent_of_partitioning(spark, function):
    def collect_jittered(num_partitions):
        df = spark.range(500).repartition(num_partitions)
        return sorted(
            df.select("id", make_jitter_rule(function)(F.col("id") / 7)).collect()
        )

    assert collect_jittered(1) == collect_jittered(7)


def test_secrets_are_redacted_from_explain_output(spark, capsys):
    spark.range(1).select(keyed.keyed_hash("made-up secret", F.col("id"))).explain(
        extended=True
    )
    plan = capsys.readouterr().out
    assert "redacted" in plan
    assert "made-up secret" not in plan and "key:" not in plan


def test_keyed_hash_rejects_empty_secret():
    with pytest.raises(ValueError, match="empty"):
        keyed.keyed_hash("")
