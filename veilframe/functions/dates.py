"""Expressions for birth dates, ages and UTC dates, all independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    replace,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from veilframe.functions.bands import AGE_BAND_YEARS, band_label, floor_to_multiple

# Year-month-day with optional padding. Spark's cast alone would also accept a bare year, year 0
# and trailing text.
_BIRTH_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9 ]?[0-9]\z"

MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def birth_date(birthday: Column) -> Column:
    """Parse a year-month-day string, returning null unless the entire string is a valid date."""
    unpadded = replace(birthday, lit(" "), lit(""))
    return when(birthday.rlike(_BIRTH_DATE_PATTERN), unpadded.try_cast("date"))


def age_in_years(date_of_birth: Column, as_of: dt.date | Column) -> Column:
    """Return the age in completed years on ``as_of``, negative for later birth dates.

    February 29 birthdays fall on March 1 in non-leap years.
    """
    # As yyyymmdd integers, two dates differ by 10,000 for each completed year.
    return floor(
        (_to_yyyymmdd(lit(as_of)) - _to_yyyymmdd(date_of_birth)) / 10_000
    ).cast("int")


def age(birthday: Column, as_of: dt.date | Column) -> Column:
    """Return the age in completed years from a birth date string, or null if the date is invalid."""
    return age_in_years(birth_date(birthday), as_of)


def age_to_band(years: Column, width: int = AGE_BAND_YEARS) -> Column:
    """Return the band label for an age, or the unknown label for null."""
    return band_label(floor_to_multiple(years, width), width)


def age_band(
    birthday: Column, as_of: dt.date | Column, width: int = AGE_BAND_YEARS
) -> Column:
    """Generalize a birth date string to an age band."""
    return age_to_band(age(birthday, as_of), width)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def _to_yyyymmdd(date: Column) -> Column:
    return year(date).cast("long") * 10_000 + month(date) * 100 + dayofmonth(date)
