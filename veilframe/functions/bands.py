"""Bucketing into half-open bands such as ``[30-40]`` (lower bound inclusive, upper exclusive)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_substr,
    when,
)

# Label for missing or unparseable values.
UNKNOWN_BAND = "[unknown]"

AGE_BAND_YEARS = 10

# At this magnitude and above, doubles lack the precision to determine a band reliably.
_MAX_BANDED_VALUE = 1e15

# Upper bound on ages derived from four-digit birth years.
_MAX_AGE = 10_000


def floor_to_multiple(value: Column, width: int) -> Column:
    """Round down to a multiple of ``width``, towards negative infinity."""
    return floor(floor(value) / width) * width


def band_label(lower_bound: Column, width: int) -> Column:
    """Return the label of the band starting at ``lower_bound``, or ``UNKNOWN_BAND`` for null."""
    parts = (
        "[",
        lower_bound.cast("string"),
        "-",
        (lower_bound + width).cast("string"),
        "]",
    )
    return coalesce(concat(*map(lit, parts)), lit(UNKNOWN_BAND))


def band(value: Column, width: int) -> Column:
    """Generalize a number to its band. Null, NaN and out-of-range values map to ``UNKNOWN_BAND``."""
    valid_value = when(F.abs(value.cast("double")) < _MAX_BANDED_VALUE, value)
    return band_label(floor_to_multiple(valid_value, width), width)


def band_labels(start: int, count: int, width: int = AGE_BAND_YEARS) -> list[str]:
    """Return the labels of ``count`` consecutive bands."""
    return [
        f"[{lower}-{lower + width}]"
        for lower in range(start, start + count * width, width)
    ]


# Bands covering realistic human ages, plus the unknown band.
COMMON_AGE_BANDS = (*band_labels(0, 13), UNKNOWN_BAND)


def band_lower_bound(label: Column) -> Column:
    """Extract the lower bound of a non-negative band of any width, or null for other strings."""
    return regexp_extract(label, r"\A\[([0-9]{1,4})-[0-9]{1,4}\]\z", 1).try_cast("int")


def is_age_band(label: Column) -> Column:
    """Check whether the label is an age band that de-identification can produce. Null for null input."""
    lower_bound = regexp_substr(label, lit("-?[0-9]{1,5}")).cast("int")
    clamped = greatest(lit(-_MAX_AGE), least(lower_bound, lit(_MAX_AGE)))
    expected_label = band_label(
        floor_to_multiple(clamped, AGE_BAND_YEARS), AGE_BAND_YEARS
    )
    return label.isin(*COMMON_AGE_BANDS) | (label == expected_label)
