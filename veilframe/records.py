"""Common filters for raw person records. Rows with the same ``record_id`` are duplicates."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from veilframe.functions.dates import birth_date
from veilframe.functions.geo import is_valid_coordinate


def filter_people(
    raw: DataFrame, gender: str = "", birthday_start: dt.date | None = None
) -> DataFrame:
    """Apply the API's gender and birthday filters to raw records. An empty gender matches all."""
    if gender:
        raw = raw.filter(col("gender") == gender)
    if birthday_start is not None:
        raw = raw.filter(birth_date(col("birthday")) >= birthday_start)
    return raw


def filter_has_address(raw: DataFrame) -> DataFrame:
    """Return records with a non-null address, which de-identification requires."""
    return raw.filter(col("address").isNotNull())


def filter_valid_location(raw: DataFrame) -> DataFrame:
    """Return records whose address has a valid latitude and longitude."""
    return raw.filter(
        is_valid_coordinate(col("address.latitude"), col("address.longitude"))
    )


def deduplicate_records(raw: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``record_id`` and the given columns, dropping redelivered duplicates.

    Duplicates match in every column, so a plain ``distinct`` is enough. It shuffles only the
    selected columns and deduplicates within each task before the shuffle.
    """
    return raw.select("record_id", *columns).distinct()
