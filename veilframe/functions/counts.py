"""Arithmetic on counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total`` to two decimals, or null if ``total`` is zero.

    The double is scaled before rounding half up. ``round(x, 2)`` uses the decimal representation
    instead and differs in the last digit for about one in a thousand input pairs.
    """
    return F.round(try_divide(count * 100.0, total) * 100) / 100


def total_of(count: Column, where: Column | None = None) -> Column:
    """Sum ``count`` over the rows matching the optional condition, returning 0 if there are none."""
    filtered_count = count if where is None else when(where, count)
    return coalesce(F.sum(filtered_count), lit(0))
