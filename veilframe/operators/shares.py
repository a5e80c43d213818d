"""Counts and percentages per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from veilframe.functions.counts import percentage


def count_users(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return ``user_count`` per group. Null keys form their own group."""
    return df.groupBy(*keys).agg(count("*").alias("user_count"))


def grand_total(counts: DataFrame) -> Column:
    """Return the sum of ``user_count`` as a scalar subquery."""
    return counts.agg(F.sum("user_count")).scalar()


def group_totals(counts: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Sum ``user_count`` over the coarser grouping given by ``keys``."""
    return counts.groupBy(*keys).agg(F.sum("user_count").alias(name))


def share_of_total(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return each group's ``user_count`` and its ``percentage`` of all rows."""
    counts = count_users(df, *keys)
    return counts.withColumn(
        "percentage", percentage(col("user_count"), grand_total(counts))
    )


def share_within_group(
    df: DataFrame, parent_col: str, *keys: Column | str
) -> DataFrame:
    """Return each subgroup's ``user_count`` and share of its parent as ``<parent_col>_percentage``.

    Rows with a null parent are counted but have no parent total to take a percentage of. The
    totals require a second scan of just the parent column, which lets a filter on that column be
    pushed down to both scans.
    """
    counts = count_users(df, parent_col, *keys)
    totals = df.groupBy(parent_col).agg(count("*").alias("_total"))
    share = percentage(col("user_count"), col("_total")).alias(
        f"{parent_col}_percentage"
    )
    return counts.join(totals, parent_col, "left").select(*counts.columns, share)
