"""Exact medians of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from veilframe.operators.joins import join_summary
from veilframe.workspace import materialize

# Each refinement pass splits the range into this many quantile intervals and keeps at most four.
_QUANTILE_STEPS = 1000


def lower_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    accuracy: int = 10_000,
    max_sorted_values: int = 1_000_000,
) -> DataFrame:
    """Return each group's ``size``, lower ``median`` and count of rows ``at_or_below`` the median.

    A quantile sketch first finds bounds that are guaranteed to contain the median, with at most
    ``6 / accuracy`` of the group between them. Further sketches narrow that range until it holds
    at most ``max_sorted_values``. A final pass counts each value in the range and puts all smaller
    values in one bucket. Values must be neither null nor NaN.
    """
    margin = 2 / accuracy
    quantiles = percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy)
    bounds = materialize(
        df.groupBy(*keys).agg(
            count("*").alias("size"),
            quantiles[0].alias("_low"),
            quantiles[1].alias("_high"),
        )
    )
    max_candidates = (bounds.agg(F.max("size")).first()[0] or 0) * 6 / accuracy
    while max_candidates > max_sorted_values:
        bounds = materialize(_narrow_median_bounds(df, bounds, keys, value_col))
        max_candidates *= 4 / _QUANTILE_STEPS

    candidate = when(col(value_col) >= col("_low"), col(value_col))
    counts = (
        join_summary(df, bounds, keys, "size")
        .filter(col(value_col) <= col("_high"))
        .groupBy(*keys, "size", candidate.alias("median"))
        .count()
    )
    window = Window.partitionBy(*keys).orderBy(asc_nulls_first("median"))
    return (
        counts.withColumn("at_or_below", F.sum("count").over(window))
        .filter(2 * col("at_or_below") >= col("size"))
        .groupBy(*keys, "size")
        .agg(F.min("median").alias("median"), F.min("at_or_below").alias("at_or_below"))
    )


def _narrow_median_bounds(
    df: DataFrame, bounds: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    candidate = when(col(value_col).between(col("_low"), col("_high")), col(value_col))
    probabilities = expr(
        f"array({', '.join(f'{step / _QUANTILE_STEPS}D' for step in range(_QUANTILE_STEPS + 1))})"
    )
    quantiles = percentile_approx(candidate, probabilities, 10 * _QUANTILE_STEPS)
    rank = ceil(col("size") / 2) - count_if(col(value_col) < col("_low"))
    step = rank / count(candidate) * _QUANTILE_STEPS
    return (
        join_summary(df, bounds, keys, "size")
        .groupBy(*keys, "size")
        .agg(
            quantiles[greatest(floor(step) - 1, lit(0))].alias("_low"),
            quantiles[least(ceil(step) + 1, lit(_QUANTILE_STEPS))].alias("_high"),
        )
    )
