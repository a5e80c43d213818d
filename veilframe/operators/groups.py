"""Top-N rows per group.

Each operator filters directly on a ranking function, so Spark also applies the limit before the
shuffle (for limits up to 1,000). Each task shuffles only its local top N, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group with a 1-based ``position``, truncating ties."""
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def top_n_with_ties(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return all rows with ``rank <= limit`` in their group. Ties share a rank and leave gaps."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("rank", rank).filter(col("rank") <= limit)
    return top_rows.withColumn("rank", col("rank").cast("long"))


def rows_in_small_groups(
    df: DataFrame, keys: Sequence[str], id_col: str, max_size: int
) -> DataFrame:
    """Return all rows of the groups that have at most ``max_size`` rows.

    Only ``max_size + 1`` rows per group are needed to detect an oversized group.
    """
    top_rows = top_n_per_group(df, keys, [id_col], max_size + 1)
    with_size = top_rows.withColumn(
        "_size", F.max("position").over(Window.partitionBy(*keys))
    )
    return with_size.filter(col("_size") <= max_size).select(*df.columns)
