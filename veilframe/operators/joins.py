"""Skew-resistant equi-joins. All joins are null-safe: null keys match each other."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

# Any key outside the 1,000 most frequent accounts for less than 0.1% of all rows.
MAX_HOT_KEYS = 1000

# A key with at most this many rows cannot overload a task, regardless of its share of the data.
ROWS_PER_SALT = 2000

MAX_SALTS = 10_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns.

    Spark broadcasts a side that is small enough. Otherwise null-safe keys force a dedicated
    shuffle on each side, which lets adaptive query execution split skewed partitions.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    count_col: str,
    *,
    reread: bool = False,
    merge: bool = False,
) -> DataFrame:
    """Left-join a summary of any size without shuffling a hot key's rows to a single task.

    ``summary`` has one row per key, with that key's row count in ``count_col``. Up to
    ``MAX_HOT_KEYS`` hot keys use a broadcast join. Their rows are then salted, so they pass
    through the shuffle join for the remaining keys unmatched and spread across partitions.
    The summary is read twice, so materialize it if it is expensive to compute.

    With ``reread``, ``df`` is also read twice and hot-key rows skip the shuffle. This is worthwhile
    for materialized input dominated by a few keys. With ``merge``, the remaining keys always use
    a sort-merge join, even if the summary looks small enough to broadcast.
    """
    full_summary = summary.hint("merge") if merge else summary
    if reread:
        hot_summary = broadcast(_get_hot_keys(summary, keys, count_col, above=0))
        cold_rows = null_safe_join(
            null_safe_join(df, hot_summary, keys, "anti"), full_summary, keys, "left"
        )
        return null_safe_join(df, hot_summary, keys).unionByName(cold_rows)
    value_cols = [name for name in summary.columns if name not in keys]
    hot_keys = _get_hot_keys(summary, keys, count_col).select(
        *keys, struct(*value_cols).alias("_hot")
    )
    no_salt = lit(-1)
    unsalted_summary = full_summary.select(
        xxhash64(*keys, no_salt).alias("_route"),
        *keys,
        struct(*value_cols).alias("_other"),
    )
    # Salting by partition ID spreads even identical rows and is stable across task retries.
    salt = when(col("_hot").isNotNull(), spark_partition_id()).otherwise(no_salt)
    salted = null_safe_join(df, broadcast(hot_keys), keys, "left").withColumn(
        "_route", xxhash64(*keys, salt)
    )
    summary_values = coalesce("_hot", "_other")
    return null_safe_join(salted, unsalted_summary, ["_route", *keys], "left").select(
        *df.columns, *(summary_values[name].alias(name) for name in value_cols)
    )


def salted_join(
    skewed_df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join a skewed DataFrame with one that has few rows per key, salting the hot keys.

    The rows of ``skewed_df`` must be distinct. A hot key's rows are hashed into a number of salt
    buckets based on its row count, and its rows in ``other_df`` are replicated for each bucket.
    ``skewed_df`` is read twice, and the join keys must have the same types on both sides.
    """
    key_counts = skewed_df.groupBy(*keys).agg(count("*").alias("_size"))
    salts_needed = least(ceil(col("_size") / ROWS_PER_SALT), lit(MAX_SALTS))
    hot_keys = broadcast(
        _get_hot_keys(key_counts, keys, "_size").select(
            *keys, salts_needed.alias("_salts")
        )
    )

    def add_salted_key(df: DataFrame, salt: Column) -> DataFrame:
        with_salt = null_safe_join(df, hot_keys, keys, "left").withColumn("_salt", salt)
        return with_salt.select(*df.columns, xxhash64(*keys, "_salt").alias("_route"))

    num_salts = coalesce("_salts", lit(1))
    salted = add_salted_key(skewed_df, pmod(xxhash64(*skewed_df.columns), num_salts))
    replicated = add_salted_key(other_df, explode(sequence(lit(0), num_salts - 1)))
    return null_safe_join(salted, replicated, ["_route", *keys]).drop("_route")


def _get_hot_keys(
    summary: DataFrame, keys: Sequence[str], count_col: str, above: int = ROWS_PER_SALT
) -> DataFrame:
    """Return a deterministic set of hot keys that is small enough to broadcast."""
    candidates = summary.filter(col(count_col) > above)
    return candidates.orderBy(desc(count_col), *keys).limit(MAX_HOT_KEYS)
