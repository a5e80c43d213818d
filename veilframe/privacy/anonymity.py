"""K-anonymity, l-diversity and t-closeness metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    inline,
    isnotnull,
    lit,
    replace,
    struct,
    substring_index,
    when,
)

from veilframe.functions.counts import total_of
from veilframe.operators.joins import join_summary
from veilframe.operators.shares import count_users, grand_total, group_totals
from veilframe.workspace import materialize

# Default k for k-anonymity: the minimum size of an anonymous group.
MIN_GROUP_SIZE = 5

# Publicly known attributes that can be used to re-identify a person.
QUASI_IDENTIFIERS = ("country", "city", "gender", "age_group")

# Cumulative attribute sets: each entry adds its columns to those of the previous entries.
INCREMENTAL_ATTRIBUTES = {
    "country": ("country", "gender", "birthday"),
    "city": ("city",),
    "provider": ("email",),
    "location": ("latitude", "longitude"),
}


def k_anonymity_profile(
    persons: DataFrame,
    attribute_sets: Mapping[str, Sequence[str]] = INCREMENTAL_ATTRIBUTES,
    k: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return group size statistics and the row count in groups below ``k`` per attribute set.

    Rows are grouped once by all columns. Each coarser grouping is rolled up from the previous one
    and carries its statistics forward, so every shuffle is smaller than the last. Group keys are
    never returned, so string columns are concatenated into one composite key. That is cheaper to
    shuffle and store than several short strings, each with its own offset and padding.
    """
    size = col("user_count")
    statistics = {
        "group_count": (lit(1), total_of),
        "smallest_group": (size, F.min),
        "largest_group": (size, F.max),
        "unique_rows": (when(size == 1, size), total_of),
        "rows_below_k": (when(size < k, size), total_of),
    }
    keys = [column for columns in attribute_sets.values() for column in columns]
    string_cols = {column for column, dtype in persons.dtypes if dtype == "string"}
    label = _label([key for key in keys if key in string_cols]).alias("_label")
    groups = count_users(
        persons, label, *(key for key in keys if key not in string_cols)
    )
    agg_exprs = [F.sum(size).alias("user_count")]
    for name, columns in reversed(attribute_sets.items()):
        keys = keys[: -len(columns)]
        other_keys = [key for key in keys if key not in string_cols]
        label = substring_index("_label", "|", len(keys) - len(other_keys)).alias(
            "_label"
        )
        stat_cols = {f"{name}_{stat}": value for stat, (value, _) in statistics.items()}
        agg_exprs += [
            agg_func(col(f"{name}_{stat}")).alias(f"{name}_{stat}")
            for stat, (_, agg_func) in statistics.items()
        ]
        groups = (
            groups.withColumns(stat_cols)
            .groupBy([label, *other_keys] if keys else [])
            .agg(*agg_exprs)
        )
    profiles = [
        struct(
            lit(name).alias("attribute_set"),
            *(col(f"{name}_{stat}").alias(stat) for stat in statistics),
        )
        for name in attribute_sets
    ]
    return groups.select(inline(array(*profiles)))


def provider_disclosure(persons: DataFrame, k: int = MIN_GROUP_SIZE) -> DataFrame:
    """Measure email provider disclosure for each group of at least ``k`` rows.

    ``providers`` is the group's l-diversity. ``distance`` is its t-closeness: the total variation
    distance between the provider distributions of the group and the whole table.
    """
    group_keys = list(QUASI_IDENTIFIERS)
    user_count = col("user_count")
    counts = materialize(
        count_users(
            persons.withColumnRenamed("birthday", "age_group"), *group_keys, "email"
        )
    )
    large_groups = materialize(
        group_totals(counts, group_keys, "group_size").filter(col("group_size") >= k)
    )
    provider_totals = materialize(group_totals(counts, ["email"], "email_users"))
    # Join on the group keys last so each group's rows are co-located for the final aggregation.
    # Both summaries grow with the table, so only their hot keys are broadcast.
    with_totals = join_summary(
        counts, provider_totals, ["email"], "email_users", reread=True, merge=True
    )
    with_sizes = join_summary(
        with_totals, large_groups, group_keys, "group_size", merge=True
    )
    total_users = grand_total(
        provider_totals.withColumnRenamed("email_users", "user_count")
    )
    # Both distributions sum to 1, so summing the positive differences is enough. Only providers
    # present in the group can have one, so no cross join with the other providers is needed.
    share_diff = user_count / col("group_size") - col("email_users") / col("all_users")
    return (
        with_sizes.filter(isnotnull("group_size"))
        .withColumn("all_users", total_users)
        .groupBy(*group_keys)
        .agg(
            F.sum(user_count).alias("user_count"),
            count("*").alias("providers"),
            (F.max(user_count) / F.sum(user_count)).alias("top_share"),
            F.sum(greatest(share_diff, lit(0.0))).alias("distance"),
        )
    )


def _label(columns: Sequence[str]) -> Column:
    """Concatenate string columns into a collision-free, ``|``-delimited composite key.

    ``%`` and ``|`` within values are percent-encoded, so a bare ``%`` can represent null.
    """

    def escape(column: str) -> Column:
        text = replace(column, lit("%"), lit("%25"))
        return coalesce(replace(text, lit("|"), lit("%7C")), lit("%"))

    return concat_ws("|", *map(escape, columns))
