"""Search for minimal generalizations that satisfy k-anonymity within a suppression limit."""

import datetime as dt
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    exists,
    explode,
    inline,
    lit,
    struct,
    when,
)

from veilframe.functions.bands import floor_to_multiple
from veilframe.functions.contacts import email_provider
from veilframe.functions.counts import total_of
from veilframe.functions.dates import age
from veilframe.operators.joins import join_summary
from veilframe.operators.shares import count_users, group_totals
from veilframe.privacy.anonymity import MIN_GROUP_SIZE
from veilframe.records import deduplicate_records, filter_has_address
from veilframe.workspace import materialize

# One attribute's column replacements at each generalization level. None suppresses the column.
Hierarchy = list[dict[str, Column | None]]


def find_minimal_generalizations(
    raw: DataFrame,
    countries: DataFrame,
    as_of: dt.date,
    k: int = MIN_GROUP_SIZE,
    max_suppressed_percent: int = 5,
) -> DataFrame:
    """Return the minimal safe combinations of generalization levels.

    A combination is safe if at most ``max_suppressed_percent`` of records are in groups smaller
    than ``k``, and minimal if no other safe combination is at least as fine in every attribute.
    """
    level_cols = list(_build_hierarchies())
    scores = score_generalizations(raw, countries, as_of, k)
    safe = scores.filter(
        col("suppressed") * 100 <= col("records") * max_suppressed_percent
    )

    def is_minimal(candidate: Column) -> Column:
        def is_finer(other: Column) -> Column:
            return reduce(
                and_,
                (other[name] <= candidate[name] for name in level_cols),
                other != candidate,
            )

        return ~exists("safe", is_finer)

    # There are only 80 combinations regardless of data size, so they fit in one row.
    candidates = collect_list(struct(*level_cols, "group_count", "suppressed"))
    return safe.agg(candidates.alias("safe")).select(
        inline(F.filter("safe", is_minimal))
    )


def score_generalizations(
    raw: DataFrame, countries: DataFrame, as_of: dt.date, k: int
) -> DataFrame:
    """Count groups of at least ``k`` and suppressed records for every combination of levels.

    Attributes are generalized one at a time and counts are re-aggregated after each, so the cost
    scales with the number of groups rather than with records times combinations.
    """
    hierarchies = _build_hierarchies()
    groups = _count_finest_groups(raw, countries, as_of, k)
    for level_col in ("provider_level", "place_level", "age_level", "gender_level"):
        groups = _generalize(groups, level_col, hierarchies[level_col])

    user_count = col("user_count")
    is_anonymous = (user_count >= k) & col("rare_provider").isNull()
    scores = groups.groupBy(*hierarchies).agg(
        count_if(is_anonymous).alias("group_count"),
        total_of(user_count, ~is_anonymous).alias("suppressed"),
        F.sum(user_count).alias("records"),
    )
    combinations = [
        list(levels)
        for levels in product(*(range(len(h)) for h in hierarchies.values()))
    ]
    combinations_df = raw.sparkSession.range(1).select(
        explode(lit(combinations)).alias("levels")
    )
    level_cols = [col("levels")[i].alias(name) for i, name in enumerate(hierarchies)]
    return (
        combinations_df.select(level_cols)
        .join(scores, list(hierarchies), "left")
        .fillna(0)
    )


def _build_hierarchies() -> dict[str, Hierarchy]:
    location_cols = ("city", "country", "world_region")
    age_levels = [
        {"age": floor_to_multiple(col("age"), width)} for width in (1, 5, 10, 20)
    ]
    return {
        "place_level": [
            dict.fromkeys(location_cols[:level])
            for level in range(len(location_cols) + 1)
        ],
        "age_level": [*age_levels, {"age": None}],
        "gender_level": [{}, {"gender": None}],
        "provider_level": [{}, {"provider": None, "rare_provider": None}],
    }


def _count_finest_groups(
    raw: DataFrame, countries: DataFrame, as_of: dt.date, k: int
) -> DataFrame:
    records = deduplicate_records(
        filter_has_address(raw),
        "address.country",
        "address.city",
        "gender",
        age(col("birthday"), as_of).alias("age"),
        email_provider(col("email")).alias("provider"),
    )
    groups = materialize(count_users(records, *records.columns[1:]))
    # A provider with fewer than k records overall cannot form a group of k unless it is suppressed.
    # Replacing its name with a flag gives the same scores and drops the long tail from later steps.
    common_providers = group_totals(groups, ["provider"], "total").filter(
        col("total") >= k
    )
    is_rare = col("total").isNull()
    regions = countries.groupBy("country").agg(
        F.min("world_region").alias("world_region")
    )
    return (
        join_summary(groups, common_providers, ["provider"], "total")
        .withColumn("rare_provider", when(is_rare, True))
        .withColumn("provider", when(~is_rare, col("provider")))
        .drop("total")
        .join(regions, "country", "left")
    )


def _generalize(groups: DataFrame, level_col: str, hierarchy: Hierarchy) -> DataFrame:
    """Expand groups to every level of one attribute's hierarchy and re-aggregate the counts."""
    exprs = {}
    for level, replacements in enumerate(hierarchy):
        for name, value in replacements.items():
            fallback = exprs.get(name, col(name))
            exprs[name] = when(col(level_col) == level, value).otherwise(fallback)
    exploded = groups.withColumn(level_col, explode(lit(list(range(len(hierarchy))))))
    keys = [name for name in exploded.columns if name != "user_count"]
    return group_totals(exploded.withColumns(exprs), keys, "user_count")
