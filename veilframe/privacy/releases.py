"""Disclosure control for published tables: suppression, small-count pooling and Laplace noise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when, zeroifnull

from veilframe.anonymize.sensitivity import MASK
from veilframe.functions.bands import COMMON_AGE_BANDS
from veilframe.functions.counts import total_of
from veilframe.functions.keyed import keyed_laplace, new_secret
from veilframe.operators.joins import join_summary, null_safe_join
from veilframe.operators.shares import count_users, group_totals
from veilframe.privacy.anonymity import MIN_GROUP_SIZE, QUASI_IDENTIFIERS
from veilframe.schemas import DOUBLE, STRING, struct_of
from veilframe.session import redact_keys
from veilframe.sources.tables import Table
from veilframe.workspace import materialize

# Columns are masked in this order until a group is large enough.
SUPPRESSION_ORDER = ("city", "gender", "age_group")

# Release level for rows whose group is still too small after masking all of those columns.
WITHHELD_LEVEL = len(SUPPRESSION_ORDER) + 1

NOISY_COUNTS_SCHEMA = struct_of(country=STRING, age_group=STRING, noisy_count=DOUBLE)


def suppress_small_groups(
    persons: DataFrame, k: int = MIN_GROUP_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Mask quasi-identifiers in small groups until each group has at least ``k`` rows.

    Returns the publishable rows, with their provider and without coordinates, and the size of each
    resulting group. ``release_level`` is the number of masked columns. Withheld rows appear in the
    group sizes as a single group with all columns masked.
    """
    keys = list(QUASI_IDENTIFIERS)
    renamed = persons.withColumnsRenamed(
        {"birthday": "age_group", "email": "email_provider"}
    )
    records = renamed.select(*keys, "email_provider")
    levels = materialize(
        _with_release_level(materialize(count_users(records, *keys)), keys, 0, k)
    )

    level = col("release_level")
    masked_cols = {
        name: when(level >= min_level, MASK).otherwise(col(name))
        for min_level, name in enumerate((*SUPPRESSION_ORDER, "country"), start=1)
    }
    released = (
        join_summary(records, levels, keys, "user_count")
        .filter(level < WITHHELD_LEVEL)
        .withColumns(masked_cols)
        .select(level, *records.columns)
    )
    groups = group_totals(
        levels.withColumns(masked_cols), ["release_level", *keys], "user_count"
    )
    return released, groups


def pool_small_counts(persons: DataFrame, k: int = MIN_GROUP_SIZE) -> DataFrame:
    """Count users per country and provider, pooling all counts below ``k``.

    A pool that is itself too small could be derived from the country total, so the smallest
    remaining provider is merged into it. Countries with fewer than ``k`` users are omitted.
    """
    user_count = col("user_count")
    provider = col("email_provider")
    # Pool small counts right after aggregation to remove the long tail of providers.
    counts = (
        count_users(persons, "country", col("email").alias("email_provider"))
        .withColumns(
            {
                "pooled": user_count < k,
                "email_provider": when(user_count >= k, provider),
            }
        )
        .transform(group_totals, ["country", "pooled", "email_provider"], "user_count")
    )
    cells = materialize(counts)
    sort_key = struct(user_count, provider.isNull().alias("unnamed"), provider)
    undersized_pools = (
        cells.groupBy("country")
        .agg(
            total_of(user_count, col("pooled")).alias("pool"),
            F.min(when(~col("pooled"), sort_key)).alias("smallest"),
        )
        .filter(col("pool").between(1, k - 1))
    )
    is_pooled = col("pooled") | sort_key.eqNullSafe(col("smallest"))
    return (
        null_safe_join(cells, undersized_pools, ["country"], "left")
        .withColumns(
            {"pooled": is_pooled, "email_provider": when(~is_pooled, provider)}
        )
        .transform(group_totals, ["country", "pooled", "email_provider"], "user_count")
        .filter(user_count >= k)
    )


def noisy_counts(
    persons: DataFrame,
    countries: DataFrame,
    provider: str,
    seed: str,
    epsilon: float = 1.0,
) -> DataFrame:
    """Count the provider's users per known country and age band, with Laplace noise.

    The noise scale is ``1 / epsilon``. Empty cells are included so that the presence of a row
    leaks nothing about individuals.
    """
    cell_keys = ["country", "age_group"]
    cells = countries.select("country").distinct()
    cells = cells.withColumn("age_group", explode(lit(list(COMMON_AGE_BANDS))))
    users = persons.filter(col("email") == provider).withColumnRenamed(
        "birthday", "age_group"
    )
    noise = keyed_laplace(seed, 1 / epsilon, *map(col, cell_keys))
    return cells.join(count_users(users, *cell_keys), cell_keys, "left").select(
        *cell_keys, (zeroifnull("user_count") + noise).alias("noisy_count")
    )


def release_noisy_counts(
    persons: DataFrame,
    countries: DataFrame,
    provider: str,
    path: str,
    epsilon: float = 1.0,
) -> DataFrame:
    """Write noisy counts to ``path`` unless a release already exists, and return the stored one.

    Repeated releases could be averaged to recover the true counts, so only one is ever written
    and its seed is discarded.
    """
    release = Table(persons.sparkSession, path, NOISY_COUNTS_SCHEMA)
    with redact_keys(persons.sparkSession):
        release.append(
            noisy_counts(persons, countries, provider, new_secret(), epsilon), "release"
        )
    return release.read()


def _with_release_level(
    groups: DataFrame, keys: Sequence[str], level: int, k: int
) -> DataFrame:
    """Recursively compute each group's ``release_level``, starting from ``level``."""
    is_large = col("user_count") >= k
    if level == len(SUPPRESSION_ORDER):
        return groups.withColumn(
            "release_level", when(is_large, level).otherwise(WITHHELD_LEVEL)
        )
    parent_keys = [key for key in keys if key != SUPPRESSION_ORDER[level]]
    parent_groups = group_totals(groups.filter(~is_large), parent_keys, "user_count")
    parent_levels = _with_release_level(parent_groups, parent_keys, level + 1, k).drop(
        "user_count"
    )
    return null_safe_join(groups, parent_levels, parent_keys, "left").withColumn(
        "release_level", when(is_large, level).otherwise(col("release_level"))
    )
