"""Generalize age and location into data-dependent ranges by splitting groups at the median.

Implements the Mondrian algorithm of LeFevre, DeWitt and Ramakrishnan (ICDE 2006). Groups too large
for one task are split across the cluster, one level at a time. Once a group is small enough, a
single task performs all of its remaining splits.
"""

import itertools
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    struct,
    when,
)

from veilframe.operators.joins import join_summary
from veilframe.operators.medians import lower_medians
from veilframe.workspace import IterationState, materialize

AXES = ("age", "latitude", "longitude")
GROUP_KEY = ["country", "path"]

# A group of this size takes tens of megabytes and a few seconds in a single task.
MAX_TASK_RECORDS = 500_000

_GROUPS_SCHEMA = (
    "country string, path string, record_count bigint, min_age int, max_age int, "
    "min_latitude double, max_latitude double, min_longitude double, max_longitude double"
)


def median_split_groups(
    records: DataFrame, k: int = 10, max_task_records: int = MAX_TASK_RECORDS
) -> DataFrame:
    """Split each ``country`` into groups of at least ``k`` records and return their value ranges.

    Axes are tried in order, rotating the starting axis at each depth. The first lower-median split
    that leaves at least ``k`` records on both sides is used. ``path`` encodes the branches taken:
    0 for at or below the median, 1 for above. Countries with fewer than ``k`` records are omitted.
    """
    pending = records.select("country", lit("").alias("path"), *AXES)
    state = IterationState()
    small_dfs = []
    unsplittable_summaries = []
    for depth in itertools.count():
        pending = state.advance(pending)
        sizes = pending.groupBy(GROUP_KEY).agg(count("*").alias("size"))
        oversized = materialize(sizes.filter(col("size") > max_task_records))
        if oversized.isEmpty():
            small_dfs.append(pending)
            break
        large_df = join_summary(pending, oversized, GROUP_KEY, "size").filter(
            isnotnull("size")
        )
        splits = materialize(_choose_splits(large_df.drop("size"), depth, k))
        with_splits = join_summary(pending, splits, GROUP_KEY, "size")
        # Materialize the groups leaving the loop now, as the next iteration replaces this state.
        small_dfs.append(
            materialize(with_splits.filter(isnull("size")).select(pending.columns))
        )
        unsplittable = with_splits.filter(isnotnull("size") & isnull("cut"))
        unsplittable_summaries.append(materialize(_summarize_groups(unsplittable)))
        is_above = array(*AXES)[col("cut.axis")] > col("cut.median")
        pending = (
            with_splits.filter(isnotnull("cut"))
            .withColumn("path", concat("path", when(is_above, "1").otherwise("0")))
            .select(pending.columns)
        )

    def split_group(group: pa.Table) -> pa.Table:
        return _split_group_locally(group, k)

    leaves = (
        reduce(DataFrame.union, small_dfs)
        .groupBy(GROUP_KEY)
        .applyInArrow(split_group, _GROUPS_SCHEMA)
    )
    groups = reduce(DataFrame.unionByName, unsplittable_summaries, leaves)
    return groups.filter(col("record_count") >= k)


def _choose_splits(records: DataFrame, depth: int, k: int) -> DataFrame:
    """Return each group's ``size`` and split (``cut``), which is null if no axis can be split."""
    values = records.select(*GROUP_KEY, posexplode(array(*AXES)).alias("axis", "value"))
    is_allowed = col("size") - col("at_or_below") >= k
    priority = pmod(col("axis") - depth, lit(len(AXES))).alias("turn")
    return (
        lower_medians(values, [*GROUP_KEY, "axis"], "value")
        .groupBy(*GROUP_KEY, "size")
        .agg(F.min(when(is_allowed, struct(priority, "axis", "median"))).alias("cut"))
    )


def _summarize_groups(records: DataFrame) -> DataFrame:
    agg_funcs = {"min": F.min, "max": F.max}
    return records.groupBy(GROUP_KEY).agg(
        count("*").alias("record_count"),
        *(
            func(axis).alias(f"{name}_{axis}")
            for axis in AXES
            for name, func in agg_funcs.items()
        ),
    )


def _split_group_locally(group: pa.Table, k: int) -> pa.Table:
    """Finish splitting a group in memory, vectorized per depth, and summarize its partitions."""
    ranks = [np.unique(group[axis].to_numpy(), return_inverse=True)[1] for axis in AXES]
    paths = [group["path"][0].as_py()]
    part_ids = np.zeros(len(group), np.int64)
    for depth in itertools.count(len(paths[0])):
        first_axis = depth % len(AXES)
        is_split, is_above = _find_first_valid_splits(
            part_ids, ranks[first_axis:] + ranks[:first_axis], k
        )
        if not is_split.any():
            break
        part_ids += (np.cumsum(is_split) - is_split)[part_ids] + is_above
        suffixes = [("0", "1") if split else ("",) for split in is_split]
        paths = [
            path + branch
            for path, branches in zip(paths, suffixes)
            for branch in branches
        ]

    aggregations = [(axis, stat) for axis in AXES for stat in ("min", "max")]
    bounds = (
        group.append_column("part", pa.array(part_ids))
        .group_by("part")
        .aggregate(aggregations)
    )
    sorted_bounds = bounds.sort_by("part")
    return pa.table(
        {
            "country": pa.repeat(group["country"][0], len(paths)),
            "path": pa.array(paths, group["path"].type),
            "record_count": np.bincount(part_ids),
            **{
                f"{stat}_{axis}": sorted_bounds[f"{axis}_{stat}"]
                for axis, stat in aggregations
            },
        }
    )


def _find_first_valid_splits(
    part_ids: np.ndarray, ranks_by_axis: list[np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the splittable partitions and the records above their first valid split."""
    sizes = np.bincount(part_ids)
    median_indices = np.cumsum(sizes) - sizes + (sizes - 1) // 2
    is_split = np.zeros(len(sizes), bool)
    is_above = np.zeros(len(part_ids), bool)
    for ranks in ranks_by_axis:
        # Composite key that sorts by partition, then by value.
        sort_keys = part_ids * len(part_ids) + ranks
        above_median = sort_keys > np.sort(sort_keys)[median_indices][part_ids]
        # The lower side is never smaller, so only the upper side needs a size check.
        new_splits = ~is_split & (np.bincount(part_ids, above_median) >= k)
        is_split |= new_splits
        is_above |= above_median & new_splits[part_ids]
    return is_split, is_above
