import itertools
import statistics
import time
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, count, desc, floor, spark_partition_id, when

from tests.samples import make_dataframe
from tests.support import (
    get_executed_plan,
    sort_rows,
    collect_sorted_rows,
    get_shuffle_metrics,
)
from veilframe.operators import components
from veilframe.operators.boxes import sum_weights_within_tolerance
from veilframe.operators.groups import rows_in_small_groups, top_n_with_ties
from veilframe.operators.joins import (
    MAX_HOT_KEYS,
    join_summary,
    null_safe_join,
    salted_join,
)
from veilframe.operators.medians import lower_medians
from veilframe.operators.running import running_total
from veilframe.session import session_settings

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: half the rows have a null key, and each other key has two rows."""
    key = when(col("id") % 2 == 0, floor(col("id") / 4))
    return spark.range(0, 32_000, numPartitions=32).withColumn("key", key)


def test_join_summary_matches_left_join_for_hot_cold_and_unmatched_keys(spark):
    keys = [None] * 2500 + ["hot"] * 3000 + ["", "cold", "cold", "unknown"]
    df = make_dataframe(spark, enumerate(keys), "id int, key string")
    summary_df = df.groupBy("key").count().filter("key IS DISTINCT FROM 'unknown'")
    counts = Counter(keys[:-1])
    expected = [(row_id, key, counts.get(key)) for row_id, key in enumerate(keys)]
    with session_settings(spark, NO_BROADCAST_CONF):
        assert (
            collect_sorted_rows(join_summary(df, summary_df, ["key"], "count"))
            == expected
        )


def test_join_summary_distributes_hot_key_across_partitions(spark, skewed):
    with session_settings(spark, NO_BROADCAST_CONF):
        joined_df = join_summary(
            skewed, skewed.groupBy("key").count(), ["key"], "count"
        )
        by_partition = joined_df.withColumn("task", spark_partition_id()).groupBy(
            "task"
        )
        partition_sizes = [
            size for _, size in by_partition.agg(count("count")).collect()
        ]
    assert sum(partition_sizes) == 32_000
    assert max(partition_sizes) < 8_000


@pytest.mark.parametrize(("hot", "rare"), [(None, "rare"), ("hot", None)])
def test_join_summary_with_reread_matches_left_join_without_shuffling_hot_keys(
    spark, hot, rare
):
    # More keys tie on count than are broadcast; each must still take exactly one join path (broadcast or shuffle).
    keys = (
        [hot] * 3000
        + [str(n) for n in range(MAX_HOT_KEYS + 50)] * 2
        + [rare, "unknown"]
    )
    df = make_dataframe(spark, enumerate(keys), "id int, key string")
    counts = Counter(keys[:-1])
    summary_df = make_dataframe(spark, counts.items(), "key string, count long")
    expected = [(row_id, key, counts.get(key)) for row_id, key in enumerate(keys)]
    with session_settings(spark, NO_BROADCAST_CONF):
        joined_df = join_summary(df, summary_df, ["key"], "count", reread=True)
        assert collect_sorted_rows(joined_df) == expected
        assert sorted(get_shuffle_metrics(joined_df)) == [51 * 2 + 2, len(counts)]


def test_salted_join_distributes_hot_key_and_preserves_all_matches(spark, skewed):
    lookup_df = make_dataframe(
        spark, [(None, "a"), (None, "b"), (1, "c"), (-1, "d")], "key long, name string"
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        joined_df = salted_join(skewed, lookup_df, ["key"]).select(
            "id", "name", spark_partition_id()
        )
        result = collect_sorted_rows(joined_df)
    expected = [(n, name) for n in range(1, 32_000, 2) for name in "ab"] + [
        (4, "c"),
        (6, "c"),
    ]
    assert [row[:2] for row in result] == sorted(expected)
    assert (
        max(Counter(partition_id for *_, partition_id in result).values())
        < len(result) / 2
    )


def test_null_safe_join_supports_aqe_skew_join_optimization(spark, skewed):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        plan = get_executed_plan(
            null_safe_join(skewed, skewed.groupBy("key").count(), ["key"])
        )
    assert "skew=true" in plan


def test_top_n_with_ties_keeps_ties_and_leaves_rank_gaps(spark):
    df = make_dataframe(spark, [(9,), (7,), (7,), (7,), (5,)], "size int")
    assert collect_sorted_rows(top_n_with_ties(df, [], [desc("size")], 4)) == [
        (7, 2)
    ] * 3 + [(9, 1)]


def test_small_groups_keep_all_rows_and_large_groups_are_limited_before_shuffle(skewed):
    small_groups_df = rows_in_small_groups(skewed, ["key"], "id", max_size=2)
    assert [row_id for row_id, _ in collect_sorted_rows(small_groups_df)] == list(
        range(0, 32_000, 2)
    )
    assert "row_number(), 3, Partial" in get_executed_plan(small_groups_df)
    assert rows_in_small_groups(skewed, ["key"], "id", max_size=1).isEmpty()


def test_running_total_accumulates_across_partitions(spark):
    rng = Random(0)
    rows = sorted((rng.choice([0, 0, n]), n, rng.randrange(9)) for n in range(300))
    totals = itertools.accumulate(value for *_, value in rows)
    df = make_dataframe(
        spark, rng.sample(rows, len(rows)), "time int, id int, value bigint"
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        result = collect_sorted_rows(
            running_total(df, ["time", "id"], "value", "total")
        )
    assert result == [(*row, total) for row, total in zip(rows, totals)]


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_lower_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = Random(0)
    groups = {
        str(size): [rng.random() for _ in range(size)]
        for size in (1, 2, 3, 4, 999, 5000)
    }
    groups |= {None: [float(rng.randrange(3)) for _ in range(700)], "flat": [1.0] * 50}
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = make_dataframe(spark, rows, "key string, value double")
    expected = []
    for key, values in groups.items():
        median = statistics.median_low(values)
        expected.append(
            (key, len(values), median, sum(value <= median for value in values))
        )
    assert collect_sorted_rows(
        lower_medians(df, ["key"], "value", accuracy)
    ) == sort_rows(expected)
    sort_limited_df = lower_medians(df, ["key"], "value", accuracy, max_sorted_values=2)
    assert collect_sorted_rows(sort_limited_df) == sort_rows(expected)


@pytest.mark.parametrize("max_task_edges", [40, components.MAX_TASK_EDGES])
def test_connected_components_of_path_star_and_cycle_graphs(spark, max_task_edges):
    vertices = Random(0).sample(range(-1000, 1000), 500)
    path = vertices[:200]
    star = vertices[200:450]
    cycle = vertices[450:498]
    pair = vertices[498:]
    edges = [
        *itertools.pairwise(path),
        *((star[0], leaf) for leaf in star),
        *itertools.pairwise(cycle + cycle[:1]),
        *(pair, pair[::-1], pair),
    ]
    edges_df = make_dataframe(spark, edges, "src long, dst long")
    components_df = components.connected_components(edges_df, max_task_edges)
    expected_components = (path, star, cycle, pair)
    assert collect_sorted_rows(components_df) == sorted(
        (v, min(c), len(c)) for c in expected_components for v in c
    )


@pytest.mark.parametrize("n_points", [1, 2, 64, 333])
def test_sum_weights_within_tolerance_matches_brute_force(n_points):
    rng = np.random.default_rng(n_points)
    points = rng.integers(0, 30, (2, n_points)) / 10
    weights = rng.integers(1, 9, (n_points, 2))
    query_coords = np.sort(rng.integers(-5, 35, (2, 2, 200)) / 10, axis=1)
    is_near = (
        (np.abs(points[:, None, None] - query_coords[..., None]) <= 0.3)
        .any(axis=1)
        .all(axis=0)
    )
    assert (
        sum_weights_within_tolerance(points, weights, query_coords, 0.3)
        == is_near @ weights
    ).all()


def test_sum_weights_within_tolerance_avoids_quadratic_time_on_dense_points():
    points = np.random.default_rng(0).random((2, 200_000))
    start_time = time.process_time()
    totals = sum_weights_within_tolerance(
        points, np.ones((200_000, 1), int), points[:, None], 1.0
    )
    assert (totals == 200_000).all() and time.process_time() - start_time < 10
