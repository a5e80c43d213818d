"""Geographic user segmentation with spherical k-means.

Centres are initialized from counts on a one-degree grid, which has at most about 65,000 cells
regardless of input size. They are then refined until convergence by iterating over the distinct
points, weighted by user count. The persons table is scanned once.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    floor,
    lit,
    max_by,
)

from veilframe.functions.geo import (
    AXES,
    is_valid_coordinate,
    squared_distance,
    to_unit_vector,
)
from veilframe.workspace import materialize

Centre = tuple[float, float]

_NUM_INIT_RUNS = 8
_INIT_ITERATIONS = 30

# Squared distances below this are floating-point error, e.g. between points at the same pole.
_SQUARED_DISTANCE_EPSILON = 1e-24


def cluster_locations(
    persons: DataFrame, provider: str, k: int = 20, tolerance: float = 0.001
) -> DataFrame:
    """Return ``k`` cluster centres, numbered from south to north, with their user counts.

    Returns fewer only if there are fewer than ``k`` distinct points. Converges when another
    iteration would reduce the sum of squared distances by at most the fraction ``tolerance``.
    """
    latitude = col("latitude").cast("double")
    longitude = col("longitude").cast("double")
    points = materialize(
        persons.filter(is_valid_coordinate(latitude, longitude))
        .groupBy("latitude", "longitude")
        .agg(
            count("*").alias("user_count"),
            count_if(col("email") == provider).alias("provider_users"),
        )
        .withColumns(to_unit_vector(latitude, longitude))
    )
    centres = _init_centres(points, k)
    while centres:
        new_centres = _update_centres(points, centres, k, tolerance)
        if new_centres is None:
            break
        centres = new_centres

    centre_array = lit([list(centre) for centre in centres]).cast(
        "array<array<double>>"
    )
    coordinates = centre_array[col("cluster")]
    return (
        _assign_clusters(points, centres)
        .groupBy("cluster")
        .agg(*(F.sum(name).alias(name) for name in ("user_count", "provider_users")))
        .select(
            (col("cluster") + 1).alias("cluster_no"),
            coordinates[0].alias("latitude"),
            coordinates[1].alias("longitude"),
            "user_count",
            "provider_users",
        )
    )


def _assign_clusters(points: DataFrame, centres: list[Centre]) -> DataFrame:
    """Add the nearest centre's index and squared distance. Ties go to the lowest index."""
    point = [col(axis) for axis in AXES]
    costs = array(
        *(
            squared_distance(point, _centre_to_vector(centre).tolist())
            for centre in centres
        )
    )
    return (
        points.withColumn("costs", costs.cast("array<double>"))
        .withColumn("cost", array_min("costs"))
        .withColumn("cluster", array_position("costs", col("cost")).cast("int") - 1)
    )


def _update_centres(
    points: DataFrame, centres: list[Centre], k: int, tolerance: float
) -> list[Centre] | None:
    """Run one k-means iteration. Return the updated centres, or None on convergence."""
    clusters = (
        _assign_clusters(points, centres)
        .groupBy("cluster")
        .agg(
            array(*map(_user_weighted_sum, AXES)).alias("pull"),
            _user_weighted_sum("cost").alias("cost"),
            F.max("cost").alias("worst_cost"),
            array(*(max_by(axis, "cost") for axis in AXES)).alias("worst_point"),
        )
        .collect()
    )
    # Reseed missing or empty clusters from the farthest points of the highest-cost clusters.
    splittable = [
        cluster
        for cluster in clusters
        if cluster.worst_cost > _SQUARED_DISTANCE_EPSILON
    ]
    to_split = sorted(splittable, key=lambda cluster: -cluster.cost)[
        : k - len(clusters)
    ]
    gain = sum(
        _cost_reduction(cluster, centres[cluster.cluster]) for cluster in splittable
    )
    has_converged = gain <= tolerance * sum(cluster.cost for cluster in clusters)
    if has_converged and not to_split and len(clusters) == len(centres):
        return None
    # Keep a centre that coincides with its only point; rounding error could prevent convergence.
    updated = [
        _vector_to_centre(c.pull) if c in splittable else centres[c.cluster]
        for c in clusters
    ]
    return sorted(
        {*updated, *(_vector_to_centre(cluster.worst_point) for cluster in to_split)}
    )


def _user_weighted_sum(column: str) -> Column:
    return F.sum(col(column) * col("user_count"))


def _cost_reduction(cluster: Row, centre: Centre) -> float:
    """Return the cost reduction from moving a cluster's centre to its mean direction."""
    shift = _centre_to_vector(_vector_to_centre(cluster.pull)) - _centre_to_vector(
        centre
    )
    return math.hypot(*cluster.pull) * float(shift @ shift)


def _init_centres(points: DataFrame, k: int) -> list[Centre]:
    cells = (
        points.groupBy(floor("latitude"), floor("longitude"))
        .agg(array(*map(_user_weighted_sum, AXES)).alias("pull"))
        .collect()
    )
    if not cells:
        return []
    cell_sums = np.array([cell.pull for cell in sorted(cells)])
    rng = np.random.default_rng(0)
    candidates = [_cluster_cells(cell_sums, k, rng) for _ in range(_NUM_INIT_RUNS)]
    best = max(
        candidates, key=lambda centres: (cell_sums @ centres.T).max(axis=1).sum()
    )
    return sorted({_vector_to_centre(vector) for vector in best})


def _cluster_cells(
    cell_sums: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ and Lloyd's algorithm on cells, each given as a sum of unit vectors."""
    weights = np.linalg.norm(cell_sums, axis=1)
    cells = cell_sums / weights[:, None]
    seed_indices, costs = [], 4 * weights
    while len(seed_indices) < k and costs.sum() > 0:
        candidates = rng.choice(len(cells), size=_NUM_INIT_RUNS, p=costs / costs.sum())
        new_costs = np.minimum(
            costs, np.clip(2 - 2 * cells[candidates] @ cells.T, 0, 4) * weights
        )
        best = new_costs.sum(axis=1).argmin()
        seed_indices.append(candidates[best])
        costs = new_costs[best]

    centres = cells[seed_indices]
    for _ in range(_INIT_ITERATIONS):
        nearest = (cells @ centres.T).argmax(axis=1)
        sums = np.stack(
            [np.bincount(nearest, axis, len(centres)) for axis in cell_sums.T], axis=1
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.divide(sums, norms, out=centres, where=norms > 0)
    return centres


def _centre_to_vector(centre: Centre) -> np.ndarray:
    lat, lon = np.radians(centre)
    return np.array([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def _vector_to_centre(vector: Sequence[float]) -> Centre:
    x, y, z = vector
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))
