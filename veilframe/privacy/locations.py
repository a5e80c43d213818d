"""Location privacy: jitter displacement, isolated location detection and spatial cloaking."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    cos,
    count,
    count_if,
    explode,
    floor,
    hypot,
    least,
    lit,
    radians,
    shiftleft,
    shiftright,
    when,
)

from veilframe.functions.geo import AXES, chord_length, squared_distance, to_unit_vector
from veilframe.functions.jitter import RADIUS_KM, jitter_step_count
from veilframe.operators.groups import rows_in_small_groups
from veilframe.operators.joins import join_summary, salted_join
from veilframe.privacy.anonymity import MIN_GROUP_SIZE
from veilframe.workspace import materialize

# Prevents rounding errors from flagging a displacement of exactly the radius as exceeding it.
_RADIUS_TOLERANCE_KM = 0.001

# Number of grid levels processed per shuffle, in groups of at most 4**7 cells.
_LEVELS_PER_SHUFFLE = 8


def jitter_displacement(locations: DataFrame, radius_km: int = RADIUS_KM) -> DataFrame:
    """Summarize how far step jitter displaces records from their true location, per ``country``."""
    lat_steps, lon_steps = (
        jitter_step_count(col(axis), radius_km) for axis in ("latitude", "longitude")
    )
    # A longitude step covers less distance closer to the poles.
    distance_km = radius_km * hypot(lat_steps, lon_steps * cos(radians("latitude")))
    return (
        locations.select("country", distance_km.alias("km"))
        .groupBy("country")
        .agg(
            count("*").alias("record_count"),
            count_if(col("km") == 0).alias("unmoved"),
            count_if(col("km") > radius_km + _RADIUS_TOLERANCE_KM).alias(
                "beyond_radius"
            ),
            avg("km").alias("mean_km"),
            F.max("km").alias("max_km"),
        )
    )


def find_isolated_locations(
    locations: DataFrame, radius_km: float = RADIUS_KM, k: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return records with fewer than ``k - 1`` others within the radius, counted in ``neighbours``.

    Space is divided into cubes small enough that any two points in a cube are neighbours. Records
    in a cube with at least ``k`` records are ruled out without comparisons, however dense it is.
    Only the remaining records need a neighbour search, and a bounded number of them can lie near
    any point, so the number of comparisons grows linearly with the data.
    """
    locations = materialize(locations)
    chord_radius = chord_length(radius_km)
    cube_side = 0.999 * chord_radius / math.sqrt(3)
    # A record's search radius overlaps at most two blocks per axis.
    block_side = 2.002 * chord_radius
    position = to_unit_vector(col("latitude"), col("longitude"))

    cube_cols = {f"cube_{axis}": floor(col(axis) / cube_side) for axis in AXES}
    records = locations.withColumns(position).withColumns(cube_cols)
    candidates = rows_in_small_groups(
        records, list(cube_cols), "record_id", max_size=k - 1
    )
    for axis in AXES:
        nearest_boundary = floor(col(axis) / block_side + 0.5)
        candidates = candidates.withColumn(
            f"block_{axis}", explode(array(nearest_boundary - 1, nearest_boundary))
        )

    points = (
        materialize(locations.groupBy("latitude", "longitude").count())
        .select("count", *(position[axis].alias(f"other_{axis}") for axis in AXES))
        .withColumns(
            {f"block_{a}": floor(col(f"other_{a}") / block_side) for a in AXES}
        )
    )
    distance_sq = squared_distance(
        [col(a) for a in AXES], [col(f"other_{a}") for a in AXES]
    )
    return (
        salted_join(points, candidates, [f"block_{axis}" for axis in AXES])
        .filter(distance_sq <= chord_radius**2)
        .groupBy("record_id", "country")
        .agg((F.sum("count") - 1).alias("neighbours"))
        .filter(col("neighbours") < k - 1)
        .withColumn("neighbours", col("neighbours").cast("int"))
    )


def cloak_locations(
    locations: DataFrame, k: int = 10, finest_level: int = 14
) -> DataFrame:
    """Assign each record to the smallest grid cell with at least ``k`` still-unassigned records.

    Level L divides the map into 2**L by 2**L cells. Records in the same finest-level cell are
    assigned together, so only cell counts are processed. Fewer than ``k`` may remain unassigned.
    """
    grid_size = 2**finest_level

    def to_cell_index(degrees: Column, limit: int) -> Column:
        return least(
            floor((degrees + limit) / (2 * limit) * grid_size).cast("int"),
            lit(grid_size - 1),
        )

    x = to_cell_index(col("longitude"), 180)
    y = to_cell_index(col("latitude"), 90)
    records = materialize(locations.select("record_id", x.alias("x"), y.alias("y")))
    unassigned = records.groupBy("x", "y").agg(
        count("*").alias("records"),
        lit(None).cast("int").alias("cell_level"),
        lit(None).cast("long").alias("cell_records"),
    )
    assigned = []
    for start_level in range(finest_level, -1, -_LEVELS_PER_SHUFFLE):
        levels = range(start_level, max(start_level - _LEVELS_PER_SHUFFLE, -1), -1)
        cells = materialize(
            _assign_cloaking_levels(unassigned, levels, finest_level, k)
        )
        assigned.append(cells.filter(col("cell_level").isNotNull()))
        unassigned = cells.filter(col("cell_level").isNull())

    shift_bits = finest_level - col("cell_level")
    return join_summary(
        records, reduce(DataFrame.union, assigned), ["x", "y"], "records"
    ).select(
        "record_id",
        "cell_level",
        *(
            call_function("shiftright", col(a), shift_bits).alias(f"cell_{a}")
            for a in "xy"
        ),
        "cell_records",
    )


def _assign_cloaking_levels(
    cells: DataFrame, levels: range, finest_level: int, k: int
) -> DataFrame:
    """Assign each cell the first level whose enclosing cell has at least ``k`` unassigned records.

    Cells are nested, so a single repartition by the coarsest level covers all levels.
    """

    def cell_id_at(level: int) -> Column:
        x, y = (shiftright(axis, finest_level - level).cast("long") for axis in "xy")
        return shiftleft(x, level) + y

    result = cells.withColumn("region", cell_id_at(levels[-1])).repartition("region")
    for level in levels:
        is_unassigned = col("cell_level").isNull()
        cell_window = Window.partitionBy("region", cell_id_at(level))
        can_assign = is_unassigned & (col("waiting") >= k)
        result = result.withColumn(
            "waiting", F.sum(when(is_unassigned, col("records"))).over(cell_window)
        ).withColumns(
            {
                "cell_level": when(can_assign, level).otherwise(col("cell_level")),
                "cell_records": when(can_assign, col("waiting")).otherwise(
                    col("cell_records")
                ),
            }
        )
    return result.select(*cells.columns)
