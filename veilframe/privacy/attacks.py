"""Simulate re-identification attacks that link an external directory to the stored table."""

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    first,
    floor,
    isnotnull,
    least,
    lit,
    nullif,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from veilframe.anonymize.screening import COORDINATE_FIELDS
from veilframe.functions.contacts import MALFORMED_EMAIL
from veilframe.functions.dates import age_to_band, age_in_years
from veilframe.functions.geo import is_valid_coordinate
from veilframe.functions.jitter import KM_PER_DEGREE, RADIUS_KM, jitter_offset_degrees
from veilframe.operators.boxes import sum_weights_within_tolerance
from veilframe.operators.joins import join_summary, salted_join
from veilframe.operators.shares import count_users
from veilframe.workspace import materialize

# Allows for jittered coordinates being rounded to six decimal places and to 32-bit floats.
MATCH_TOLERANCE_DEGREES = 0.00001

# Wider cells need fewer probes but contain more non-matching points.
_TOLERANCES_PER_CELL = 5

# Each probe is compared with at most MAX_COMPARED_POINTS points. Denser cells use a sort-based
# search in tiles of TILE_ROWS probes and points, which take about 100 MB each.
MAX_COMPARED_POINTS = 64
TILE_ROWS = 250_000

_CELL_KEY = [f"{axis}_cell" for axis in COORDINATE_FIELDS]


def linkage_risk(directory: DataFrame, persons: DataFrame, as_of: dt.date) -> DataFrame:
    """Match each entry to stored rows on quasi-identifiers and report what the matches disclose."""
    join_keys = ["country", "city", "gender", "birthday"]
    birth_date = col("birth_date")
    age_band = when(
        birth_date.isNotNull(), age_to_band(age_in_years(birth_date, as_of))
    )
    entries = directory.withColumn("birthday", age_band).select("entry_id", *join_keys)

    provider = nullif(col("email"), lit(MALFORMED_EMAIL)).alias("provider")
    stored_groups = (
        count_users(persons, *join_keys, provider)
        .groupBy(join_keys)
        .agg(
            F.sum("user_count").alias("candidates"),
            count("provider").alias("providers"),
            F.max("provider").alias("provider"),
        )
    )
    # Join keys are unique on both sides. Groups with a null key never match and are dropped here.
    linked = materialize(
        stored_groups.join(entries.groupBy(join_keys).count(), join_keys)
    )
    return join_summary(entries, linked, join_keys, "count").select(
        "entry_id",
        zeroifnull("candidates").alias("candidates"),
        zeroifnull("providers").alias("providers"),
        when(col("providers") == 1, col("provider")).alias("disclosed_provider"),
        zeroifnull(1 / col("candidates")).alias("risk"),
    )


def jitter_reversal_risk(
    directory: DataFrame,
    persons: DataFrame,
    radius_km: int = RADIUS_KM,
    tolerance: float = MATCH_TOLERANCE_DEGREES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Match each entry to stored rows at the positions step jitter could produce from its location.

    A location has at most four such positions. Both sides are reduced to distinct points and then
    equi-joined on a grid with cells a few metres wide. Dense cells of unrounded points, such as
    those around (0, 0), use range counting instead of pairwise comparison.
    """
    coord_cols = list(COORDINATE_FIELDS)
    entries = directory.filter(is_valid_coordinate(*map(col, coord_cols))).select(
        "entry_id", *coord_cols
    )

    def to_cell_index(degrees: Column) -> Column:
        return floor(degrees / (tolerance * _TOLERANCES_PER_CELL))

    probes = entries.groupBy(coord_cols).count()
    is_match = lit(True)
    # Pad the tolerance slightly so rounding errors cannot cause a cell to be missed.
    margin = tolerance * 1.001
    for axis in coord_cols:
        probes = probes.withColumn(
            f"{axis}_step", jitter_offset_degrees(col(axis), radius_km)
        )
        targets = [col(axis) + sign * col(f"{axis}_step") for sign in (-1, 1)]
        cells = array(
            *(
                to_cell_index(t + offset)
                for t in targets
                for offset in (-margin, margin)
            )
        )
        probes = probes.withColumn(f"{axis}_cell", explode(array_distinct(cells)))
        is_match &= (
            least(*(F.abs(col(f"stored_{axis}") - t) for t in targets)) <= tolerance
        )

    max_degrees = 180 + radius_km**2 / KM_PER_DEGREE
    stored = materialize(
        persons.filter(
            (F.abs("latitude") <= max_degrees) & (F.abs("longitude") <= max_degrees)
        )
        .groupBy(
            *(col(axis).cast("double").alias(f"stored_{axis}") for axis in coord_cols)
        )
        .agg(
            count("*").alias("rows"),
            first(struct("email", "birthday")).alias("example"),
        )
        .withColumns(
            {
                f"{axis}_cell": to_cell_index(col(f"stored_{axis}"))
                for axis in coord_cols
            }
        )
    )
    cell_sizes = stored.groupBy(_CELL_KEY).agg(count("*").alias("points"))
    dense_cells = materialize(cell_sizes.filter(col("points") > MAX_COMPARED_POINTS))
    sparse_points = join_summary(stored, dense_cells, _CELL_KEY, "points").filter(
        "points IS NULL"
    )
    matches = salted_join(probes, sparse_points, _CELL_KEY).filter(is_match)
    matches = matches.select(*coord_cols, "count", "rows", "example")
    if not dense_cells.isEmpty():
        matches = matches.union(
            _match_dense_cells(probes, stored, dense_cells, tolerance, tile_rows)
        )
    match_summary = materialize(
        matches.groupBy(*coord_cols, "count").agg(
            F.sum("rows").alias("candidates"), first("example").alias("example")
        )
    )
    unique_match = when(col("candidates") == 1, col("example"))
    return join_summary(entries, match_summary, coord_cols, "count").select(
        "entry_id",
        zeroifnull("candidates").alias("candidates"),
        unique_match["email"].alias("email_provider"),
        unique_match["birthday"].alias("age_group"),
    )


def _match_dense_cells(
    probes: DataFrame,
    stored: DataFrame,
    dense_cells: DataFrame,
    tolerance: float,
    tile_rows: int,
) -> DataFrame:
    """Count matching ``rows`` per probe and dense-cell tile; set ``example`` for unique matches."""
    probe_counts = probes.groupBy(_CELL_KEY).agg(count("*").alias("probes"))
    cell_counts = materialize(probe_counts.join(dense_cells, _CELL_KEY))

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        n_parts, n_other_parts = (
            ceil(col(count_col) / tile_rows) for count_col in (side, other_side)
        )
        return (
            join_summary(df, cell_counts, _CELL_KEY, side)
            .filter(isnotnull(side))
            .withColumn(f"{side}_part", pmod(xxhash64(*df.columns[:2]), n_parts))
            .withColumn(
                f"{other_side}_part", explode(sequence(lit(0), n_other_parts - 1))
            )
            .groupBy(*_CELL_KEY, "probes_part", "points_part")
        )

    def match_tile(tile_probes: pa.Table, points: pa.Table) -> pa.Table:
        targets = [
            [
                tile_probes[axis].to_numpy()
                + sign * tile_probes[f"{axis}_step"].to_numpy()
                for sign in (-1, 1)
            ]
            for axis in COORDINATE_FIELDS
        ]
        # When exactly one point matches, the sum of the matching indices is that point's index.
        weights = np.stack([points["rows"].to_numpy(), np.arange(len(points))], axis=1)
        coords = [points[f"stored_{axis}"].to_numpy() for axis in COORDINATE_FIELDS]
        counts, index_sums = sum_weights_within_tolerance(
            coords, weights, targets, tolerance
        ).T
        example = points["example"].take(pa.array(index_sums, mask=counts != 1))
        matches = tile_probes.select([*COORDINATE_FIELDS, "count"]).append_column(
            "rows", pa.array(counts)
        )
        return matches.append_column("example", example).filter(counts > 0)

    schema = (
        "latitude double, longitude double, count bigint, rows bigint, "
        "example struct<email: string, birthday: string>"
    )
    cogrouped = group_by_tile(probes, "probes", "points").cogroup(
        group_by_tile(stored, "points", "probes")
    )
    return cogrouped.applyInArrow(match_tile, schema)
