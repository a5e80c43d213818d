"""Two jitter methods for masking coordinates.

``jitter_by_steps`` is the default for compatibility with stored data. Its privacy is weak: one in
ten values is unchanged, others move up to nine times the radius, and each output has few possible
inputs. ``jitter_within_radius`` adds uniform noise bounded by the radius and keeps coordinates valid.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, least, lit, log2, pmod, rint, when

from veilframe.functions.keyed import keyed_sign, keyed_uniform

# Length of a degree, default jitter radius and decimal places of a jittered coordinate.
KM_PER_DEGREE = 111.139
RADIUS_KM = 10
DECIMALS = 6

# Python hashes a number to its value modulo the prime 2**61 - 1, and never to -1.
_HASH_BITS = 61

# Number of 61-bit shifts needed to scale even the smallest double into range.
_MAX_MOVES = 17

# Doubles of this magnitude are integers, and scaling them up for rounding could overflow.
_DOUBLE_INTEGER_THRESHOLD = 2.0**53


def numeric_hash(value: Column) -> Column:
    """Compute Python's ``hash`` of a double, exact for all finite values. Null for NaN and infinity."""
    # 2**61 is congruent to 1, so shifting by any multiple of 61 bits preserves the hash. Once the
    # value is scaled into range, the hash is its integer part plus its fractional part times 2**61.
    shifts = greatest(floor((log2(F.abs(value)) + 4) / _HASH_BITS), lit(-_MAX_MOVES))
    scaled = value / F.pow(2.0, shifts * float(_HASH_BITS))
    residue = scaled.try_cast("long") + (scaled % 1 * 2.0**_HASH_BITS).try_cast("long")
    return residue - (residue == -1).cast("long")


def jitter_step_count(coordinate: Column, radius_km: int = RADIUS_KM) -> Column:
    """Return the number of ``radius_km`` steps to shift a coordinate, from 0 to ``radius_km`` - 1."""
    return pmod(numeric_hash(coordinate), lit(radius_km)).cast("int")


def jitter_offset_degrees(coordinate: Column, radius_km: int = RADIUS_KM) -> Column:
    """Return the magnitude of the offset applied by ``jitter_by_steps``, in degrees."""
    return jitter_step_count(coordinate, radius_km) * float(radius_km) / KM_PER_DEGREE


def jitter_by_steps(
    coordinate: Column,
    *,
    axis: str,
    row_key: Sequence[Column],
    seed: str,
    radius_km: int = RADIUS_KM,
) -> Column:
    """Shift a coordinate by an offset derived from its hash, with a random sign per row and axis.

    The result is neither clamped nor wrapped. Returns null for null, NaN and infinity.
    """
    direction = keyed_sign(seed, *row_key, lit(axis))
    degrees = coordinate.try_cast("double")
    scale = when(
        F.abs(degrees) < _DOUBLE_INTEGER_THRESHOLD, 10.0**DECIMALS
    ).otherwise(1.0)
    return _round_degrees(
        degrees + direction * jitter_offset_degrees(degrees, radius_km), scale
    )


def jitter_within_radius(
    coordinate: Column,
    *,
    axis: str,
    row_key: Sequence[Column],
    seed: str,
    radius_km: float = RADIUS_KM,
) -> Column:
    """Shift a coordinate by a uniform random offset of at most the radius, drawn per row and axis.

    ``axis`` is "latitude", which is clamped at the poles, or "longitude", which wraps at the
    antimeridian. Returns null for out-of-range coordinates.
    """
    offset = (2 * keyed_uniform(seed, *row_key, lit(axis)) - 1) * (
        radius_km / KM_PER_DEGREE
    )
    degrees = coordinate.try_cast("double")
    jittered = degrees + offset
    if axis == "latitude":
        limit = 90
        bounded = greatest(lit(-90.0), least(jittered, lit(90.0)))
    elif axis == "longitude":
        limit = 180
        bounded = pmod(jittered + 180, lit(360.0)) - 180
    else:
        raise ValueError(f"Unknown axis: {axis!r}")
    return when(degrees.between(-limit, limit), _round_degrees(bounded))


def _round_degrees(degrees: Column, scale: Column | float = 10.0**DECIMALS) -> Column:
    return rint(degrees * scale) / scale
