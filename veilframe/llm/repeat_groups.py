"""Find the maximal repeats in a corpus, with all occurrences of each.

A shard's suffix array finds every occurrence of its repeats, but reports a long repeat only as
overlapping parts. Parts whose occurrences line up exactly are merged, and the result is then
extended in both directions for as long as all its occurrences match.
"""

import os
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    md5,
    min_by,
    reverse,
    struct,
    substring,
    xxhash64,
)

from veilframe.llm.repeats import (
    SEGMENT_KEY,
    RepeatSettings,
    search_segments,
    with_range_bytes,
)
from veilframe.operators.joins import join_summary
from veilframe.workspace import materialize

# Initial context size in bytes when extending groups, and its multiplier for each later iteration.
CONTEXT_GROWTH_FACTOR = 32


def find_repeat_groups(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return one row per occurrence: ``group_id``, ``length``, ``n_occurrences``, ``doc_id``, ``start``.

    No group can be extended in either direction, and together the groups cover every repeated byte.
    Two kinds of repeats that add no coverage are omitted: those that only span several more
    frequent repeats overlapping by more than ``min_length``, and shifted variants of periodic text
    with a period below ``min_length``. Groups for such periodic text may also miss some occurrences.
    Duplicate rows are counted but listed once. Other edge cases are handled as in ``remove_repeats``.
    """
    locations, repeats = search_segments(docs, settings, all_places=True)
    part = struct("group_id", "length", "n_occurrences", "offset")
    parts = materialize(
        repeats.groupBy(*SEGMENT_KEY, "copies").agg(collect_list(part).alias("parts"))
    )
    occurrences = materialize(
        join_summary(locations.drop("length").distinct(), parts, SEGMENT_KEY, "copies")
        .select("key", "start", inline("parts"))
        .withColumn("start", col("start") + col("offset"))
        .drop("offset")
    )
    extended = _extend_groups(materialize(_merge_overlapping_parts(occurrences)), docs)
    return extended.distinct().select(
        "group_id", "length", "n_occurrences", "key.doc_id", "start"
    )


def _merge_overlapping_parts(occurrences: DataFrame) -> DataFrame:
    """Merge each run of overlapping parts into its first part, extended to cover the whole run."""
    origins = occurrences.groupBy("group_id").agg(
        F.min("start").alias("origin"), count("*").alias("n_places")
    )
    # Two parts have the same "shape" fingerprint if their occurrences differ by a constant offset.
    fingerprints = (
        join_summary(occurrences, materialize(origins), ["group_id"], "n_places")
        .groupBy("group_id", "n_places", "origin", expr("origin + length AS end"))
        .agg(bit_xor(xxhash64("key", col("start") - col("origin"))).alias("shape"))
    )
    window = Window.partitionBy("shape").orderBy("origin", "group_id")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    merged_parts = materialize(
        fingerprints.withColumn("is_apart", col("origin") > prev_max_end)
        .withColumn("run_no", count_if("is_apart").over(window))
        .groupBy("shape", "run_no", "n_places")
        .agg(
            min_by("group_id", struct("origin", "group_id")).alias("group_id"),
            (F.max("end") - F.min("origin")).alias("length"),
        )
    )
    joined = join_summary(
        occurrences.drop("length"), merged_parts, ["group_id"], "n_places"
    )
    return joined.filter("length IS NOT NULL").select(occurrences.columns)


def _extend_groups(pending: DataFrame, docs: DataFrame) -> DataFrame:
    """Extend each group to its maximal length. Groups that become identical get the same ID."""
    start = col("start")
    length = col("length")
    completed = []
    context_bytes = 1
    while not completed or not pending.isEmpty():
        context_bytes *= CONTEXT_GROWTH_FACTOR
        common_lengths = materialize(
            _common_context_lengths(pending, docs, context_bytes)
        )
        joined = join_summary(pending, common_lengths, ["group_id"], "n_places")
        is_maximal = greatest("left", "right") < context_bytes
        new_length = col("left") + length + col("right")
        group_key = struct("first.key", col("first.start") - col("left"), new_length)
        extended_cols = {
            "group_id": md5(group_key.cast("string")),
            "start": start - col("left"),
            "length": new_length,
        }
        completed.append(
            joined.filter(is_maximal).withColumns(extended_cols).select(pending.columns)
        )
        pending = materialize(joined.filter(~is_maximal).select(pending.columns))
    return reduce(DataFrame.union, completed)


def _common_context_lengths(
    occurrences: DataFrame, docs: DataFrame, context_bytes: int
) -> DataFrame:
    """Count the ``left`` and ``right`` bytes all occurrences in a group share, up to ``context_bytes``."""

    @arrow_udf("bigint")
    def common_prefix_length(min_hex: pa.Array, max_hex: pa.Array) -> pa.Array:
        pairs = zip(min_hex.to_pylist(), max_hex.to_pylist())
        return pa.array(
            [len(os.path.commonprefix(pair)) // 2 for pair in pairs], pa.int64()
        )

    def agg_prefix_length(hex_digits: Column) -> Column:
        # The common prefix of the lexicographic min and max is the common prefix of all values.
        return common_prefix_length(F.min(hex_digits), F.max(hex_digits))

    left_bytes = least("start", lit(context_bytes))
    context_ranges = occurrences.withColumns(
        {
            "place": struct("key", "start"),
            "lead": left_bytes,
            "end": left_bytes + col("length"),
            "start": col("start") - left_bytes,
            "length": left_bytes + col("length") + context_bytes,
        }
    )
    return (
        with_range_bytes(context_ranges, docs)
        .groupBy("group_id")
        .agg(
            count("*").alias("n_places"),
            F.min("place").alias("first"),
            agg_prefix_length(reverse(F.hex(substring("data", 1, col("lead"))))).alias(
                "left"
            ),
            agg_prefix_length(
                F.hex(substring("data", col("end") + 1, context_bytes))
            ).alias("right"),
        )
    )
