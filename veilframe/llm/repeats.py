"""Exact substring deduplication: find and remove long repeated passages with sharded suffix arrays.

A window is any ``min_length``-byte substring of a text, and its anchor (minimizer) is the smallest
hash among the shorter substrings inside it. Consecutive windows with the same anchor form a segment.
Equal windows have equal anchors, so sharding segments by anchor sends all occurrences of a passage
to one task, which builds an enhanced suffix array and reports its maximal repeats (``suffix_array``).

Segments are first counted by hash alone. Text is shuffled only for repeated anchors, and only once
per distinct segment. A skewed anchor, with too many distinct segments for one task, is replaced by
longer anchors, and ultimately by the windows themselves. Nothing is capped or sampled.

The same search can run over words instead of bytes, with each word encoded as a 64-bit hash.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_digest, xxh3_64_intdigest, xxh3_128_digest

from veilframe.llm.documents import (
    flag_possible_matches,
    select_keyed_texts,
    split_text_batch,
    join_document_text,
)
from veilframe.llm.rolling import RangeHasher
from veilframe.llm.suffix_array import Repeat, find_maximal_repeats
from veilframe.operators.joins import join_summary
from veilframe.workspace import materialize

# Windows hashed per block of a long text, and approximate number of segments sorted per batch.
BLOCK_WINDOWS = 1 << 17
BATCH_SEGMENTS = 256

SLICE_BYTES = 1 << 20

# Short texts are segmented together, in chunks of about this many bytes.
SEGMENTATION_CHUNK_BYTES = 1 << 16

# The columns that identify a distinct segment.
SEGMENT_KEY = ["anchor", "digest"]


@dataclass(frozen=True)
class TextUnit:
    """The unit in which a search measures offsets and lengths.

    ``split`` tokenizes a text into units, and ``join`` combines units into a text. ``encode``
    converts a text into the symbols to compare, one symbol of ``width`` bytes per unit.
    """

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    encode: Callable[[bytes], bytes]
    width: int


BYTES = TextUnit(bytes, bytes, bytes, 1)
WORDS = TextUnit(
    bytes.split, b" ".join, lambda text: b"".join(map(xxh3_64_digest, text.split())), 8
)


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for detecting repeats of at least ``min_length`` UTF-8 bytes.

    A suffix array holds at most ``max_anchor_segments`` distinct segments per anchor, each shorter
    than twice ``min_length``. This bounds task memory and doesn't affect what is removed.
    """

    min_length: int = 400
    max_anchor_segments: int = 2048

    def __post_init__(self) -> None:
        if min(self.min_length, self.max_anchor_segments) < 1:
            raise ValueError("min_length and max_anchor_segments must be at least 1")

    @property
    def anchor_lengths(self) -> list[int]:
        length = self.min_length
        return sorted({max(1, length // 3), length - length // 12, length})


def remove_repeats(
    docs: DataFrame,
    settings: RepeatSettings = RepeatSettings(),
    report_words: int | None = None,
) -> DataFrame:
    """Remove all occurrences of every repeat from the texts, including the first occurrence.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as ``start``
    and ``end`` byte offsets, and the ``kept`` bytes. A span boundary may split a multibyte character.
    Repeats may overlap or occur within one document, but never cross documents. Null texts are
    treated as empty. Every row counts, so a duplicate row is a repeat; IDs may be null. Other
    columns are ignored. Texts are never truncated, and empty input produces no rows.

    A passage of many short words can fall below the byte threshold. If ``report_words`` is set, the
    ``repeated_words`` column lists the maximal input spans covered by repeats of at least that many
    words, removed or not, as word offsets. Words are split on ASCII whitespace and are case-sensitive.
    """
    spans = _find_repeated_spans(docs, settings, BYTES, "removed")
    report_cols = []
    if report_words is not None:
        word_settings = replace(settings, min_length=report_words)
        word_spans = _find_repeated_spans(docs, word_settings, WORDS, "repeated_words")
        spans = materialize(spans.join(word_spans, "key", "full"))
        report_cols.append(coalesce("repeated_words", array()).alias("repeated_words"))

    texts = flag_possible_matches(
        select_keyed_texts(docs), spans.select("key.doc_id"), "doc_id"
    )
    binary_docs = texts.select(
        "key", "doc_id", "possible", col("text").cast("binary").alias("data")
    )
    candidates = binary_docs.filter("possible").join(spans, "key", "left")
    candidates = candidates.withColumn(
        "kept", _remove_spans(col("data"), col("removed"))
    )
    return candidates.unionByName(
        binary_docs.filter("NOT possible"), allowMissingColumns=True
    ).select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        coalesce("removed", array()).alias("removed"),
        coalesce("kept", "data").alias("kept"),
        *report_cols,
    )


def _find_repeated_spans(
    docs: DataFrame, settings: RepeatSettings, unit: TextUnit, name: str
) -> DataFrame:
    """Return the ``key`` of each document with repeats, and their merged spans in column ``name``."""
    locations, repeats = search_segments(docs, settings, all_places=False, unit=unit)
    end = col("offset") + col("length")
    segment_spans = repeats.groupBy(*SEGMENT_KEY, "copies").agg(
        _merge_spans(collect_list(_span(col("offset"), end))).alias("runs")
    )
    doc_spans = transform(
        "runs",
        lambda span: _span(locations.start + span.start, locations.start + span.end),
    )
    return materialize(
        join_summary(locations, materialize(segment_spans), SEGMENT_KEY, "copies")
        .select("key", explode(doc_spans).alias("run"))
        .groupBy("key")
        .agg(_merge_spans(collect_set("run")).alias(name))
    )


def split_into_segments(
    data: bytes,
    min_length: int,
    anchor_length: int,
    hasher: RangeHasher,
    symbol_width: int = 1,
    text_starts: Sequence[int] = (0,),
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return segment starts, ends and anchors. Each window belongs to exactly one segment.

    ``data`` may concatenate several texts, beginning at ``text_starts``. Segments never cross texts.
    """
    symbols = np.frombuffer(data, f"u{symbol_width}")
    n_windows = len(symbols) - min_length + 1
    hashes_per_window = min_length - anchor_length + 1
    starts, anchors, prev_anchor = [], [], None
    for block_start in range(0, n_windows, BLOCK_WINDOWS):
        block = symbols[block_start : block_start + BLOCK_WINDOWS + min_length - 1]
        minima = hasher.load(block).windows(anchor_length).view(np.int64)
        width = 1
        while width < hashes_per_window:
            step = min(width, hashes_per_window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        changes = np.flatnonzero(
            np.concatenate(([minima[0] != prev_anchor], minima[1:] != minima[:-1]))
        )
        starts.append(block_start + changes)
        anchors.append(minima[changes])
        prev_anchor = minima[-1]
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)

    text_ends = np.array([*text_starts[1:], len(symbols)])
    start_limits = np.maximum(text_ends - min_length + 1, text_starts)
    bounds = np.unique(np.concatenate((starts, text_starts, start_limits)))
    is_within_text = (
        bounds[:-1] < start_limits[np.searchsorted(text_ends, bounds[:-1], "right")]
    )
    run_starts = bounds[:-1][is_within_text]
    run_ends = bounds[1:][is_within_text]
    anchors = anchors[np.searchsorted(starts, run_starts, "right") - 1]

    # An anchor's run exceeds hashes_per_window only in periodic text. Split such runs at that size.
    n_parts = (run_ends - run_starts + hashes_per_window - 1) // hashes_per_window
    part_idx = np.arange(n_parts.sum()) - (n_parts.cumsum() - n_parts).repeat(n_parts)
    starts = run_starts.repeat(n_parts) + hashes_per_window * part_idx
    ends = (
        np.minimum(starts + hashes_per_window, run_ends.repeat(n_parts))
        + min_length
        - 1
    )
    return starts, ends, anchors.repeat(n_parts)


def search_segments(
    docs: DataFrame, settings: RepeatSettings, all_places: bool, unit: TextUnit = BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return the locations of segments that share an anchor, and the repeats per distinct segment.

    If ``all_places`` is false, only enough occurrences to cover every repeated unit are reported.
    """
    ranges = select_keyed_texts(docs).select(
        "key", lit(0).alias("start"), col("text").cast("binary").alias("data")
    )
    location_dfs, shard_dfs = [], []
    first_location = F.min(struct("key", "start", "length"))
    for anchor_length in settings.anchor_lengths:
        locations = _filter_candidate_segments(
            materialize(_explode_segments(ranges, settings, anchor_length, unit))
        )
        distinct_segments = materialize(
            locations.groupBy(*SEGMENT_KEY)
            .agg(count("*").alias("copies"), first_location.alias("at"))
            .select(*SEGMENT_KEY, "copies", "at.*")
        )
        location_dfs.append(locations)
        anchor_counts = distinct_segments.groupBy("anchor").agg(
            count("*").alias("n_segments"), F.sum("copies").alias("n_places")
        )
        is_skewed = col("n_segments") > settings.max_anchor_segments
        if (
            anchor_length == settings.min_length
            or anchor_counts.filter(is_skewed).isEmpty()
        ):
            shard_dfs.append(distinct_segments.withColumn("shard", col("anchor")))
            break
        anchor_counts = materialize(anchor_counts.filter(is_skewed))
        with_counts = materialize(
            join_summary(distinct_segments, anchor_counts, ["anchor"], "n_segments")
        )
        if all_places:
            resolved = with_counts.filter("n_segments IS NULL")
            pending = materialize(
                join_summary(locations, anchor_counts, ["anchor"], "n_places")
            )
        else:
            # A duplicated segment is a repeat in any shard. Carry one copy forward for others to match.
            resolved = with_counts.filter("n_segments IS NULL OR copies > 1")
            pending = with_counts
        shard_key = when(is_skewed, xxhash64(*SEGMENT_KEY)).otherwise(col("anchor"))
        shard_dfs.append(
            resolved.select(*distinct_segments.columns, shard_key.alias("shard"))
        )
        ranges = with_range_bytes(
            pending.filter(is_skewed).select("key", "start", "length"), docs, unit
        )

    repeats = (
        with_range_bytes(materialize(reduce(DataFrame.union, shard_dfs)), docs, unit)
        .select(*SEGMENT_KEY, "copies", "data", "shard")
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            lambda batches: _scan_shards(
                batches, settings.min_length, all_places, unit
            ),
            "anchor bigint, digest bigint, copies bigint, offset bigint, "
            "group_id binary, length bigint, n_occurrences bigint",
        )
    )
    return reduce(DataFrame.union, location_dfs), repeats


def _explode_segments(
    ranges: DataFrame, settings: RepeatSettings, anchor_length: int, unit: TextUnit
) -> DataFrame:
    field_names = ["offset", "length", "anchor", "digest", "may_repeat"]
    min_length = settings.min_length
    width = unit.width
    window_bytes = min_length * unit.width
    probe_end = (min(32, anchor_length) - min_length) * width or None

    def compute_metadata(
        data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> list[np.ndarray]:
        segments = [
            data[a:b]
            for a, b in zip((starts * width).tolist(), (ends * width).tolist())
        ]
        # Every window in a segment covers the probe bytes, so they occur twice if two windows match.
        probes = [segment[-window_bytes:probe_end] for segment in segments]
        first_pos, last_pos = (
            np.fromiter(map(find, segments, probes), np.int64)
            for find in (bytes.find, bytes.rfind)
        )
        return [
            np.fromiter(map(xxh3_64_intdigest, segments), np.uint64).view(np.int64),
            first_pos != last_pos,
        ]

    @arrow_udf(f"array<struct<{', '.join(f'{name}: bigint' for name in field_names)}>>")
    def segment_texts(texts: pa.Array) -> pa.Array:
        hasher = RangeHasher()
        tables = [np.empty((len(field_names), 0), np.int64)]
        counts = [0]
        for chunk in split_text_batch(texts, SEGMENTATION_CHUNK_BYTES):
            encoded = list(map(unit.encode, chunk.to_pylist()))
            data = b"".join(encoded)
            text_starts = np.cumsum([0, *map(len, encoded[:-1])]) // width
            if len(data) < window_bytes:
                counts += [0] * len(encoded)
                continue
            starts, ends, anchors = split_into_segments(
                data, min_length, anchor_length, hasher, width, text_starts
            )
            text_indices = np.searchsorted(text_starts, starts, "right") - 1
            metadata = compute_metadata(data, starts, ends)
            tables.append(
                np.array(
                    [
                        starts - text_starts[text_indices],
                        ends - starts,
                        anchors,
                        *metadata,
                    ]
                )
            )
            counts += np.bincount(text_indices, minlength=len(encoded)).tolist()
        values = pa.StructArray.from_arrays(np.hstack(tables), field_names)
        return pa.ListArray.from_arrays(np.cumsum(counts, dtype=np.int32), values)

    return ranges.select("key", "start", inline(segment_texts("data"))).select(
        "key",
        (col("start") + col("offset")).alias("start"),
        "length",
        xxhash64("anchor", lit(anchor_length)).alias("anchor"),
        "digest",
        col("may_repeat").cast("boolean"),
    )


def _filter_candidate_segments(locations: DataFrame) -> DataFrame:
    """Keep segments that may share a window with another segment or repeat one of their own."""
    anchor_stats = locations.groupBy("anchor").agg(
        count("*").alias("count"), bool_or("may_repeat").alias("is_periodic")
    )
    repeated_anchors = materialize(
        anchor_stats.filter("count > 1 OR is_periodic").select("anchor", "count")
    )
    candidates = flag_possible_matches(
        locations.drop("may_repeat"), repeated_anchors, "anchor"
    ).filter("possible")
    with_counts = join_summary(candidates, repeated_anchors, ["anchor"], "count")
    return materialize(
        with_counts.filter("count IS NOT NULL").drop("possible", "count")
    )


def with_range_bytes(
    ranges: DataFrame, docs: DataFrame, unit: TextUnit = BYTES
) -> DataFrame:
    """Add the bytes of each (``key``, ``start``, ``length``) range as ``data``, joining each text once."""

    # Spark's built-in substring would copy the whole text once per range.
    def extract_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pending = batch["ranges"]
            for texts in split_text_batch(
                batch["text"].cast(pa.large_binary()), SLICE_BYTES
            ):
                chunk_ranges = pending[: len(texts)]
                pending = pending[len(texts) :]
                rows = pa.RecordBatch.from_struct_array(chunk_ranges.flatten())
                units_and_counts = zip(
                    map(unit.split, texts.to_pylist()),
                    chunk_ranges.value_lengths().to_pylist(),
                )
                sources = (
                    units
                    for units, n_ranges in units_and_counts
                    for _ in range(n_ranges)
                )
                bounds = zip(
                    sources, rows["start"].to_pylist(), rows["length"].to_pylist()
                )
                data = [
                    unit.join(units[start : start + length])
                    for units, start, length in bounds
                ]
                yield rows.append_column("data", pa.array(data, pa.binary()))

    ranges_by_doc = ranges.groupBy("key").agg(
        collect_list(struct(*ranges.columns)).alias("ranges")
    )
    schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in [*ranges.dtypes, ("data", "binary")]
    )
    return join_document_text(ranges_by_doc, docs).mapInArrow(extract_ranges, schema)


def _scan_shards(
    batches: Iterator[pa.RecordBatch], min_length: int, all_places: bool, unit: TextUnit
) -> Iterator[pa.RecordBatch]:
    """Emit a row per repeat and location. Without ``all_places``, emit only the longest per location."""
    column_names = [
        "anchor",
        "digest",
        "copies",
        "offset",
        "group_id",
        "length",
        "n_occurrences",
    ]
    hasher = RangeHasher()
    for all_duplicated, segments in _rebatch_by_shard(batches):
        _, _, copies, texts, _ = zip(*segments)
        encoded, rows = list(map(unit.encode, texts)), []
        if all_duplicated and not all_places:
            # Each whole segment is already a repeat, so nested repeats would add no coverage.
            repeats = (
                Repeat(text, copies[i], [(i, 0)], [(i, 0)])
                for i, text in enumerate(encoded)
            )
        else:
            repeats = find_maximal_repeats(
                encoded, copies, min_length, hasher, unit.width
            )
        for repeat in repeats:
            length = len(repeat.content) // unit.width
            group = xxh3_128_digest(repeat.content), length, repeat.n_occurrences
            locations = repeat.places if all_places else repeat.own_places
            rows += [
                (*segments[segment_idx][:3], offset, *group)
                for segment_idx, offset in locations
            ]
            if len(rows) > BLOCK_WINDOWS:
                yield pa.record_batch(list(zip(*rows)), column_names)
                rows = []
        if rows:
            yield pa.record_batch(list(zip(*rows)), column_names)


def _rebatch_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bool, list[tuple]]]:
    """Rebatch rows sorted by shard (the last column) so that no shard is split across batches.

    Shards in which every segment is duplicated are batched separately and flagged.
    """
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    buffers = defaultdict(list)
    for _, shard in groupby(rows, itemgetter(-1)):
        segments = list(shard)
        all_duplicated = all(copies > 1 for _, _, copies, _, _ in segments)
        buffers[all_duplicated] += segments
        if len(buffers[all_duplicated]) >= BATCH_SEGMENTS:
            yield all_duplicated, buffers.pop(all_duplicated)
    yield from buffers.items()


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    With starts and ends sorted separately, a merged span ends wherever the next start exceeds the end.
    """
    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    gaps = zip_with(array_prepend(ends, lit(None).cast("long")), starts, _span)
    gaps = F.filter(gaps, lambda gap: coalesce(gap.start < gap.end, lit(True)))
    return zip_with(array_compact(gaps["end"]), array_compact(gaps["start"]), _span)


def _remove_spans(data: Column, spans: Column) -> Column:
    def remove_from_text(text: bytes, removed: list[dict]) -> bytes:
        bounds = [
            0,
            *(span[field] for span in removed for field in ("start", "end")),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    @arrow_udf("binary")
    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, span_lists.to_pylist())
        return pa.array(
            (remove_from_text(text.as_py(), removed or []) for text, removed in pairs),
            pa.binary(),
        )

    return remove_from_batch(data, spans)
