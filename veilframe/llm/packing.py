"""Best-fit bin packing of document pieces into training sequences, with optimality certificates.

Pieces are hashed into partitions of bounded size, each packed with best-fit decreasing (Ding et
al., "Fewer truncations improve language modeling", 2024). Dual-feasible functions give a lower
bound on each partition's sequence count (Fekete and Schepers, 2001). A partition that meets the
bound is optimal and final. In the others, full sequences are kept and the rest are reshuffled and
repacked. A new packing is accepted only if it uses fewer sequences, so the result never regresses.
"""

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from veilframe.llm.documents import limit_arrow_batch_size
from veilframe.llm.tokens import SequenceFormat, tokenize_pieces
from veilframe.workspace import materialize

# Rounding functions with more steps than this rarely tighten the lower bound.
MAX_ROUNDING_STEPS = 12


class PackingResult(NamedTuple):
    """Packed pieces with their ``sequence_id`` and ``offset``, plus packing quality metrics.

    ``certificates`` has one row per ``round`` and ``partition``, with its ``n_sequences`` and the
    ``lower_bound`` for its pieces.
    """

    placements: DataFrame
    certificates: DataFrame


def pack_documents(
    docs: DataFrame, seq_format: SequenceFormat = SequenceFormat()
) -> PackingResult:
    """Pack the pieces from ``tokenize_pieces``, replacing their token ids with a checksum."""
    with limit_arrow_batch_size(docs.sparkSession):
        return pack_pieces(
            with_checksum(tokenize_pieces(docs, seq_format)).drop("ids"),
            seq_format.capacity,
        )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = 50_000,
    max_repack_rounds: int = 3,
) -> PackingResult:
    """Pack rows by ``length`` into sequences of ``capacity`` tokens, aiming to minimize the count.

    Every row, including duplicates, is placed exactly once, and pieces in a sequence are
    contiguous. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``. All
    other columns are shuffled with their rows, so drop token ids first and restore them with
    ``fill_sequences``. Existing ``sequence_id`` and ``offset`` columns are overwritten. Ties are
    broken by row hash. Repacking stops when all partitions are proven optimal, when a round brings
    no improvement, or after ``max_repack_rounds``. Empty input produces no sequences.
    """
    rows = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            col("length").cast("long"),
            # Start with each piece in its own sequence.
            monotonically_increasing_id().alias("sequence_id"),
            lit(0).cast("long").alias("offset"),
        )
    )
    is_valid = col("length").between(1, capacity).eqNullSafe(True)
    if not rows.filter(~is_valid).isEmpty():
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")

    needs_repack = (col("n_sequences") > col("lower_bound")) & (
        col("filled") < capacity
    )
    finalized = [rows.filter(rows.length == capacity)]
    pending = rows.filter(rows.length < capacity)
    n_pending, round_results = pending.count(), []
    for round_no in range(max_repack_rounds + 1):
        n_partitions = max(1, math.ceil(n_pending / pieces_per_partition))
        packed = materialize(
            _run_packing_round(pending, capacity, n_partitions, round_no)
        )
        round_results.append(packed.withColumn("round", lit(round_no)))
        finalized.append(packed.filter(~needs_repack).select(rows.columns))
        pending = packed.filter(needs_repack).select(rows.columns)
        n_pending, improved = packed.agg(
            count_if(needs_repack), bool_or("has_saved")
        ).first()
        if not n_pending or not improved or n_partitions == 1:
            break

    placements = reduce(DataFrame.union, [*finalized, pending])
    certificates = reduce(DataFrame.union, round_results)
    return PackingResult(
        placements.select("row.*", "sequence_id", "offset"),
        certificates.select(
            "round", "partition", "n_sequences", "lower_bound"
        ).distinct(),
    )


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to use in place of a piece's ``ids`` during packing."""
    return pieces.withColumn("ids_crc32", crc32("ids"))


def fill_sequences(placements: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, ``doc_ids`` and ``offsets``.

    ``placements`` must come from packing ``with_checksum(pieces).drop("ids")``.
    """
    join_key = struct("doc_id", "piece", "length", "ids_crc32").alias("identity")
    piece_tokens = (
        with_checksum(pieces).select(join_key, "ids").dropDuplicates(["identity"])
    )
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        placements.select(join_key, "sequence_id", "offset", "doc_id")
        .join(piece_tokens, "identity")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin id (the index of the first piece in its sequence) and offset."""
    bin_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Bit r is set while some sequence has exactly r tokens of free space.
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for piece_idx, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_space = piece_idx, capacity
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[piece_idx], offsets[piece_idx] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences needed to pack these lengths.

    A dual-feasible function maps lengths that fit in one bin to values that also fit in one bin, so
    the sum of its values gives a lower bound. Two families are composed. One maps lengths below a
    cutoff to zero and lengths above ``capacity - cutoff`` to a full sequence. The other rounds down
    to one of a few steps. Only integer arithmetic is used.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    cutoffs = np.arange(1, (capacity + 1) // 2 + 1)
    n_large = len(lengths) - np.cumsum(counts)[capacity - cutoffs]
    dual_feasible_functions = [(sizes, capacity)]
    for steps in range(1, MAX_ROUNDING_STEPS + 1):
        step, remainder = np.divmod(sizes * (steps + 1), capacity)
        dual_feasible_functions.append(
            (step * np.where(remainder == 0, steps, steps + 1), steps * (steps + 1))
        )
    best_bound = 0
    for values, scale in dual_feasible_functions:
        prefix_sums = np.cumsum(counts * values)
        medium_sums = prefix_sums[capacity - cutoffs] - prefix_sums[cutoffs - 1]
        best_bound = max(
            best_bound, int((n_large + (medium_sums + scale - 1) // scale).max())
        )
    return best_bound


def _run_packing_round(
    df: DataFrame, capacity: int, n_partitions: int, round_no: int
) -> DataFrame:
    """Repartition and repack, keeping sequences intact so each partition can detect improvement."""
    partition = pmod(xxhash64("sequence_id", lit(round_no)), lit(n_partitions))
    partitioned = df.withColumns(
        {"partition": partition, "tie": xxhash64(col("row").cast("string"))}
    )
    metrics = dict.fromkeys(
        ["filled", "n_sequences", "lower_bound"], lit(None).cast("long")
    )
    schema = partitioned.withColumns(
        {**metrics, "has_saved": lit(None).cast("boolean")}
    ).schema
    return partitioned.groupBy("partition").applyInArrow(
        lambda pieces: _repack(pieces, capacity), schema
    )


def _repack(pieces: pa.Table, capacity: int) -> pa.Table:
    pieces = pieces.sort_by([("tie", "ascending"), ("sequence_id", "ascending")])
    lengths = pieces["length"].to_numpy()
    seq_ids, seq_indices = np.unique(
        pieces["sequence_id"].to_numpy(), return_inverse=True
    )
    offsets = pieces["offset"].to_numpy()
    bin_ids, new_offsets = best_fit_decreasing(lengths, capacity)
    unique_bin_ids, new_seq_indices = np.unique(bin_ids, return_inverse=True)
    improved = len(unique_bin_ids) < len(seq_ids)
    if improved:
        seq_indices = new_seq_indices
        offsets = new_offsets
    seq_lengths = np.bincount(seq_indices, lengths).astype(np.int64)
    updated_cols = {
        # Reuse this partition's existing sequence ids to avoid collisions with other partitions.
        "sequence_id": seq_ids[seq_indices],
        "offset": offsets,
        "filled": seq_lengths[seq_indices],
        "n_sequences": np.full(len(pieces), len(seq_lengths)),
        "lower_bound": np.full(len(pieces), lower_bound(lengths, capacity)),
        "has_saved": np.full(len(pieces), improved),
    }
    return pa.table(dict(zip(pieces.column_names, pieces.columns)) | updated_cols)
