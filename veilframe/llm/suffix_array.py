"""Find maximal repeats in a bounded number of byte strings using an enhanced suffix array.

Suffixes with a common prefix are adjacent in sorted order and form a tree of nested intervals.
A single stack-based pass over the longest common prefix (LCP) array traverses that tree bottom-up.
Each interval's prefix is right-maximal. It is a maximal repeat if it is also left-maximal, that is,
if its suffixes are preceded by different symbols. See Abouelhoda, Kurtz and Ohlebusch,
"Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from veilframe.llm.rolling import RangeHasher

# Sentinel for a preceding symbol that is missing or differs between suffixes (left-diverse).
DIVERSE = -1


class Repeat(NamedTuple):
    """A maximal repeat, with its occurrences in ``places`` as (string index, offset) pairs.

    ``own_places`` holds the positions at which no longer maximal repeat starts.
    """

    content: bytes
    n_occurrences: int
    places: list[tuple[int, int]]
    own_places: list[tuple[int, int]]


@dataclass
class _Interval:
    depth: int
    first: int
    before: int
    unclaimed: list[tuple[int, int]]

    def absorb(self, child: "_Interval") -> None:
        if child.before != self.before:
            self.before = DIVERSE
        self.unclaimed += child.unclaimed


def find_maximal_repeats(
    strings: Sequence[bytes],
    copy_counts: Sequence[int],
    min_length: int,
    hasher: RangeHasher,
    width: int = 1,
) -> Iterator[Repeat]:
    """Yield all maximal repeats of at least ``min_length`` symbols.

    ``copy_counts`` gives the number of times each string occurs. Each symbol is ``width`` bytes,
    and offsets are measured in symbols.
    """
    symbols = [memoryview(np.frombuffer(string, f"u{width}")) for string in strings]
    for positions in _bucket_suffixes(strings, copy_counts, min_length, hasher, width):
        entries = sorted(
            (strings[i][offset * width :], i, offset) for i, offset in positions
        )
        suffixes = [suffix for suffix, _, _ in entries]
        positions = [(i, offset) for _, i, offset in entries]
        prev_symbols = [
            symbols[i][offset - 1] if offset else DIVERSE for i, offset in positions
        ]
        counts = [copy_counts[i] for i, _ in positions]
        yield from _scan_lcp_intervals(
            suffixes, positions, prev_symbols, counts, min_length, width
        )


def _scan_lcp_intervals(
    suffixes: list[bytes],
    positions: list[tuple[int, int]],
    prev_symbols: list[int],
    counts: list[int],
    min_length: int,
    width: int,
) -> Iterator[Repeat]:
    """Traverse the LCP interval tree of sorted suffixes, keeping open intervals on a stack."""
    lcp = [
        *(size // width for size in map(_common_prefix_length, suffixes, suffixes[1:])),
        0,
    ]
    cumulative_counts = [0, *accumulate(counts)]
    stack = [_Interval(0, 0, DIVERSE, [])]
    for rank, depth in enumerate(lcp):
        leaf = _Interval(
            len(suffixes[rank]) // width, rank, prev_symbols[rank], [positions[rank]]
        )
        if leaf.depth == stack[-1].depth:
            stack[-1].absorb(leaf)
        else:
            stack.append(leaf)
        while stack[-1].depth > depth:
            closed = stack.pop()
            total = cumulative_counts[rank + 1] - cumulative_counts[closed.first]
            if closed.before == DIVERSE and total > 1 and closed.depth >= min_length:
                content = suffixes[rank][: closed.depth * width]
                yield Repeat(
                    content, total, positions[closed.first : rank + 1], closed.unclaimed
                )
                closed.unclaimed = []
            if stack[-1].depth >= depth:
                stack[-1].absorb(closed)
            else:
                stack.append(
                    _Interval(depth, closed.first, closed.before, closed.unclaimed)
                )


def _bucket_suffixes(
    strings: Sequence[bytes],
    copy_counts: Sequence[int],
    min_length: int,
    hasher: RangeHasher,
    width: int,
) -> Iterator[Iterator[tuple[int, int]]]:
    """Bucket candidate suffix positions by the hash of their first ``min_length`` symbols.

    No interval of that depth or more spans two buckets. Buckets that occur only once or are always
    preceded by the same symbol are skipped, because no maximal repeat starts there.
    """
    data = np.frombuffer(b"".join(strings), f"u{width}")
    lengths = np.array([len(string) // width for string in strings], np.int64)
    n_suffixes = np.maximum(lengths - min_length + 1, 0)
    if not n_suffixes.any():
        return
    string_ids = np.repeat(np.arange(len(strings)), n_suffixes)
    offsets = (
        np.arange(len(string_ids)) - (np.cumsum(n_suffixes) - n_suffixes)[string_ids]
    )
    starts = (np.cumsum(lengths) - lengths)[string_ids] + offsets
    hashes = hasher.load(data).windows(min_length)[starts]
    order = np.argsort(hashes)
    hashes = hashes[order]
    string_ids = string_ids[order]
    prev = np.where(
        offsets > 0, data[starts - 1].astype(f"i{min(2 * width, 8)}"), DIVERSE
    )[order]

    bounds = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    min_prev = np.minimum.reduceat(prev, bounds)
    max_prev = np.maximum.reduceat(prev, bounds)
    is_repeated = np.add.reduceat(np.array(copy_counts)[string_ids], bounds) > 1
    is_candidate = is_repeated & ((min_prev != max_prev) | (min_prev == DIVERSE))
    ends = np.append(bounds[1:], len(order))
    for start, end in zip(bounds[is_candidate].tolist(), ends[is_candidate].tolist()):
        yield zip(string_ids[start:end].tolist(), offsets[order[start:end]].tolist())


def _common_prefix_length(one: bytes, other: bytes) -> int:
    length = min(len(one), len(other))
    difference = int.from_bytes(one[:length], "big") ^ int.from_bytes(
        other[:length], "big"
    )
    return length - (difference.bit_length() + 7) // 8
