"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The leading bits of a hash select a bucket. Each bucket stores its minimum hash in floating-point
form: the number of leading zeros and the mantissa bits after the first set bit. This takes two
bytes instead of eight, at the cost of occasional collisions, which the estimator corrects for.

LSH banding needs a value in every bucket, so empty buckets are filled from non-empty ones, chosen
in an order that is the same for all sets (Shrivastava, "Optimal densification", 2017).
"""

import numpy as np

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
REGISTER = np.dtype("<u2")

# Register layout, from the most significant bit: borrowed flag, leading-zero count, mantissa.
ZERO_BITS = 5
MANTISSA_BITS = 10
BORROWED = 1 << (ZERO_BITS + MANTISSA_BITS)
MAX_ZEROS = (1 << ZERO_BITS) - 1


def _compute_donor_ranks() -> np.ndarray:
    """Return a matrix whose row b ranks all buckets as densification donors for bucket b."""
    ranks = np.tile(np.arange(BUCKETS, dtype=np.uint8), (BUCKETS, 1))
    return np.random.default_rng(0).permuted(ranks, axis=1)


_DONOR_RANKS = _compute_donor_ranks()


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Compute the sketch registers of a set from its sorted unsigned 64-bit hashes."""
    registers = np.full(BUCKETS, BORROWED, REGISTER)
    if not len(hashes):
        return registers
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.intp)
    is_bucket_min = np.concatenate(([True], buckets[1:] != buckets[:-1]))
    filled = buckets[is_bucket_min]
    # Scale the next 53 bits to [0, 1), which a double represents exactly.
    minima = (
        (hashes[is_bucket_min] << np.uint64(BUCKET_BITS)) >> np.uint64(11)
    ) * 2.0**-53
    fractions, exponents = np.frexp(np.maximum(minima, 2.0 ** -(MAX_ZEROS + 1)))
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers[filled] = (-exponents << MANTISSA_BITS) | mantissas

    empty = np.flatnonzero(registers == BORROWED)
    donors = filled[_DONOR_RANKS[empty].take(filled, axis=1).argmin(axis=1)]
    registers[empty] |= registers[donors]
    return registers


class Sketches:
    """A batch of sketches of non-empty sets, one per row, with the cardinality of each set."""

    def __init__(self, registers: np.ndarray, cardinalities: np.ndarray) -> None:
        self._registers = registers
        self._filled = registers < BORROWED
        # Probability that a bucket's minimum has 0, 1, 2, ... leading zeros.
        survival_probs = (
            1 - 0.5 ** np.arange(MAX_ZEROS + 2) / BUCKETS
        ) ** cardinalities[:, None]
        self._zero_chances = np.diff(survival_probs, axis=1)

    def jaccard(
        self, query: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's estimated similarity to the query and the bucket count used."""
        is_match = (
            self._registers[candidates] == self._registers[query]
        ) & self._filled[query]
        n_buckets = np.count_nonzero(
            self._filled[candidates] | self._filled[query], axis=1
        )
        n_matches = np.count_nonzero(is_match, axis=1) - self.expected_collisions(
            query, candidates
        )
        return n_matches / n_buckets, n_buckets

    def expected_collisions(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the expected number of register collisions for disjoint sets of these sizes."""
        zero_match_probs = self._zero_chances[candidates] @ self._zero_chances[query]
        return BUCKETS * zero_match_probs / (1 << MANTISSA_BITS)
