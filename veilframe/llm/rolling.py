"""Rolling hashes for hashing any range of a sequence in constant time."""

import numpy as np

# Any odd number with well-mixed bits will do; this is 2**64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15


class RangeHasher:
    """Polynomial rolling hash modulo 2**64. Equal ranges have equal hashes regardless of position.

    Only the high bits are well mixed. Adversarial input can force collisions, so use these hashes
    only where a collision costs extra work or a little accuracy. The power tables grow on demand.
    """

    def __init__(self) -> None:
        self._powers = self._inverses = self._sums = np.empty(0, np.uint64)

    def load(self, values: np.ndarray) -> "RangeHasher":
        """Set the sequence of unsigned integers to hash and precompute its prefix sums."""
        size = len(values) + 1
        if size > len(self._powers):
            self._powers, self._inverses = (
                np.cumprod(np.full(size + size // 4, factor, np.uint64))
                for factor in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
            )
            self._powers *= np.uint64(HASH_BASE)
        self._sums = np.zeros(size, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=self._sums[1:])
        return self

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of each sliding window of ``width`` values, indexed by start offset."""
        sums = self._sums[width:] - self._sums[:-width]
        return sums * self._inverses[: len(sums)]
