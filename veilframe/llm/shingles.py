"""Task-local word shingling: hashes for sketches, and collision-free IDs for exact verification.

Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than
the shingle width yields a single shingle, and a text with no words yields none.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# Any odd number with well-mixed bits will do; this is 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles."""
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = word_hashes
    for offset in range(1, min(width, len(words))):
        hashes = hashes[:-1] * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
        hashes += word_hashes[offset:]
    return _sorted_unique(hashes)


class ShingleSets:
    """Shingle sets, dictionary-encoded to avoid collisions. Each text must have at least one word."""

    def __init__(self, texts: Sequence[bytes], width: int) -> None:
        # The empty string is never a real word, so it is safe to use as padding for short texts.
        tokenized = (text.lower().split() for text in texts)
        arrays = [
            pa.array(words + [b""] * (width - len(words)), pa.binary())
            for words in tokenized
        ]
        word_ids = shingle_ids = _dictionary_encode(pa.concat_arrays(arrays))
        for offset in range(1, width):
            shingle_ids = _dictionary_encode(
                pa.array(shingle_ids[:-1] * len(word_ids) + word_ids[offset:])
            )
        bounds = np.cumsum([0, *map(len, arrays)])
        self._sets = [
            _sorted_unique(shingle_ids[start : end - width + 1])
            for start, end in zip(bounds, bounds[1:])
        ]
        self._is_marked = np.zeros(len(shingle_ids), bool)
        self.sizes = np.array([len(shingles) for shingles in self._sets])

    def shared(self, query_idx: int, candidate_indices: np.ndarray) -> np.ndarray:
        """Return the query set's intersection size with each candidate. Needs at least one candidate."""
        self._is_marked[self._sets[query_idx]] = True
        matches = self._is_marked.take(
            np.concatenate([self._sets[i] for i in candidate_indices])
        )
        self._is_marked[self._sets[query_idx]] = False
        sizes = self.sizes[candidate_indices]
        return np.add.reduceat(matches, np.cumsum(sizes) - sizes, dtype=np.int64)


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))
