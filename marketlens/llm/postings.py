"""Positional posting lists for one chunk of text, with vectorised term lookups."""

import numpy as np

from marketlens.llm.arrays import sizes_to_offsets, concat_ranges

# Greater than any word position, since a text is smaller than 2 GB.
SENTINEL_POSITION = 2**30


class Postings:
    """Inverted index from zero-based term ids to their word positions in ascending order."""

    def __init__(self, terms: np.ndarray, positions: np.ndarray, vocabulary_size: int):
        keys = np.sort((terms.astype(np.int64) << 32) + positions)
        self._keys = np.concatenate([[-(2**62)], keys, [2**62]])
        self.sizes = np.bincount(terms, minlength=vocabulary_size)
        self._starts = sizes_to_offsets(self.sizes) + 1

    def positions(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return (
            self._keys[concat_ranges(self._starts[terms], self.sizes[terms])]
            & 0xFFFFFFFF
        )

    def first_from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position, or `SENTINEL_POSITION` if none."""
        base_keys = np.asarray(terms, np.int64) << 32
        return np.minimum(
            self._keys[np.searchsorted(self._keys, base_keys + positions)] - base_keys,
            SENTINEL_POSITION,
        )

    def last_until(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last occurrence at or before the given position, or `-SENTINEL_POSITION` if none."""
        base_keys = np.asarray(terms, np.int64) << 32
        return np.maximum(
            self._keys[np.searchsorted(self._keys, base_keys + positions, "right") - 1]
            - base_keys,
            -SENTINEL_POSITION,
        )
