"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford 2019) over word shingles.

Each shingle is hashed with its occurrence index, so repeated shingles count as often as they occur. A
sketch takes the few shingles with the smallest hashes and lists them in text order. Two texts get
the same sketch only if they share those shingles in the same order, which makes the sketch
sensitive to edit similarity and not just to set overlap.
"""

import numpy as np
import pyarrow as pa

from marketlens.functions.hashing import GOLDEN_RATIO, mix
from marketlens.llm.arrays import (
    sizes_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    run_start_mask,
    split_words,
)

_POSITION_MASK = np.uint64(2**32 - 1)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `width`-word shingles and per-text offsets. A shorter text yields one shingle."""
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that a short one still fills a shingle.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
    hashes = padded[: len(padded) - width + 1].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_RATIO
        hashes += padded[offset : offset + len(hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, 1)
    return hashes[
        concat_ranges(sizes_to_offsets(word_counts + width)[:-1], shingle_counts)
    ], sizes_to_offsets(shingle_counts)


def hash_with_occurrence_index(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each shingle together with the number of its earlier occurrences in the same text."""
    text_shingle_keys = hashes + mix(offsets_to_group_ids(offsets).view(np.uint64))
    order = np.argsort(text_shingle_keys, kind="stable")
    indices = np.arange(len(order))
    occurrence_index = np.empty(len(order), np.uint64)
    occurrence_index[order] = indices - np.maximum.accumulate(
        indices * run_start_mask(text_shingle_keys[order])
    )
    return mix(hashes + occurrence_index * GOLDEN_RATIO)


def sketches(
    occurrence_hashes: np.ndarray,
    offsets: np.ndarray,
    num_sketches: int,
    num_minima: int,
) -> np.ndarray:
    """For each text (row) and hash function (column), hash the `num_minima` smallest shingles in text order."""
    seeds = mix(
        np.arange(1, num_sketches + 1, dtype=np.uint64) * GOLDEN_RATIO
    ) | np.uint64(1)
    positions = np.arange(len(occurrence_hashes), dtype=np.uint64)
    signatures = np.tile(seeds, (len(offsets) - 1, 1))
    for sketch_index, seed in enumerate(seeds):
        # Pack the position into the low bits so that the minimum also gives the argmin.
        values = occurrence_hashes * seed
        values &= ~_POSITION_MASK
        values |= positions
        min_positions = []
        for _ in range(num_minima):
            min_positions.append(
                np.minimum.reduceat(values, offsets[:-1]) & _POSITION_MASK
            )
            values[min_positions[-1]] |= ~_POSITION_MASK
        for position in np.sort(min_positions, axis=0):
            signatures[:, sketch_index] = mix(
                signatures[:, sketch_index] ^ occurrence_hashes[position]
            )
    return signatures.view(np.int64)
