"""Edit distance threshold checks using banded bit-parallel alignment.

An alignment with at most k edits stays within a band of k + 1 diagonals (Ukkonen 1985). Each column
of that band is computed with a few bit-vector operations on arbitrary-precision integers (Myers 1999).
"""

import numpy as np

_FIRST_BAND = 1024
_COLUMNS_AT_ONCE = 128


def within_edit_distance(
    first: np.ndarray, second: np.ndarray, max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between the sequences is at most `max_distance`."""
    longer, shorter = sorted((first, second), key=len, reverse=True)
    for _ in ("start", "end"):
        mismatches = np.flatnonzero(longer[: len(shorter)] != shorter)
        prefix_len = mismatches[0] if len(mismatches) else len(shorter)
        longer = longer[prefix_len:][::-1]
        shorter = shorter[prefix_len:][::-1]
    if len(longer) - len(shorter) > max_distance:
        return False
    # Start with a narrow band, which is enough for long near-duplicates with few edits.
    band = min(max_distance, len(longer) - len(shorter) + _FIRST_BAND)
    while _banded_edit_distance(longer, shorter, band) > max_distance:
        if band == max_distance:
            return False
        band = min(max_distance, 4 * band)
    return True


def _banded_edit_distance(longer: np.ndarray, shorter: np.ndarray, band: int) -> int:
    """Return an upper bound on the edit distance, which is exact if the distance is at most `band`."""
    margin = (band - (len(longer) - len(shorter))) // 2
    # `score` is the current column's value at row `top`. In Myers' notation, the bit vectors
    # `pv` and `mv` mark the +1 and -1 vertical deltas below it, and `ph` and `mh` the horizontal deltas.
    top = bottom = score = pv = mv = 0
    for column in range(0, len(shorter), _COLUMNS_AT_ONCE):
        block = shorter[column : column + _COLUMNS_AT_ONCE]
        shift = max(column - margin, 0) - top
        score += (
            (pv & (1 << shift) - 1).bit_count()
            - (mv & (1 << shift) - 1).bit_count()
            + len(block)
        )
        top, overlap, bottom = (
            top + shift,
            bottom - top - shift,
            min(column + len(block) + band - margin, len(longer)),
        )
        row_mask = (1 << bottom - top) - 1
        pv = pv >> shift | row_mask >> overlap << overlap
        mv = mv >> shift
        for packed in np.packbits(
            block[:, None] == longer[top:bottom], axis=1, bitorder="little"
        ):
            match_mask = int.from_bytes(packed, "little")
            diagonal_zero = ((match_mask & pv) + pv ^ pv) | match_mask | mv
            ph = (mv | row_mask ^ (diagonal_zero | pv)) << 1 | 1
            mh = (diagonal_zero & pv) << 1
            pv = (mh | row_mask ^ (diagonal_zero | ph)) & row_mask
            mv = diagonal_zero & ph & row_mask
    return score + pv.bit_count() - mv.bit_count() + len(longer) - bottom
