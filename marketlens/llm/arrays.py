"""NumPy helpers for processing the text in Arrow batches as arrays of bytes and words.

Tasks process one chunk of whole texts at a time, so memory usage depends on the chunk size or the
longest single text, never on the partition size.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlens.functions.hashing import GOLDEN_RATIO, mix

CHUNK_BYTES = 2**20
SPACE = 0x20

# Byte translation tables that lowercase A-Z and map every separator to a space.
_LOWERCASE_TABLE = bytes(range(256)).lower()
WHITESPACE_SPLIT_TABLE = bytes(
    SPACE if 0x09 <= byte <= 0x0D else byte for byte in _LOWERCASE_TABLE
)
PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else SPACE for byte in _LOWERCASE_TABLE
)


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices, each weighing at most `limit` plus the weight of its first item."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // limit)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(weights)])
        if stop > start
    )


def chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES, row_bytes: int = 16
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `size` bytes, counting each row's `text` plus `row_bytes` of overhead."""
    for batch in batches:
        for row_slice in chunk_by_weight(
            pc.binary_length(batch["text"]).to_numpy() + row_bytes, size
        ):
            yield batch[row_slice]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + size - 1`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from `data` and byte offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def encode_padded_texts(
    texts: pa.Array, prefix: bytes, suffix: bytes, table: bytes | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of the texts, each padded with `prefix` and `suffix` and translated by `table`."""
    padded = pc.binary_join_element_wise(prefix, texts.cast(pa.binary()), suffix, b"")
    offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
    data = padded.buffers()[2][: offsets[-1]].to_pybytes()
    return np.frombuffer(data.translate(table) if table else data, np.uint8), offsets


def sliding_window_ints(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read an integer of type `dtype` at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts: `data[starts[i]:ends[i]]` is word `i`, and `bounds` holds per-text word offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            self.data[self.data != SPACE], sizes_to_offsets(self.ends - self.starts)
        ).cast(pa.binary())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        block_counts = (self.ends - self.starts + 7) >> 3
        block_idx = concat_ranges(np.zeros_like(block_counts), block_counts)
        block_starts = np.repeat(self.starts, block_counts) + 8 * block_idx
        excess_bits = (
            8 * np.maximum(block_starts + 8 - np.repeat(self.ends, block_counts), 0)
        ).view(np.uint64)
        blocks = sliding_window_ints(self.data, "<u8")[block_starts] << excess_bits
        block_hashes = mix(
            blocks
            + (excess_bits + np.uint64(64) * block_idx.view(np.uint64) + np.uint64(1))
            * GOLDEN_RATIO
        )
        return np.diff(
            np.cumsum(block_hashes)[np.cumsum(block_counts) - 1], prepend=np.uint64(0)
        )


def split_words(
    texts: pa.Array, separators: bytes = PUNCTUATION_SPLIT_TABLE
) -> TokenizedTexts:
    """Lowercase A-Z and split on whitespace or on all non-alphanumeric ASCII characters, depending on `separators`."""
    data, text_offsets = encode_padded_texts(texts, b" ", b" ", separators)
    in_word = data != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    return TokenizedTexts(
        data,
        boundaries[0::2],
        boundaries[1::2],
        np.searchsorted(boundaries[0::2], text_offsets),
    )
