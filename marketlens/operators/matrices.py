"""Process batches of rows as NumPy arrays, for numeric operations that SQL cannot express."""

import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from operator import add, itemgetter
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

_FAN_IN = 16


@dataclass(frozen=True)
class PairCounts:
    """Pairs of counts encoded as complex numbers. `decide` computes the final result from the aggregated counts."""

    counts: np.ndarray
    decide: Callable[[np.ndarray], Any]


@dataclass(frozen=True)
class PackedPairCounts:
    """Sparse encoding of `PairCounts` for shuffling. Each part holds a bitmap of non-zero cells and their counts."""

    shape: tuple[int, ...]
    parts: tuple[tuple[np.ndarray, np.ndarray], ...]
    decide: Callable[[np.ndarray], Any]

    def __add__(self, other: Self) -> Self:
        return replace(self, parts=self.parts + other.parts)

    def unpacked(self) -> PairCounts:
        """Sum the parts into a dense `PairCounts`."""
        total = np.zeros(math.prod(self.shape), complex)
        for bitmap, counts in self.parts:
            total[np.flatnonzero(np.unpackbits(bitmap).view(bool))] += counts.astype(
                float
            ).view(complex)
        return PairCounts(total.reshape(self.shape), self.decide)


Sums = dict[Hashable, Any]


def pack_counts(value: Any) -> Any:
    """Convert a `PairCounts` to its sparse encoding; return any other value unchanged."""
    if not isinstance(value, PairCounts):
        return value
    is_nonzero = value.counts != 0
    counts = value.counts[is_nonzero].view(float)
    part = np.packbits(is_nonzero), counts.astype(
        np.min_scalar_type(int(counts.max(initial=0)))
    )
    return PackedPairCounts(value.counts.shape, (part,), value.decide)


def settled(total: Any) -> Any:
    """Finalize a fully aggregated `PairCounts` by applying `decide`; return any other total unchanged."""
    return total.decide(total.counts) if isinstance(total, PairCounts) else total


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def to_columns(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return the transpose of `to_matrix`, with each feature's values contiguous in memory."""
    return np.ascontiguousarray(to_matrix(vectors, width).T)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_blocks(df: DataFrame, pack: Callable[[pa.RecordBatch], dict]) -> RDD[dict]:
    """Pack each batch of rows into a block of named arrays, for iterative solvers.

    Blocks are returned as an RDD to avoid query planning on every pass, which would
    take as long as a small pass itself.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"block": [pickle.dumps(pack(batch))]})

    return df.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def sum_over_blocks(blocks: RDD[dict], compute_stats: Callable[[dict], Sums]) -> Sums:
    """Sum per-block arrays and `PairCounts` by name. Only the finalized totals are collected to the driver.

    Each name has its own tree aggregation, in partition order, so no task receives more than a few of
    its partial sums and floating-point rounding is deterministic.
    """

    def sum_partition(partition_id: int, partition: Iterator[dict]) -> Iterator[tuple]:
        sums = (
            {name: pack_counts(value) for name, value in compute_stats(block).items()}
            for block in partition
        )
        return (
            ((name, partition_id), value)
            for name, value in reduce(_merge_sums, sums, {}).items()
        )

    parts, count = (
        blocks.mapPartitionsWithIndex(sum_partition),
        blocks.getNumPartitions(),
    )
    while count > 1:
        parts, count = parts.map(_key_by_parent).groupByKey(count).mapValues(
            _sum_in_order
        ), math.ceil(count / _FAN_IN)
    return {
        name: total
        for (name, _), total in parts.mapValues(_unpack_counts)
        .mapValues(settled)
        .collect()
    }


def _key_by_parent(part: tuple) -> tuple:
    (name, index), value = part
    return (name, index // _FAN_IN), (index, pack_counts(value))


def _sum_in_order(parts: Iterable[tuple[int, Any]]) -> Any:
    return _unpack_counts(
        reduce(add, map(itemgetter(1), sorted(parts, key=itemgetter(0))))
    )


def _unpack_counts(value: Any) -> Any:
    return value.unpacked() if isinstance(value, PackedPairCounts) else value


def _merge_sums(left: Sums, right: Sums) -> Sums:
    return left | {
        name: left[name] + value if name in left else value
        for name, value in right.items()
    }
