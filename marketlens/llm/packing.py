"""Pack tokenised documents into training sequences with as little padding as possible.

Only documents longer than a sequence are split. The pieces are hash-partitioned into shards of a fixed
target size, and each shard is packed by bin completion in its own task, using only the lengths. A shard
fills thousands of sequences, so packing shards independently adds little padding.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from marketlens.llm import corpus
from marketlens.llm.arrays import (
    CHUNK_BYTES,
    sizes_to_offsets,
    to_binary_array,
    chunks,
    offsets_to_group_ids,
    concat_ranges,
    chunk_by_weight,
)
from marketlens.llm.bin_completion import pack_lengths
from marketlens.llm.tokenization import TextEncoder
from marketlens.session import shuffle_partitions
from marketlens.sources.storage import materialize

MAX_SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0
PIECES_PER_SHARD = 20_000
MAX_SEARCH_STEPS = 3000

# Larger batches contain more repeated words, which are encoded only once.
_ENCODE_BATCH_BYTES = 16 * 2**20
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenise_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenise each text, append `eos_token_id`, and split into `capacity`-token pieces; only the first may be shorter.

    Each piece has its document's `doc_id`, its `piece` index, the `start` and `length` of its tokens, and
    their `ids` as little-endian unsigned 32-bit integers. A null or empty text yields only the EOS token.
    Null document ids are preserved, duplicate rows each produce pieces, and other columns are ignored.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in chunks(batches, _ENCODE_BATCH_BYTES):
            encoder = encoder or TextEncoder(tokenizer_broadcast.value)
            token_ids, offsets = encoder.encode(chunk["text"])
            for doc_slice in chunk_by_weight(np.diff(offsets), CHUNK_BYTES):
                doc_offsets = offsets[doc_slice.start : doc_slice.stop + 1]
                ids_with_eos = np.insert(
                    token_ids[doc_offsets[0] : doc_offsets[-1]],
                    doc_offsets[1:] - doc_offsets[0],
                    eos_token_id,
                )
                yield _build_piece_batch(
                    chunk["doc_id"][doc_slice],
                    ids_with_eos,
                    np.diff(doc_offsets) + 1,
                    capacity,
                )

    return (
        corpus.select_texts(docs)
        .drop("text_hash")
        .mapInArrow(tokenise_batches, _PIECES_SCHEMA)
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    shard_pieces: int = PIECES_PER_SHARD,
    max_steps: int = MAX_SEARCH_STEPS,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it. Sequences are filled contiguously from 0.

    The input requires `doc_id`, `piece` and a `length` from 1 to `capacity`; other columns are preserved.
    A search that reaches `max_steps` falls back to the best packing so far, so every piece is
    always assigned. Pieces of equal length are assigned in id order. Empty input returns no rows.
    """
    unassigned = pieces.drop("sequence_id", "offset")
    # Sharding on a materialized row id distributes even identical pieces evenly and is deterministic across retries.
    indexed = materialize(
        unassigned.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("serial")
        )
    )
    num_shards = max(1, math.ceil(indexed.count() / shard_pieces))

    def pack_shard(table: pa.Table) -> pa.Table:
        sorted_pieces = table.sort_by(
            [("doc_id", "ascending"), ("piece", "ascending"), ("serial", "ascending")]
        )
        bin_ids, offsets = _assign_bins(
            sorted_pieces["length"].to_pylist(), capacity, max_steps
        )
        sequence_ids = bin_ids * num_shards + table["shard"][0].as_py()
        return pa.table(
            {
                "serial": sorted_pieces["serial"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    shard_id = pmod(xxhash64("serial"), lit(num_shards)).cast("int")
    sharded = indexed.select(
        "serial", "row.doc_id", "row.piece", "row.length", shard_id.alias("shard")
    )
    by_shard = sharded.repartitionById(
        min(num_shards, shuffle_partitions(pieces.sparkSession)), "shard"
    ).groupBy("shard")
    assignments = by_shard.applyInArrow(
        pack_shard, "serial long, sequence_id long, offset long"
    )
    return indexed.join(assignments, "serial").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, its `length`, and the `doc_ids` and `offsets` of its pieces in order."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            "length",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_index = offsets_to_group_ids(sizes_to_offsets(piece_counts))
    piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.where(
        piece_index == 0, (doc_lengths[doc_index] - 1) % capacity + 1, capacity
    )
    offsets = sizes_to_offsets(piece_lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": offsets[:-1] - sizes_to_offsets(doc_lengths)[doc_index],
            "length": piece_lengths,
            "ids": to_binary_array(token_ids.astype("<u4"), 4 * offsets).cast(
                pa.binary()
            ),
        }
    )


def _assign_bins(
    lengths: list[int], capacity: int, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin id and its offset within that bin."""
    slots_by_length = defaultdict(list)
    for bin_id, bin_lengths in enumerate(pack_lengths(lengths, capacity, max_steps)):
        offset = 0
        for length in bin_lengths:
            slots_by_length[length].append((bin_id, offset))
            offset += length
    free_slots = {length: iter(slots) for length, slots in slots_by_length.items()}
    bin_ids, offset = np.array(
        [next(free_slots[length]) for length in lengths], np.int64
    ).T
    return bin_ids, offset
