"""Tests for sequence packing: lossless token round trips, and bin completion against exhaustive search."""

import os
import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketlens.llm import jobs, packing
from marketlens.llm.bin_completion import best_fit_decreasing, lower_bound, pack_lengths
from marketlens.llm.tokenization import TextEncoder
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    write_tables,
    documents,
    generate_words,
    read_sample_rows,
)


def tokenizer_path(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_into_token_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def count_gapless_sequences(chunks, capacity):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda row: row.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def min_bin_count(lengths, capacity):
    @cache
    def solve_subset(mask):
        candidates = []
        for i, length in enumerate(lengths):
            if mask >> i & 1:
                bins, fill = solve_subset(mask ^ 1 << i)
                candidates.append(
                    (bins, fill + length)
                    if fill + length <= capacity
                    else (bins + 1, length)
                )
        return min(candidates, default=(0, capacity))

    return solve_subset(2 ** len(lengths) - 1)[0]


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, improved_count = random.Random(1), 0
    for _ in range(400):
        capacity = rng.choice([20, 50, 100])
        lengths = [
            rng.randint(capacity // 6, capacity * rng.choice([2, 3]) // 5)
            for _ in range(10)
        ]
        bins = pack_lengths(lengths, capacity, 10**6)
        assert sorted(length for items in bins for length in items) == sorted(lengths)
        assert max(map(sum, bins)) <= capacity
        assert (
            lower_bound(lengths, capacity)
            <= len(bins)
            == min_bin_count(lengths, capacity)
        )
        improved_count += len(bins) < len(best_fit_decreasing(lengths, capacity))
    assert improved_count > 10


def test_search_falls_back_to_best_fit_at_step_limit():
    lengths = [5, 4, 4, 3, 2, 2]
    assert pack_lengths(lengths, 10, 0) == best_fit_decreasing(lengths, 10)
    assert (
        len(best_fit_decreasing(lengths, 10)),
        len(pack_lengths(lengths, 10, 100)),
    ) == (3, 2)


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_segmented_encoding_matches_tokenizer_ids(name):
    # Fuzz with characters and fragments that could shift a segment boundary.
    fragments = [
        *"ab Z1.,'\n\t\r  \x00\x1c\x85\xa0é×ß\u1680\u2003\u2028\u3000漢😀",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    rng = random.Random(2)
    texts = [
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)),
        "",
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    ids, offsets = TextEncoder(tokenizer.to_str()).encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_layout_preserves_all_tokens(spark, tiny_dir, tmp_path):
    boundary_rows = [(7000 + size, " a" * size) for size in (2046, 2047, 2048, 4095)]
    rows = [
        *EDGE_CASE_ROWS,
        *boundary_rows,
        (6000, " ".join(generate_words("long", 50_000))),
        *read_sample_rows(spark, tiny_dir),
    ]
    layout = jobs.packed_pieces(
        spark, write_tables(tmp_path, documents=documents(spark, rows))
    ).collect()
    assert_same_rows(
        [row[:5] for row in layout],
        [
            (*rest, zlib.crc32(ids))
            for *rest, ids in split_into_token_chunks(rows, 2048)
        ],
    )
    assert (
        count_gapless_sequences(layout, 2048)
        <= lower_bound([row.length for row in layout], 2048) + 1
    )


def test_packing_reaches_lower_bound_and_beats_best_fit_on_sample(spark, tiny_dir):
    layout = jobs.packed_pieces(spark, tiny_dir).collect()
    lengths = [row.length for row in layout]
    assert (
        count_gapless_sequences(layout, 2048)
        == lower_bound(lengths, 2048)
        < len(best_fit_decreasing(lengths, 2048))
    )


def test_tokens_round_trip_across_multiple_shards(spark):
    rows = [
        *(
            (doc_id, " ".join(generate_words(doc_id, doc_id % 30)))
            for doc_id in range(150)
        ),
        *[(7, "a hot row")] * 100,
    ]
    chunks_df = packing.tokenise_and_split(
        documents(spark, rows), tokenizer_path(), capacity=64
    )
    packed_df = packing.pack_pieces(
        chunks_df.selectExpr("*", "1 AS shard", "2 AS offset"),
        capacity=64,
        shard_pieces=60,
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    layout = packed_df.collect()
    assert count_gapless_sequences(layout, 64) == len(sequences)
    restored = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in layout
    ]
    assert_same_rows(restored, split_into_token_chunks(rows, 64))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, tmp_path, rows):
    expected = [(1, 0, 0, 1, zlib.crc32(bytes(4)), 0, 0)] * len(rows)
    assert (
        jobs.packed_pieces(
            spark, write_tables(tmp_path, documents=documents(spark, rows))
        ).collect()
        == expected
    )
