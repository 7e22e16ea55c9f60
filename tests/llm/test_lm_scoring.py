"""Test context-tree weighting (CTW) against an exact rational reference, and the unigram baseline against token counts."""

import math
import random
import statistics
import zlib
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from marketlens.llm import jobs
from marketlens.llm.lm_scoring import score_documents
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    tokenize_whitespace,
    write_tables,
    documents,
    lower_ascii,
    generate_words,
    read_sample_rows,
)


def get_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse, bit) for each bit of the text and its end marker."""
    data = b"\xff" * depth + (text or "").encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:bit_index], data[pos - depth : pos][::-1], bits[bit_index])
            for bit_index in range(8)
        )


def weighted_probability(events):
    kt_estimate, bit_counts = Fraction(1), Counter()
    for _, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
    if not events or not events[0][0]:
        return kt_estimate
    branches = {context[0] for context, _ in events}
    children = (
        [(context[1:], bit) for context, bit in events if context[0] == byte]
        for byte in branches
    )
    return (kt_estimate + math.prod(map(weighted_probability, children))) / 2


def expected_unigram_scores(rows, is_held_out):
    def tokenize(text):
        return [*tokenize_whitespace(lower_ascii(text)), " "]

    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for token in tokenize(text)
    )
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, is_held_out(doc_id), len(token_counts), sum(
            count > 0 for count in token_counts
        ), total, score


@pytest.mark.parametrize(("depth", "head_events"), [(2, 0), (4, 20), (6, 10_000)])
def test_scores_match_exact_ctw_conditional_probabilities(spark, depth, head_events):
    rows = list(
        enumerate(
            [
                "the cat sat",
                "the cat sat",
                "The hat é the mat",
                "",
                "the rat sat",
                "zoë 漢",
                None,
            ]
        )
    )
    train_events = [
        event
        for doc_id, text in rows
        if doc_id < 4
        for event in get_bit_contexts(text, depth)
    ]
    scores = score_documents(
        documents(spark, rows), col("doc_id") >= 4, depth, head_events
    ).collect()
    assert_same_rows(
        [row[:6] for row in scores],
        expected_unigram_scores(rows, lambda doc_id: doc_id >= 4),
    )
    for row in scores:
        expected, text = 0.0, rows[row.doc_id][1]
        for bit_prefix, context, bit in get_bit_contexts(text, depth):
            events = [event[1:] for event in train_events if event[0] == bit_prefix]
            expected += math.log10(
                weighted_probability([*events, (context, bit)])
                / weighted_probability(events)
            )
        assert row.score == pytest.approx(expected, rel=1e-9)
        assert row.bits_per_byte == pytest.approx(
            -expected / math.log10(2) / (len((text or "").encode()) + 1)
        )


def test_job_matches_unigram_baseline_and_separates_prose_from_noise(
    spark, tiny_dir, tmp_path
):
    def is_held_out(doc_id):
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 7 == 2

    noise_id = next(filter(is_held_out, range(20_000, 20_100)))
    noise = "".join(random.Random(4).choices("abcdefghijklmnopqrstuvwxyz ", k=3000))
    rows = [
        *EDGE_CASE_ROWS,
        (noise_id, noise),
        (None, " ".join(generate_words("long", 200_000))),
        *read_sample_rows(spark, tiny_dir),
    ]
    scores = jobs.language_model_scores(
        spark, write_tables(tmp_path, documents=documents(spark, rows))
    ).collect()
    assert_same_rows(
        [row[:6] for row in scores], expected_unigram_scores(rows, is_held_out)
    )
    assert statistics.median(row.bits_per_byte for row in scores if row.held_out) < 3.2
    assert next(row.bits_per_byte for row in scores if row.doc_id == noise_id) > 6


def test_scores_eight_bits_per_byte_without_training_data(spark):
    (row,) = score_documents(documents(spark, [(1, "abc de")]), lit(True)).collect()
    assert (row.train_tokens, row.base_score, row.bits_per_byte) == (
        0,
        0,
        pytest.approx(8),
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        jobs.language_model_scores(
            spark, write_tables(tmp_path, documents=documents(spark, []))
        ).collect()
        == []
    )
