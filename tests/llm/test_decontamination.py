"""Test phrase and proximity search against a brute-force scan."""

from hashlib import sha256
from itertools import combinations

import pytest

from marketlens.llm import decontamination, jobs
from marketlens.sources.storage import materialize
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    write_tables,
    documents,
    tokenize_normalized,
    generate_words,
    read_sample_rows,
)

BENCHMARK_SCHEMA = "item_id long, text string"
PASSAGE = generate_words("passage", 30)
BENCHMARK = [
    (1002, " ".join(PASSAGE)),
    (1002, " ".join(PASSAGE)),
    (10010, " ".join(PASSAGE[5:18]).upper()),
    (1003, "is there, twice?"),
    (1004, "la " * 40),
    (1005, None),
    (1006, " ... "),
    (None, "quite different"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (8001, " ".join(PASSAGE[:9])),
    (8002, " ".join(PASSAGE[9:17])),
    (
        8003,
        "Start: "
        + ",\n".join(PASSAGE[3:20]).title()
        + " and "
        + " ".join(PASSAGE[20:]),
    ),
    (8004, " ".join(generate_words("long", 150_000) + PASSAGE[:10])),
    (8005, "la " * 5000),
    (8006, " ".join([*PASSAGE[20:25], "inserted", *PASSAGE[25:]])),
]


def extract_ngrams(text, n):
    words = tokenize_normalized(text)
    return {
        tuple(words[pos : pos + n])
        for pos in range(max(len(words) - n, 0) + 1)
        if words
    }


def expected_contamination(rows, benchmark):
    item_ids_by_ngram = {}
    for item_id, text in benchmark:
        for ngram in extract_ngrams(text, 10):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        words = tokenize_normalized(text)
        matched_positions = set()
        matched_item_ids = set()
        for n in ngram_sizes:
            for pos in range(len(words) - n + 1):
                if item_ids := item_ids_by_ngram.get(tuple(words[pos : pos + n])):
                    matched_positions.update(range(pos, pos + n))
                    matched_item_ids |= item_ids - {None}
        digest = sha256(
            ",".join(sorted(map(str, matched_item_ids))).encode()
        ).hexdigest()
        yield doc_id, len(words), len(matched_positions), len(
            matched_item_ids
        ), digest, bool(matched_positions)


def test_report_matches_brute_force_scan(spark, tiny_dir, tmp_path):
    rows = ROWS + read_sample_rows(spark, tiny_dir)
    benchmark = BENCHMARK + read_sample_rows(
        spark, tiny_dir, "benchmark", ("item_id", "text")
    )
    data_dir = write_tables(
        tmp_path,
        documents=documents(spark, rows),
        benchmark=documents(spark, benchmark, BENCHMARK_SCHEMA),
    )
    report = jobs.benchmark_contamination(spark, data_dir).collect()
    assert_same_rows(
        [row[:6] for row in report], expected_contamination(rows, benchmark)
    )
    assert [
        (row.contaminated, row.n_near_items) for row in report if row.doc_id == 8006
    ] == [(False, 1)]


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force_across_segments_and_blocks(spark, slop):
    rows = [(i, " ".join(generate_words(i, i % 40, vocabulary=6))) for i in range(80)]
    benchmark = [
        (i, " ".join(generate_words(f"item{i}", 2 + i, vocabulary=7))) for i in range(6)
    ]
    expected = set()
    for doc_id, text in rows:
        words = tokenize_normalized(text)
        for item_id, item_text in benchmark:
            for ngram in extract_ngrams(item_text, 4):
                spans = {
                    (positions[0], positions[-1])
                    for offset in range(len(words))
                    for positions in combinations(
                        range(offset, min(offset + len(ngram) + slop, len(words))),
                        len(ngram),
                    )
                    if tuple(words[pos] for pos in positions) == ngram
                }
                for first, last in spans:
                    if sum(first <= start and end <= last for start, end in spans) == 1:
                        is_exact = last - first + 1 == len(ngram)
                        expected |= {
                            (doc_id, str(item_id), is_exact, pos)
                            for pos in range(first, last + 1)
                        }

    index_df = materialize(
        decontamination.build_index(documents(spark, rows), segment_bytes=1500)
    )
    assert index_df.select("segment").distinct().count() > 5
    matches = decontamination.search_index(
        index_df, documents(spark, benchmark, BENCHMARK_SCHEMA), 4, slop, block_bytes=70
    ).collect()
    actual = [
        (row.doc_id, row.item_id, row.exact, pos)
        for row in matches
        for pos in range(row.start, row.end)
    ]
    assert sorted(actual) == sorted(expected)


def test_drop_contaminated_filters_each_row_independently(spark):
    docs_df = documents(spark, ROWS)
    clean_df = decontamination.drop_contaminated(
        docs_df, documents(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    expected = [
        row
        for row, report_row in zip(ROWS, expected_contamination(ROWS, BENCHMARK))
        if not report_row[-1]
    ]
    assert_same_rows([row[:2] for row in clean_df.collect()], expected)


@pytest.mark.parametrize(
    ("rows", "benchmark"),
    [([], BENCHMARK), (EDGE_CASE_ROWS, []), (EDGE_CASE_ROWS[:2], BENCHMARK)],
)
def test_handles_empty_documents_or_benchmark(spark, tmp_path, rows, benchmark):
    data_dir = write_tables(
        tmp_path,
        documents=documents(spark, rows),
        benchmark=documents(spark, benchmark, BENCHMARK_SCHEMA),
    )
    report = jobs.benchmark_contamination(spark, data_dir).collect()
    assert_same_rows(
        [row[:6] for row in report], expected_contamination(rows, benchmark)
    )
