"""Test line deduplication against a pure-Python reference implementation."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest

from marketlens.llm import jobs
from marketlens.llm.line_dedup import drop_shared_lines
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    write_tables,
    documents,
    lower_ascii,
    generate_words,
    read_sample_rows,
)

FOOTER = "Subscribe to our newsletter"
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (5000 + i, f"{FOOTER}\nown line {i}\n\t{FOOTER.upper()} \r\n")
        for i in range(300)
    ),
    (None, FOOTER),
    *(
        (6000 + i, "é" * 19 + "\n" + "é" * 20 + "\n" + "Éé"[i % 2] * 21)
        for i in range(3)
    ),
    *[(6100, "the same long line in one repeated row")] * 3,
    (6101, "\n".join(["one document that repeats its line"] * 4)),
    (
        4000,
        "\n".join(
            f"{word} {i} is a line of its own\n{FOOTER}"
            for i, word in enumerate(generate_words(0, 30_000))
        ),
    ),
]


def expected_line_dedup(rows):
    def normalize_line(line):
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


@pytest.mark.usefixtures("as_if_large")
def test_report_matches_reference_without_python_udfs(
    spark, tiny_dir, tmp_path, capsys
):
    rows = ROWS + read_sample_rows(spark, tiny_dir)
    report_df = jobs.line_dedup_report(
        spark, write_tables(tmp_path, documents=documents(spark, rows))
    )
    expected = [
        (*fields, sha256(text.encode()).hexdigest())
        for *fields, text in expected_line_dedup(rows)
    ]
    assert_same_rows(report_df.collect(), expected)
    report_df.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)


def test_drop_shared_lines_preserves_schema_and_updates_n_chars(spark):
    docs_df = documents(
        spark, [(*row, -1) for row in ROWS], "doc_id long, text string, n_chars long"
    )
    deduped_df = drop_shared_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, deduped_text, len(deduped_text)) if num_dropped else (doc_id, text, -1)
        for (_, text), (doc_id, _, num_dropped, deduped_text) in zip(
            ROWS, expected_line_dedup(ROWS)
        )
    ]
    assert_same_rows([row[:3] for row in deduped_df.collect()], expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        jobs.line_dedup_report(
            spark, write_tables(tmp_path, documents=documents(spark, []))
        ).collect()
        == []
    )
