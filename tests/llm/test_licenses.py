"""Test license detection against a brute-force scan and on notices with small wording variations."""

import random

import pytest

from marketlens.llm import jobs
from marketlens.llm.license_templates import DEFAULT_TEMPLATES, Template
from marketlens.llm.licenses import build_license_index, scan_licenses
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    write_tables,
    documents,
    tokenize_normalized,
    generate_words,
    read_sample_rows,
)

PHRASES = {
    "cc-by": ["cc", "by"],
    "gpl": ["general", "public", "license"],
    "reserved": ["all", "rights", "reserved"],
}
NOTICES = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "Licensed under the Apache License, Version 1.1.": "",
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "See the GNU Lesser General Public License": "gpl,lgpl",
    "// SPDX-License-Identifier: MPL-2.0": "mpl-2.0",
    "Permission is hereby granted, free of charge, to anyone obtaining a copy of this fine program and associated "
    "documentation files (the Software), to deal in the Software without restriction": "mit",
    "Permission is hereby granted, for a charge, to any person obtaining a copy of this software and associated "
    "documentation files (the Software), to deal in the Software without restriction": "",
    "the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
    "License": "gpl,lgpl,lgpl-2.1",
    "Under the GNU Affero General Public License, version 3.": "agpl,agpl-3.0,gpl",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd,bsd-3-clause",
    "Available under the terms of the Eclipse Public License 2.0": "epl-2.0",
    "The painter took some artistic license.": "",
    "Er kam mit der Bahn, and the license was public in general.": "",
}


def expected_license_matches(doc_id, text):
    words = tokenize_normalized(text)
    matches = [
        (pos, label)
        for label, phrase in PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase)] == phrase
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_report_detects_base_phrases_and_license_notices(spark, tiny_dir, tmp_path):
    rng = random.Random(7)
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "general public",
        "license",
        "all rights",
        "Reserved.",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *read_sample_rows(spark, tiny_dir),
        *enumerate(NOTICES, 7000),
        *((8000 + i, " ".join(rng.choices(fragments, k=i % 9))) for i in range(400)),
        (6000, " ".join(generate_words("long", 200_000)) + " All rights reserved"),
        (6001, "cc by " * 20_000),
    ]
    report = jobs.license_report(
        spark, write_tables(tmp_path, documents=documents(spark, rows))
    ).collect()
    assert_same_rows(
        [row[:6] for row in report], [expected_license_matches(*row) for row in rows]
    )
    labels = {row.doc_id: row.labels for row in report}
    assert [labels[doc_id] for doc_id, _ in enumerate(NOTICES, 7000)] == list(
        NOTICES.values()
    )
    assert all(
        0.6 <= row.score <= 1 if row.labels else row.score == 0 for row in report
    )


def test_only_rare_words_are_indexed_and_coverage_is_weighted(spark):
    rows = [
        (0, "so the quux zork deal"),
        (1, "zork deal"),
        (2, "quux zork deal"),
        *((3, "the deal"),) * 50,
    ]
    docs_df = documents(spark, rows)
    index = build_license_index(
        docs_df, [Template("own", "the quux {zork deal}")], min_coverage=0.7
    )
    assert index.vocabulary.take(index.anchors[:, 0]).to_pylist() == [b"quux"]
    matches = {
        row.doc_id: row.matches for row in scan_licenses(docs_df, index).collect()
    }
    assert matches[0] == [(0, "own", 3, 5, 1.0)] and matches[1] == matches[3] == []
    assert 0.85 < matches[2][0].coverage < 0.95


def test_default_templates_match_own_text_with_full_coverage(spark):
    docs_df = documents(
        spark,
        [
            (i, f"so {template.wording} it")
            for i, template in enumerate(DEFAULT_TEMPLATES)
        ],
    )
    for row in scan_licenses(docs_df, build_license_index(docs_df)).collect():
        assert [
            match.coverage for match in row.matches if match.template == row.doc_id
        ] == [1]


def test_template_requires_key_phrase():
    with pytest.raises(ValueError, match="no key phrase"):
        Template("own", "some {...} words")


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        jobs.license_report(
            spark, write_tables(tmp_path, documents=documents(spark, []))
        ).collect()
        == []
    )
