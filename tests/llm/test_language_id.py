"""Test language identification against exact kernel ridge regression and on held-out documents."""

import re
import zlib

import numpy as np
import pytest

from marketlens.llm import jobs
from marketlens.llm.language_id import fit_language_id_model, identify_languages
from tests.llm.corpora import EDGE_CASE_ROWS, write_tables, documents, read_sample_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def cosine_kernel(left_texts, right_texts):
    def extract_byte_ngrams(text):
        data = re.sub(rb"[^a-z\x80-\xff]", b" ", f" {text.lower()} ".encode())
        return {
            data[pos : pos + n] for n in range(1, 5) for pos in range(len(data) - n + 1)
        }

    left_ngrams = list(map(extract_byte_ngrams, left_texts))
    right_ngrams = list(map(extract_byte_ngrams, right_texts))
    return np.array(
        [
            [len(a & b) / np.sqrt(len(a) * len(b)) for b in right_ngrams]
            for a in left_ngrams
        ]
    )


def test_matches_exact_kernel_ridge_regression_when_all_rows_are_landmarks(
    spark, tiny_dir
):
    rows = [
        row
        for row in read_sample_rows(spark, tiny_dir, columns=("doc_id", "text", "lang"))
        if len(row[1]) < 1000
    ]
    rows = sorted({row[1]: row for row in rows}.values())
    train, test = rows[:40], rows[40:]
    model = fit_language_id_model(
        documents(spark, train + train[:1] * 500, LABELLED_SCHEMA), ridge=0.1
    )
    targets = np.array(
        [[lang == label for label in model.languages] for _, _, lang in train], float
    )
    texts = [text for _, text, _ in train]
    coefficients = np.linalg.solve(
        cosine_kernel(texts, texts) + 0.1 * np.eye(len(texts)), targets
    )
    expected_scores = cosine_kernel([text for _, text, _ in test], texts) @ coefficients

    predictions = sorted(
        identify_languages(documents(spark, test, LABELLED_SCHEMA), model).collect()
    )
    assert len(test) > 10
    assert [row.lang_pred for row in predictions] == [
        model.languages[i] for i in expected_scores.argmax(axis=1)
    ]
    assert [row.score for row in predictions] == pytest.approx(
        expected_scores.max(axis=1).clip(0, 1), abs=1e-6
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    rows = read_sample_rows(spark, small_dir, columns=("doc_id", "text", "lang"))
    held_out_labels = {
        doc_id: lang
        for doc_id, _, lang in rows
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    masked_rows = [
        (doc_id, text, "leaked" if doc_id in held_out_labels else lang)
        for doc_id, text, lang in rows
    ]
    french_text = " ".join(text for _, text, lang in rows if lang == "fr")
    edge_cases = [
        *((*row, None) for row in EDGE_CASE_ROWS),
        (8000, "12 " * 50_000 + french_text, None),
    ]
    data_dir = write_tables(
        tmp_path, documents=documents(spark, masked_rows + edge_cases, LABELLED_SCHEMA)
    )

    predictions = jobs.document_languages(spark, data_dir).collect()
    predictions_by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == len(masked_rows + edge_cases) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {
        doc_id for doc_id, _, _ in rows if predictions_by_id[doc_id].held_out
    } == held_out_labels.keys()
    assert (
        np.mean(
            [
                predictions_by_id[doc_id].lang_pred == lang
                for doc_id, lang in held_out_labels.items()
            ]
        )
        > 0.99
    )
    assert {row.lang_pred for row in predictions} == {"de", "en", "es", "fr", "und"}
    assert sorted(row.doc_id or 0 for row in predictions if row.lang_pred == "und") == [
        0,
        9001,
        9002,
        9003,
        9004,
    ]
    assert predictions_by_id[8000].lang_pred == "fr"


@pytest.mark.parametrize("rows", [[], [(1, "no label", None), (2, None, "en")]])
def test_predicts_undetermined_without_training_data(spark, rows):
    docs_df = documents(spark, rows, LABELLED_SCHEMA)
    assert sorted(
        identify_languages(docs_df, fit_language_id_model(docs_df)).collect()
    ) == [(row[0], "und", 0) for row in rows]
