"""Tests that each corpus pipeline stage processes the output of the previous stage."""

import corpus_pipeline
from marketlens.sources.storage import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, write_tables, documents, generate_words

BENCHMARK_SCHEMA = "item_id long, text string"
FOOTER = "\nAll our offers are made up for this test"


def text(seed, num_words=100):
    return " ".join(generate_words(seed, num_words))


def test_each_stage_removes_expected_documents(spark, tmp_path, monkeypatch):
    rows = [
        *EDGE_CASE_ROWS,
        (1, text("junk").replace(" ", " | ")),
        *((doc_id, text(doc_id) + FOOTER) for doc_id in (2, 3, 4)),
        (5, "too short to hold the footer" + FOOTER),
        (6, text("copied")),
        (7, text("copied") + " with an addition"),
        (8, text("leaky") + " " + text("item", 12)),
        *[(9, text("repeated"))] * 2,
        (None, text("nameless")),
    ]
    docs = documents(spark, rows)
    data_dir = write_tables(
        tmp_path,
        documents=docs,
        benchmark=documents(spark, [(1, text("item", 30))], BENCHMARK_SCHEMA),
    )
    outputs = []

    def materialize_and_record(output):
        outputs.append(materialize(output))
        return outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_record)
    packed_df = corpus_pipeline.run_pipeline(spark, data_dir)
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    assert [
        sorted(row.doc_id or 0 for row in output.collect()) for output in outputs
    ] == [
        [0, 2, 3, 4, 6, 7, 8, 9, 9],
        [0, 2, 3, 4, 6, 7, 8, 9, 9],
        [0, 2, 3, 4, 6, 8, 9],
        [0, 2, 3, 4, 6, 9],
        [0, 2, 3, 4, 6, 9],
    ]
    assert [row.doc_id for row in outputs[-2].collect() if FOOTER in row.text] == [4]
    token_count = sum(len(row.ids) // 4 for row in packed_df.collect())
    assert packed_df.select("sequence_id").distinct().count() == -(-token_count // 2048)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        documents=documents(spark, []),
        benchmark=documents(spark, [], BENCHMARK_SCHEMA),
    )
    assert corpus_pipeline.run_pipeline(spark, data_dir).collect() == []
