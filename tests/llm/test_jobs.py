"""Test the jobs against their reference SQL queries and through the CLI."""

import pytest

from marketlens import cli
from marketlens.llm import definitions, jobs
from marketlens.llm.__main__ import JOBS
from marketlens.sources.storage import read_published
from tests.compare import assert_same_rows, create_duckdb_connection


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.url_verdicts, definitions.URL_VERDICTS_SQL),
        (jobs.line_dedup_report, definitions.LINE_DEDUP_REPORT_SQL),
    ],
    ids=["url_verdicts", "line_dedup_report"],
)
def test_job_matches_reference_query(spark, small_dir, job, statement):
    result_df = job(spark, small_dir)
    with create_duckdb_connection(small_dir) as conn:
        expected = conn.sql(statement)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def test_job_runs_from_cli(spark, tiny_dir, tmp_path):
    cli.main(
        ["url_verdicts", "--data-dir", tiny_dir, "--save-to", str(tmp_path)],
        {job.__name__: job for job in JOBS},
    )
    assert (
        read_published(spark, str(tmp_path)).count()
        == spark.read.parquet(f"{tiny_dir}/pages.parquet").count()
    )
