"""Tests for the CLI, ad hoc SQL and the three-stage pipeline."""

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from marketlens import cli
from marketlens.plans.ad_hoc import run_sql
from marketlens.plans.requests import predict_single_requests
from marketlens.sources.storage import read_published
from tests.brute_force import run_reference_query
from tests.compare import assert_same_rows


def test_cli_runs_job(spark, tiny_dir, tmp_path, capsys):
    cli.main(
        [
            "top_states_by_orders",
            "--data-dir",
            tiny_dir,
            "--count",
            "3",
            "--save-to",
            str(tmp_path),
        ]
    )
    assert "customer_state" in capsys.readouterr().out
    assert read_published(spark, str(tmp_path)).count() == 3


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for args in [[], *([name] for name in cli.jobs())]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
        assert "usage: marketlens" in capsys.readouterr().out


def test_ad_hoc_sql_supports_views_and_sqlite_time_functions(spark, tiny_dir):
    query = """
        SELECT strftime('%Y-%m', m.order_purchase_timestamp) AS month,
               round(avg(julianday(o.order_delivered_customer_date) - julianday(o.order_purchase_timestamp)), 4)
        FROM master_orders m JOIN orders o USING (order_id)
        GROUP BY month ORDER BY month"""
    master = run_reference_query("master_orders_build", tiny_dir)
    expected = master.groupby(
        master.order_purchase_timestamp.dt.strftime("%Y-%m")
    ).delivery_time_days.mean()
    assert_same_rows(
        run_sql(spark, tiny_dir, query).dropna().collect(),
        expected.round(4).dropna().items(),
    )
