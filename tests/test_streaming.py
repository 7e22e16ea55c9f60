"""Verify that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import json
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketlens.models.store import load_model
from marketlens.plans import streams
from marketlens.plans import requests as batch_jobs
from marketlens.plans.inputs import load_orders
from marketlens.sources.schemas import TABLES
from marketlens.sources.tables import read_table, create_small_table
from marketlens.streaming import requests
from marketlens.streaming.reviews import SELLER_RECORD_COLUMNS, start_seller_records
from marketlens.streaming.runner import read_table_stream
from marketlens.streaming.upserts import UpsertTable
from tests.brute_force import SavedModel, parse_body, predict_probability
from tests.compare import assert_matches_reference_query, assert_same_rows


def simulate_incremental_loads(
    source_dir: str, table_name: str, target_dir: Path, parts: int = 2
):
    """Copy the other tables, then append this table's rows in random chunks, yielding the target path after each."""
    target_dir.mkdir()
    for name in TABLES.keys() - {table_name}:
        shutil.copyfile(f"{source_dir}/{name}.parquet", target_dir / f"{name}.parquet")
    source_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    landing_dir = target_dir / f"{table_name}.parquet"
    landing_dir.mkdir()
    for load_id, row_indices in enumerate(
        np.array_split(np.random.default_rng(6).permutation(len(source_table)), parts)
    ):
        pq.write_table(source_table.take(row_indices), target_dir / "unfinished")
        (target_dir / "unfinished").rename(landing_dir / f"arrival-{load_id}.parquet")
        yield str(target_dir)


def run_with_a_crash_after_each_write(spark, job, data_dirs, out_dir, monkeypatch):
    """For each load, fail the job between the micro-batch write and its checkpoint commit, then restart it."""
    original_upsert = UpsertTable.upsert

    def upsert_and_crash(table, batch_df, batch_id):
        original_upsert(table, batch_df, batch_id)
        raise InterruptedError("stopped for the test")

    for data_dir in data_dirs:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(UpsertTable, "upsert", upsert_and_crash)
            job(spark, data_dir, out_dir)
        result_df = job(spark, data_dir, out_dir)
    return result_df


@pytest.mark.parametrize(
    "job", [streams.master_review_upsert_stream, streams.seller_record_stream]
)
def test_review_streams(spark, awkward_dir, tmp_path, monkeypatch, job):
    loads = simulate_incremental_loads(awkward_dir, "order_reviews", tmp_path / "data")
    result_df = run_with_a_crash_after_each_write(
        spark, job, loads, f"{tmp_path}/out", monkeypatch
    )
    assert_matches_reference_query(result_df, job.__name__, awkward_dir)


def test_daily_risk_tiers(spark, awkward_dir, tmp_path, monkeypatch):
    job = streams.daily_risk_tiers_stream
    loads = simulate_incremental_loads(
        awkward_dir, "scoring_requests", tmp_path / "data"
    )
    result_df = run_with_a_crash_after_each_write(
        spark, job, loads, f"{tmp_path}/out", monkeypatch
    )
    requests_df = read_table(spark, awkward_dir, "scoring_requests")
    assert_same_rows(
        result_df.collect(),
        requests.daily_tiers(requests_df, load_model(spark, awkward_dir)).collect(),
    )

    predictions_pdf = (
        batch_jobs.predict_single_requests(spark, awkward_dir)
        .join(requests_df.distinct(), "request_id")
        .toPandas()
    )
    groups = predictions_pdf.groupby(
        [
            predictions_pdf.received_at.dt.date,
            predictions_pdf.risk_tier.fillna("REJECTED"),
        ]
    )
    assert {
        (row.day, row.outcome): row.requests for row in result_df.collect()
    } == groups.size().to_dict()
    means = {
        (row.day, row.outcome): row.avg_probability
        for row in result_df.dropna().collect()
    }
    assert means == pytest.approx(
        groups.risk_probability.mean().dropna().to_dict(), abs=5e-5
    )


def test_requests_are_scored_exactly_once_and_routed(spark, awkward_dir, tmp_path):
    for data_dir in simulate_incremental_loads(
        awkward_dir, "scoring_requests", tmp_path / "data", parts=3
    ):
        streams.request_scoring_stream(spark, data_dir, str(tmp_path))
    result_df = streams.request_scoring_stream(spark, data_dir, str(tmp_path))

    single_predictions_df = batch_jobs.predict_single_requests(spark, awkward_dir)
    columns = ("request_id", "order_index", "failed", "risk_tier")
    expected_df = batch_jobs.predict_batch_requests(spark, awkward_dir).select(*columns)
    expected_df = expected_df.union(
        single_predictions_df.selectExpr(
            "request_id", "0", "status != 200", "risk_tier"
        )
    )
    assert_same_rows(result_df.select(*columns).collect(), expected_df.collect())
    requests_by_id = {
        row.request_id: row
        for row in read_table(spark, awkward_dir, "scoring_requests").collect()
    }
    model = SavedModel(awkward_dir)
    bodies = {
        request_id: parse_body(request.body)
        for request_id, request in requests_by_id.items()
    }

    def get_source_record(row):
        body = bodies[row.request_id]
        return (
            body["orders"][row.order_index]
            if "batch" in requests_by_id[row.request_id].endpoint
            else body
        )

    for row in result_df.collect():
        assert row.received_at == requests_by_id[row.request_id].received_at
        assert row.risk_probability == (
            None
            if row.failed
            else round(predict_probability(model, get_source_record(row)), 4)
        )

    location = f"{tmp_path}/scored_requests"
    support_queue = requests.read_route(
        spark, location, requests.SUPPORT_QUEUE
    ).collect()
    assert support_queue
    assert_same_rows(support_queue, result_df.where("risk_tier = 'HIGH'").collect())
    num_malformed = (
        batch_jobs.batch_request_summary(spark, awkward_dir)
        .where("NOT well_formed")
        .count()
    )
    quarantine_df = requests.read_route(spark, location, requests.QUARANTINE)
    assert quarantine_df.count() == result_df.where("failed").count() + num_malformed
    failures = quarantine_df.dropna(subset="order_index").collect()
    batch_failures = [
        row for row in failures if "batch" in requests_by_id[row.request_id].endpoint
    ]
    assert batch_failures and all(
        json.loads(row.body) == get_source_record(row) for row in batch_failures
    )


def test_polling_stream_picks_up_new_files(spark, tiny_dir, tmp_path):
    loads = simulate_incremental_loads(tiny_dir, "order_reviews", tmp_path / "data")
    data_dir = next(loads)
    table = UpsertTable(spark, f"{tmp_path}/out", ["seller_id"], snapshot_every=1)
    stream_df = read_table_stream(spark, data_dir, "order_reviews")
    orders_df = load_orders(spark, data_dir, "items")
    query = start_seller_records(
        stream_df, orders_df, table, interval="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        next(loads)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_reference_query(
        table.read().select(*SELLER_RECORD_COLUMNS), "seller_record_stream", tiny_dir
    )


def test_upserts_are_idempotent_across_snapshots(spark, tmp_path):
    def make_df(*rows):
        return create_small_table(spark, rows, "key int, amount int")

    table = UpsertTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    table.create_if_missing(make_df((1, 0), (2, 0)))
    for batch_id, changes in enumerate(
        [[(1, 10), (3, 10)], [(1, 11)], [(3, None), (4, 12)]]
    ):
        table.upsert(make_df(*changes), batch_id)
        table.upsert(make_df(*changes), batch_id)
    table.create_if_missing(make_df())
    assert len(list(tmp_path.iterdir())) == 2
    assert sorted(map(tuple, table.read().collect())) == [
        (1, 11),
        (2, 0),
        (3, None),
        (4, 12),
    ]


def test_small_batch_reads_and_rewrites_only_affected_bucket(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    table.create_if_missing(
        spark.range(800).selectExpr("id AS key", "1L AS amount"), buckets=8
    )
    batch_df = create_small_table(spark, [(5, 10)], "key long, amount long")
    (bucket_file,) = table.read_near(batch_df).inputFiles()
    # Temporarily corrupt the other buckets so that any read of them during the merges fails.
    other_files = {
        path: path.read_bytes()
        for path in tmp_path.rglob("*.parquet")
        if not bucket_file.endswith(str(path))
    }
    for path in other_files:
        path.write_bytes(b"unreadable")
    for batch_id in range(3):
        table.merge(batch_df, batch_id, {"amount": "sum(amount)"}, insert=False)
    for path, content in other_files.items():
        path.write_bytes(content)
    assert len(other_files) == 7 and len(list(tmp_path.glob("v*2/rows/bucket=*"))) == 1
    assert dict(table.read().collect()) == dict.fromkeys(range(800), 1) | {5: 31}
