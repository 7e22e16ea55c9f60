"""Tests for persisted report tables, column profiles, approximate aggregates and samples."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from marketlens.plans import business, dashboard, features, raw
from marketlens.plans.sql import has_definition
from marketlens.sources.schemas import RAW_TABLES
from marketlens.sources.storage import read_published
from tests.brute_force import run_reference_query
from tests.compare import assert_same_rows


def test_column_profile(spark, awkward_dir, tmp_path):
    expected = []
    for name, schema in RAW_TABLES.items():
        table = pq.read_table(f"{awkward_dir}/{name}.parquet")
        for position, column in enumerate(table.column_names, start=1):
            expected.append(
                (
                    name,
                    column,
                    position,
                    schema[column],
                    *table.shape,
                    table[column].null_count,
                )
            )
    assert_same_rows(
        raw.raw_column_profile(spark, awkward_dir, str(tmp_path)).collect(), expected
    )
    assert read_published(spark, f"{tmp_path}/example_rows").count() == 3 * len(
        RAW_TABLES
    )


def test_explorer_view_with_and_without_category_filter(spark, tiny_dir):
    delivered_pdf = run_reference_query("delivered_rows", tiny_dir)
    category = delivered_pdf.product_category.mode()[0]
    for category_filter, expected in (
        ("All", len(delivered_pdf)),
        (category, (delivered_pdf.product_category == category).sum()),
    ):
        view_df = dashboard.dashboard_explorer_view(
            spark, tiny_dir, "All", category_filter, "All", "All"
        )
        assert view_df.filter("panel = 'total'").first().orders == expected


def test_distance_sample_is_reproducible_subset_of_source(spark, awkward_dir):
    reviewed_pdf = run_reference_query("reviewed_rows", awkward_dir).dropna(
        subset="seller_customer_distance_km"
    )
    sample = business.distance_review_sample(spark, awkward_dir, size=200).collect()
    counts = Counter((row.order_id, row.review_score) for row in sample)
    assert counts.total() == 200 and counts <= Counter(
        zip(reviewed_pdf.order_id, reviewed_pdf.review_score, strict=True)
    )
    assert np.std(
        [row.jittered_score - row.review_score for row in sample]
    ) == pytest.approx(0.1, abs=0.02)
    assert_same_rows(
        business.distance_review_sample(spark, awkward_dir, size=200).collect(), sample
    )


def test_approx_unique_customers(spark, awkward_dir):
    orders = (
        run_reference_query("delivered_rows", awkward_dir)
        .drop_duplicates("order_id")
        .dropna(subset="customer_unique_id")
    )
    customers_by_group = {}
    for order in orders.assign(
        month=orders.order_purchase_timestamp.dt.strftime("%Y-%m")
    ).itertuples():
        for state in {None, order.customer_state}:
            for month in {None, order.month if isinstance(order.month, str) else None}:
                customers_by_group.setdefault((state, month), []).append(
                    order.customer_unique_id
                )
    estimates = dashboard.approx_unique_customers(spark, awkward_dir).collect()
    assert len(estimates) == len(customers_by_group)
    for state, month, count, estimate in estimates:
        assert count == len(customers_by_group[state, month])
        assert estimate == pytest.approx(
            len(set(customers_by_group[state, month])), rel=0.05, abs=2
        )


def test_approx_quantiles_are_within_rank_error(spark, small_dir, empty_dir):
    reviewed_pdf = run_reference_query("reviewed_rows", small_dir)
    estimates = features.approx_feature_quantiles(spark, small_dir).collect()
    assert len(estimates) == 40
    for feature, percentile, count, estimate in estimates:
        values = np.sort(reviewed_pdf[feature].dropna())
        low = math.floor((percentile / 100 - 0.001) * count) - 1
        high = math.ceil((percentile / 100 + 0.001) * count)
        assert (
            count == len(values)
            and values[low] - 1e-9 <= estimate <= values[high] + 1e-9
        )
    assert [
        row[2:] for row in features.approx_feature_quantiles(spark, empty_dir).collect()
    ] == [(0, None)] * 40
