"""Tests for the feature matrix, stratified split and oversampling against a pandas reference."""

import math
import os
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from marketlens.analytics.master import PART_DEPENDENCIES
from marketlens.features.catalogue import (
    LABEL,
    NUMERIC_FEATURES,
    TARGET_ENCODED_FEATURES,
)
from marketlens.features.inputs import ModelInputs
from marketlens.features.matrix import build_feature_matrix
from marketlens.features.scaling import Scaler
from marketlens.plans import features as jobs
from marketlens.plans.inputs import load_master
from marketlens.plans.master import master_orders_build
from marketlens.sources.schemas import RAW_TABLES
from marketlens.sources.storage import read_published
from tests.brute_force import run_reference_query, pairwise_distances
from tests.compare import assert_matches_reference_query, assert_same_rows
from tests.conftest import session_settings


@pytest.mark.usefixtures("as_if_large")
def test_preprocessing_is_fitted_on_real_training_rows_only(
    spark, awkward_dir, tmp_path
):
    matrix = jobs.feature_matrix_build(spark, awkward_dir, str(tmp_path)).toPandas()
    imputed = run_reference_query("filled_features", awkward_dir)
    real = matrix[~matrix.is_synthetic].merge(
        imputed.drop_duplicates(["order_id", LABEL])
    )
    assert Counter(real.order_id) == Counter(imputed.order_id)
    for _, rows in real.groupby(LABEL):
        assert (rows.split == "test").sum() == math.ceil(len(rows) / 5)

    train = real[real.split == "train"]
    features = real[list(NUMERIC_FEATURES)].copy()
    for category in sorted(set(train.payment_type))[1:]:
        features[f"payment_type_{category}"] = (real.payment_type == category).astype(
            float
        )
    for name in TARGET_ENCODED_FEATURES:
        labels = train.groupby(name)[LABEL]
        prior = train[LABEL].mean()
        features[f"{name}_encoded"] = (
            real[name]
            .map((labels.sum() + 10 * prior) / (labels.size() + 10))
            .fillna(prior)
        )
    train_features = features.loc[train.index]
    expected = (features - train_features.mean()) / train_features.std(ddof=0).where(
        train_features.nunique() > 1, 1
    )
    np.testing.assert_allclose(np.stack(real.features), expected, atol=1e-9)
    assert [
        row.feature
        for row in sorted(read_published(spark, f"{tmp_path}/features").collect())
    ] == list(features)

    synthetic = matrix[matrix.is_synthetic]
    assert (
        len(synthetic)
        and synthetic.order_id.isna().all()
        and (synthetic.split == "train").all()
    )
    assert matrix[matrix.split == "train"][LABEL].mean() == 0.5


def test_matrix_skips_features_missing_from_master_table(spark, tiny_dir):
    master = load_master(spark, tiny_dir, *PART_DEPENDENCIES).drop(
        "product_description_length", "seller_state", "payment_type"
    )
    matrix = build_feature_matrix(
        ModelInputs.from_master(master), test_share=0.5, oversample=False
    )
    names = matrix.recipe.feature_names
    assert len(names) == len(matrix.rows.first().features) == 28
    assert (
        "product_description_length" not in names
        and names[-1] == "customer_state_encoded"
    )


def test_job_skips_feature_missing_from_product_files(spark, tiny_dir, tmp_path):
    for name in RAW_TABLES:
        columns = [
            column
            for column in RAW_TABLES[name]
            if column != "product_description_length"
        ]
        pq.write_table(
            pq.read_table(f"{tiny_dir}/{name}.parquet", columns=columns),
            tmp_path / f"{name}.parquet",
        )
    # The raw files must take precedence over a master table in the same directory built from other data.
    master_orders_build(spark, tiny_dir, str(tmp_path))
    vector = (
        jobs.feature_matrix_build(
            spark, str(tmp_path), f"{tmp_path}/out", oversample=False
        )
        .first()
        .features
    )
    names = [
        row.feature
        for row in read_published(spark, f"{tmp_path}/out/features").collect()
    ]
    assert (
        len(names) == len(vector)
        and "product_description_length" not in names
        and "product_weight_g" in names
    )


def test_features_from_stored_master_table_match_reference(
    spark, awkward_dir, tmp_path
):
    master_orders_build(spark, awkward_dir, str(tmp_path))
    assert_matches_reference_query(
        jobs.filled_features(spark, str(tmp_path)), "filled_features", awkward_dir
    )


def test_split_covers_every_labelled_review(spark, awkward_dir):
    split = jobs.stratified_split(spark, awkward_dir).toPandas()
    labelled = run_reference_query("labelled_orders", awkward_dir)
    pd.testing.assert_series_equal(
        split.groupby(["order_id", LABEL]).size(),
        labelled.groupby(["order_id", LABEL]).size(),
    )
    assert (split.fold.isna() == (split.split == "test")).all()


def test_synthetic_rows_interpolate_between_nearest_neighbours(spark, small_dir):
    train = run_reference_query("feature_scaling", small_dir).query("split == 'train'")
    minority = train[train[LABEL] == 1]
    points = minority[list(NUMERIC_FEATURES)].to_numpy()
    fifth_nn_distance = np.sort(pairwise_distances(points), axis=1)[:, 4]
    index_by_order = {order_id: i for i, order_id in enumerate(minority.order_id)}

    result_df = jobs.minority_oversampling(spark, small_dir)
    synthetic = result_df.toPandas()
    assert (
        sorted(synthetic.sample_id)
        == list(range(1, len(train) - 2 * len(minority) + 1))
        and (synthetic[LABEL] == 1).all()
    )
    base = points[synthetic.base_order_id.map(index_by_order)]
    neighbour = points[synthetic.partner_order_id.map(index_by_order)]
    interpolated = base + synthetic.gap.to_numpy()[:, None] * (neighbour - base)
    np.testing.assert_allclose(np.stack(synthetic.features), interpolated, atol=1e-9)
    assert (
        np.linalg.norm(neighbour - base, axis=1)
        <= fifth_nn_distance[synthetic.base_order_id.map(index_by_order)] + 1e-6
    ).all()
    assert synthetic.gap.mean() == pytest.approx(0.5, abs=0.04)
    assert synthetic.base_order_id.nunique() > 0.9 * len(index_by_order)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert_same_rows(
            jobs.minority_oversampling(spark, small_dir).collect(), result_df.collect()
        )


def test_constant_feature_is_centred_but_not_scaled(spark):
    scaler = Scaler.fit(spark.range(1001), {"constant": "0.1D"})
    assert (scaler.means, scaler.deviations) == ({"constant": 0.1}, {"constant": 1.0})
