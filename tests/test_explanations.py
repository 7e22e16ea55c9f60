"""Tests for saved model scores and explanations against reference implementations."""

import itertools

import numpy as np
import pytest

from marketlens.features.catalogue import FEATURE_DEFAULTS
from marketlens.functions.expressions import aggregate
from marketlens.models.risk_model import LEAF, Node, Tree
from marketlens.models.store import ModelNotFoundError
from marketlens.plans import order_risk as jobs
from marketlens.sources.storage import read_published
from tests.brute_force import SavedModel, run_reference_query, get_risk_tier
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def model(awkward_dir):
    return SavedModel(awkward_dir)


@pytest.fixture(scope="module")
def filled(awkward_dir):
    return run_reference_query("filled_features", awkward_dir)


@pytest.fixture(scope="module")
def inputs(model, filled):
    return {row["order_id"]: model.inputs(row) for row in filled.to_dict("records")}


@pytest.fixture(scope="module")
def attributions(spark, awkward_dir):
    return jobs.tree_attributions(spark, awkward_dir).toPandas()


def build_random_tree(rng, depth, num_features):
    nodes = {}
    for node_id in reversed(range(2 ** (depth + 1) - 1)):
        left, right = 2 * node_id + 1, 2 * node_id + 2
        if left in nodes:
            cover = nodes[left].cover + nodes[right].cover
            nodes[node_id] = Node(
                rng.integers(num_features), rng.normal(), left, right, None, cover
            )
        else:
            nodes[node_id] = Node(
                LEAF, None, None, None, rng.normal(), rng.integers(1, 50)
            )
    return Tree.from_nodes(nodes)


def test_tree_attributions_match_exact_shapley_values(model, inputs, attributions):
    assert len(attributions) == len(inputs) * len(model.names)
    np.testing.assert_allclose(attributions.base_value, model.base_value())
    for i, (order_id, rows) in enumerate(attributions.groupby("order_id")):
        assert dict(
            zip(rows.feature, rows.feature_value, strict=True)
        ) == pytest.approx(inputs[order_id])
        np.testing.assert_allclose(rows.log_odds, model.log_odds(inputs[order_id]))
        np.testing.assert_allclose(
            rows.log_odds, rows.base_value + rows.attribution.sum()
        )
        if i % 60 == 0:
            expected = model.shapley_values(inputs[order_id])
            assert dict(
                zip(rows.feature, rows.attribution, strict=True)
            ) == pytest.approx(expected, abs=1e-12)


def test_ranking_averages_over_all_orders(spark, awkward_dir, attributions):
    means = (
        attributions.attribution.abs().groupby(attributions.feature).mean().nlargest(20)
    )
    expected = [(rank, *entry) for rank, entry in enumerate(means.items(), start=1)]
    assert_same_rows(jobs.attribution_ranking(spark, awkward_dir).collect(), expected)


def test_dependence_pairs_match_key_feature_attributions(
    spark, awkward_dir, attributions
):
    key_features = [
        "delivery_delta_days",
        "delivery_time_days",
        "seller_avg_review",
        "seller_customer_distance_km",
    ]
    expected = attributions[attributions.feature.isin(key_features)].iloc[:, :4]
    assert_same_rows(
        jobs.attribution_dependence(spark, awkward_dir).collect(),
        expected.itertuples(index=False),
    )


def test_explains_highest_and_lowest_risk_orders(
    spark, awkward_dir, model, inputs, filled, attributions
):
    log_odds = attributions.groupby("order_id").log_odds.first().round(9)
    expected = []
    for label, order_id in (
        ("HIGH RISK", log_odds.idxmax()),
        ("LOW RISK", log_odds.idxmin()),
    ):
        rows = attributions[attributions.order_id == order_id].itertuples(index=False)
        order_fields = (
            order_id,
            model.probability(inputs[order_id]),
            int(filled[filled.order_id == order_id].is_negative_review.max()),
        )
        top_attributions = sorted(
            rows, key=lambda row: (-abs(row.attribution), row.feature)
        )[:15]
        expected += [
            (label, rank, *order_fields, *row[1:5])
            for rank, row in enumerate(top_attributions, start=1)
        ]
    assert_same_rows(
        jobs.extreme_order_explanations(spark, awkward_dir).collect(), expected
    )


def _expected_grid(values):
    distinct = np.unique(values.round(6))
    return (
        distinct
        if len(distinct) < 50
        else np.linspace(*np.quantile(values, [0.05, 0.95]), 50)
    )


def test_sampled_attributions_are_additive_for_every_model(spark, awkward_dir, inputs):
    result = jobs.model_agnostic_attributions(
        spark, awkward_dir, size=40, background_size=20
    ).toPandas()
    assert result.groupby("model_name").order_id.nunique().to_dict() == {
        "best_model": 40,
        "linear_model": 40,
    }
    models = {
        name: SavedModel(awkward_dir, name) for name in result.model_name.unique()
    }
    for (name, order_id), rows in result.groupby(["model_name", "order_id"]):
        np.testing.assert_allclose(
            rows.probability, models[name].probability(inputs[order_id])
        )
        np.testing.assert_allclose(
            rows.probability, rows.base_value + rows.attribution.sum()
        )


def test_findings_report(spark, awkward_dir, attributions, tmp_path):
    rows = run_reference_query("reviewed_rows", awkward_dir).merge(
        run_reference_query("order_risk_scores", awkward_dir)
    )
    by_lateness, by_state = (
        100 * rows.groupby(flag).is_negative_review.mean()
        for flag in ("is_late", "same_state")
    )
    threshold = np.sort(rows.risk_probability)[int(0.8 * len(rows))]
    expected = (
        list(
            attributions.attribution.abs()
            .groupby(attributions.feature)
            .mean()
            .nlargest(3)
            .index
        ),
        *(
            by_lateness[1],
            by_lateness[0],
            by_lateness[1] / by_lateness[0],
            by_state[1],
            by_state[0],
        ),
        run_reference_query("worst_seller_share", awkward_dir)
        .set_index("min_orders")
        .share_pct[0],
        100 * (rows.risk_probability[rows.is_negative_review == 1] >= threshold).mean(),
    )
    assert_same_rows(
        jobs.model_findings_report(spark, awkward_dir, str(tmp_path)).collect(),
        [expected],
    )
    saved_tables = {path.name for path in tmp_path.iterdir()}
    assert {
        "attribution_ranking",
        "extreme_order_explanations",
        "partial_dependence",
    } <= saved_tables


@pytest.mark.usefixtures("as_if_large")
def test_unreviewed_orders_are_scored_and_queued_idempotently(
    spark, awkward_dir, model, tmp_path
):
    master = run_reference_query("master_orders_build", awkward_dir)
    unreviewed = master[
        master.groupby("order_id").review_score.transform("count") == 0
    ].drop_duplicates("order_id")
    unreviewed = unreviewed.merge(
        run_reference_query("seller_records", awkward_dir), how="left"
    ).fillna({"payment_type": "unknown"})
    purchase_time = unreviewed.order_purchase_timestamp.dt
    unreviewed = unreviewed.assign(
        purchase_hour=purchase_time.hour,
        purchase_dayofweek=purchase_time.dayofweek,
        purchase_month=purchase_time.month,
        is_weekend=purchase_time.dayofweek >= 5,
    )
    expected = []
    for order in unreviewed.fillna(FEATURE_DEFAULTS).to_dict("records"):
        risk = model.probability(model.inputs(order))
        expected.append(
            (
                order["order_id"],
                order["order_status"],
                round(risk, 4),
                get_risk_tier(risk),
            )
        )
    for _ in range(2):
        assert_same_rows(
            jobs.unreviewed_order_risk(spark, awkward_dir, str(tmp_path)).collect(),
            expected,
        )
    queue = read_published(spark, f"{tmp_path}/support_queue").collect()
    assert_same_rows(queue, [row for row in expected if row[3] == "HIGH"])


def test_explanations_handle_empty_orders_table(spark, empty_dir):
    assert jobs.tree_attributions(spark, empty_dir).isEmpty()
    assert jobs.model_agnostic_attributions(spark, empty_dir).isEmpty()
    assert tuple(jobs.model_findings_report(spark, empty_dir).first()) == (
        [],
        None,
        None,
        0.0,
        None,
        None,
        None,
        0.0,
    )


def test_every_model_has_performance_row_without_reviews(spark, empty_dir):
    expected = [
        (name, 0, 0, 0, 0, 0, 0, None, 0.0, 0.0, 0.0)
        for name in ("best_model", "linear_model")
    ]
    assert sorted(jobs.saved_model_performance(spark, empty_dir).collect()) == expected


def test_feature_importance_raises_for_unknown_model(spark, tiny_dir):
    with pytest.raises(ModelNotFoundError, match="no_such_model"):
        jobs.feature_importance(spark, tiny_dir, "no_such_model")
