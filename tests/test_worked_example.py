"""Tests on a synthetic four-order marketplace dataset with hand-calculated expected values."""

import pytest

from marketlens.analytics import geography, kpis
from marketlens.analytics.master import build_master
from marketlens.models import metrics
from marketlens.sources.schemas import RAW_TABLES, ddl
from marketlens.sources.storage import materialize
from marketlens.sources.tables import create_small_table


def make_order_row(order_id, customer_id, status, delivered_at):
    return (
        order_id,
        customer_id,
        status,
        "2024-01-01 00:00:00",
        None,
        None,
        delivered_at,
        "2024-01-11 00:00:00",
    )


ROWS = {
    "market_orders": [
        make_order_row("early", "near", "delivered", "2024-01-05 12:00:00"),
        make_order_row("late", "far", "delivered", "2024-01-13 12:00:00"),
        make_order_row("unreviewed", "near", "delivered", "2024-02-30 00:00:00"),
        make_order_row("odd", None, "Delivered", "2024-01-11 00:00:00"),
    ],
    "market_customers": [
        ("near", "one person", 1, "a", "SP"),
        ("far", "one person", 2, "b", "RJ"),
    ],
    "order_items": [
        ("early", 1, None, "s2", 30.0, 5.0),
        ("early", 3, "p1", "s1", 10.0, 5.0),
        ("late", 1, "p2", "s2", 0.0, 8.0),
        ("unreviewed", 1, "p1", "s2", None, None),
    ],
    "order_payments": [
        ("early", 2, "boleto", 1, 20.0),
        ("early", 1, "voucher", 3, 30.0),
    ],
    "order_reviews": [
        ("r1", "early", 5, None, None),
        ("r2", "early", 2, None, None),
        ("r3", "late", 1, None, None),
        ("r4", "odd", 1, None, None),
        ("r5", "unknown", 1, None, None),
    ],
    "products": [("p1", "casa", *[1.0] * 7), ("p2", "mao-de-obra_3d", *[None] * 7)],
    "sellers": [("s1", 2, "b", "RJ"), ("s2", 1, "a", "SP")],
    "geolocation": [
        (1, -1.0, 0.0, "a", "SP"),
        (1, 1.0, 0.0, "a", "SP"),
        (2, 0.0, 90.0, "b", "RJ"),
    ],
    "category_translation": [("casa", "home_goods")],
}


@pytest.fixture(scope="module")
def tables(spark):
    return {
        name: create_small_table(spark, rows, ddl(RAW_TABLES[name]))
        for name, rows in ROWS.items()
    }


@pytest.fixture(scope="module")
def master(tables):
    return materialize(build_master(tables))


@pytest.mark.parametrize(
    ("column", "early", "late", "odd", "unreviewed"),
    [
        ("product_id", "p1", "p2", None, "p1"),
        ("seller_id", "s2", "s2", None, "s2"),
        ("payment_type", "voucher", None, None, None),
        ("order_item_count", 3, 1, None, 1),
        ("total_price", 40, 0, None, None),
        ("freight_ratio", 0.25, None, None, None),
        ("product_category", "Home Goods", "Mao-De-Obra 3D", None, "Home Goods"),
        ("delivery_delta_days", -5.5, 2.5, 0, None),
        ("is_late", 0, 1, 0, 0),
        ("same_state", 1, 0, 0, 1),
        ("seller_customer_distance_km", 0, pytest.approx(10_007.543), None, 0),
    ],
)
def test_master_column(master, column, early, late, odd, unreviewed):
    assert [row[column] for row in master.orderBy("order_id").collect()] == [
        early,
        early,
        late,
        odd,
        unreviewed,
    ]


def test_primary_smallest_selects_min_seller_and_payment_type(tables):
    row = build_master(tables, primary="smallest").filter("order_id = 'early'").first()
    assert (row.seller_id, row.payment_type) == ("s1", "boleto")


def test_late_multiplier(master):
    assert tuple(kpis.negative_rate_comparison(master).first()) == (100, 50, 2, 50, 100)
    assert kpis.negative_rate_comparison(master.filter("is_late = 0")).first()[:3] == (
        None,
        50,
        None,
    )
    assert kpis.negative_rate_comparison(master.filter("review_score != 2")).first()[
        :3
    ] == (100, 0, 0)


def test_unreviewed_orders_count_only_in_reports_over_all_deliveries(master):
    assert sorted(geography.same_vs_cross_state(master).collect()) == [
        ("Cross State", 1, 12.5, 1, 100),
        ("Same State", 2, 4.5, 3.5, 50),
    ]
    same_state_metrics = {
        row.metric: row.same_value
        for row in geography.same_state_advantage(master).collect()
    }
    expected = {
        "orders": 3,
        "avg_delivery_days": 4.5,
        "avg_review": 3.5,
        "negative_pct": 100 / 3,
    }
    assert same_state_metrics == pytest.approx(expected)


def test_revenue_is_double_counted_for_order_with_two_reviews(master):
    assert geography.top_states(master).collect() == [
        (1, "SP", 3, 80, 3.5),
        (2, "RJ", 1, 0, 1),
    ]


def test_route_comparison_is_null_without_same_state_baseline(master):
    assert geography.fulfilment_routes(master).orderBy("route_rank").collect() == [
        ("SP", "SP", 1, 2, 50, 4.5, 4.5, 0),
        ("SP", "RJ", 2, 1, 100, 12.5, None, None),
    ]


def test_metrics_with_ties_and_without_negative_reviews(spark):
    rows = [
        ("tied", 0.9, 1),
        ("tied", 0.9, 0),
        ("tied", 0.5, 1),
        ("tied", 0.4, 0),
        ("tied", 0.1, 1),
        ("none", 0.2, 0),
    ]
    outcomes_df = metrics.label_outcomes(
        create_small_table(spark, rows, "model string, probability double, label int"),
        "label",
    )
    summary_df = metrics.quality_summary(
        metrics.curve_points(outcomes_df, ["model"]), ["model"]
    )
    single_class_metrics, tied_metrics = (
        summary_df.orderBy("model").select(*metrics.QUALITY_METRICS).collect()
    )
    assert tuple(tied_metrics) == pytest.approx(
        (2.5 / 6, (1 / 2 + 2 / 3 + 3 / 5) / 3, 2 / 3, 2 / 3, 2 / 3, 1 / 3)
    )
    assert tuple(single_class_metrics) == (None, 0, 0, 0, 0, 0)
