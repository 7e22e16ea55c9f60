"""Tests that pin conventions on which common tools differ, using synthetic rows and hand-computed results."""

import math

import pytest

from marketlens.analytics import kpis, sellers
from marketlens.features import seller_history
from marketlens.features.catalogue import LABEL
from marketlens.features.encoding import CategoryEncoder
from marketlens.features.scaling import Scaler
from marketlens.functions import json_records
from marketlens.functions.text import content_words
from marketlens.models import metrics
from marketlens.sources.tables import create_small_table
from marketlens.text.tfidf import Vocabulary


def create_deliveries_df(spark, scores_by_seller):
    rows = [
        ("delivered", seller, score, 1.0)
        for seller, scores in scores_by_seller.items()
        for score in scores
    ]
    schema = "order_status string, seller_id string, review_score int, delivery_time_days double"
    return create_small_table(spark, rows, schema)


def test_worst_decile_rounds_down_and_breaks_ties_by_smaller_id(spark):
    scores_by_seller = {
        "b": [1, 1, 1],
        "a": [1],
        None: [1],
        **{f"good{i}": [5] for i in range(17)},
    }
    assert sorted(
        sellers.worst_seller_share(
            create_deliveries_df(spark, scores_by_seller)
        ).collect()
    ) == [
        (0, 19, 1, 1, 4, 25),
        (10, 0, 0, 0, 4, 0),
    ]


def test_seller_stats_include_current_row_and_round_half_up(spark):
    df = seller_history.with_seller_stats(
        create_deliveries_df(spark, {"a": [2] + [5] * 31, None: [5]})
    )
    stats_df = df.select(
        "seller_id", "seller_order_count", "seller_avg_review", "seller_negative_pct"
    )
    assert set(stats_df.collect()) == {
        ("a", 32, 4.9063, 0.0313),
        (None, None, None, None),
    }


def test_percentages_are_doubles_and_exclude_null_keys(spark):
    distribution_df = kpis.value_distribution(
        create_deliveries_df(spark, {"a": [5], "b": [5, 5], None: [5]}), "seller_id"
    )
    assert sorted(distribution_df.collect()) == [("a", 1, 100 / 3), ("b", 2, 200 / 3)]


def test_scaler_uses_population_standard_deviation(spark):
    df = create_small_table(spark, [(1.0, 0.1), (5.0, 0.1)], "x double, flat double")
    inputs = {"x": "x", "flat": "flat"}
    assert df.selectExpr(*Scaler.fit(df, inputs).scaled(inputs).values()).collect() == [
        (-1, 0),
        (1, 0),
    ]


def test_encoder_uses_only_training_categories(spark):
    schema = f"payment_type string, customer_state string, {LABEL} int"
    encoder = CategoryEncoder.fit(
        create_small_table(spark, [("boleto", "SP", 1), ("voucher", "RJ", 0)], schema)
    )
    test_df = encoder.with_rates(
        create_small_table(spark, [("voucher", "SP", 0), ("wire", "AM", 0)], schema)
    )
    encoded_df = test_df.orderBy("payment_type").selectExpr(
        *encoder.indicators.values(), *encoder.rate_columns
    )
    assert encoded_df.collect() == [(1, 6 / 11), (0, 0.5)]


def test_tfidf_smooths_idf_and_limits_vocabulary_by_term_frequency(spark):
    texts_df = create_small_table(
        spark, [("atraso atraso ruim",), ("ruim veio",), ("veio",)], "clean_text string"
    )
    vocabulary = Vocabulary.fit(texts_df, total=3, size=2, min_documents=1)
    assert vocabulary.terms == ("atraso", "ruim")
    atraso = 2 * (math.log(4 / 2) + 1)
    ruim = math.log(4 / 3) + 1
    weights = dict(
        vocabulary.term_weights(texts_df.limit(1)).select("term", "weight").collect()
    )
    assert weights == pytest.approx(
        {
            "atraso": atraso / math.hypot(atraso, ruim),
            "ruim": ruim / math.hypot(atraso, ruim),
        }
    )


def test_capture_threshold_uses_floating_point_arithmetic(spark):
    # 90 * (1 - 30 / 100) is just below 63 in floating point, so 28 rows are flagged instead of 27.
    predictions_df = create_small_table(
        spark,
        [("m", i / 100, i % 2) for i in range(90)],
        "model string, probability double, y int",
    )
    points_df = metrics.curve_points(
        metrics.label_outcomes(predictions_df, "y"), ["model"]
    )
    assert metrics.capture_curve(points_df, ["model"], [30]).collect() == [
        ("m", 30, 0.62, 28, 14, 31.1)
    ]


def test_diaeresis_and_non_breaking_space_are_word_boundaries(spark):
    comment_df = create_small_table(
        spark, [("LINGÜIÇA não\u00a0veio, ok",)], "text string"
    )
    assert comment_df.selectExpr(content_words("text", ["não"])).first()[0] == [
        "ling",
        "iça",
        "veio",
    ]


def test_numeric_fields_accept_only_finite_numbers_and_booleans(spark):
    body = """{"a": " 1e2 ", "b": true, "c": "true", "d": "NaN", "e": "inf", "f": "12,5", "g": 1, "g": 2}"""
    fields = json_records.numeric_fields(json_records.parse_object("body"), "abcdefgh")
    parsed = (
        create_small_table(spark, [(body,)], "body string")
        .selectExpr(fields)
        .first()[0]
    )
    assert parsed == {
        "a": 100,
        "b": 1,
        "c": None,
        "d": None,
        "e": None,
        "f": None,
        "g": 2,
    }
