"""Verify the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from marketlens.analytics.master import build_master
from marketlens.plans import business, features, requests, review_text
from marketlens.sources.tables import TableFolder
from tests.conftest import session_settings


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def test_report_prunes_tables_and_columns_and_pushes_down_filters(
    spark, tiny_dir, plan_of
):
    plan = plan_of(business.lateness_buckets(spark, tiny_dir))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "order_id:string,order_status:string,order_delivered_customer_date:string,order_estimated_delivery_date:string",
        "order_id:string,review_score:int",
    ]
    assert (
        "EqualTo(order_status,delivered)" in plan and "IsNotNull(review_score)" in plan
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_master_build_avoids_broadcasts_and_shuffles_comments_once(
    spark, awkward_dir, plan_of
):
    plan = plan_of(
        build_master(TableFolder(spark, awkward_dir)).filter(
            "order_status = 'delivered'"
        )
    )
    assert not re.search("Broadcast|Cartesian|Python", plan)
    assert len(re.findall(r"\) Exchange\nInput .*review_comment_message", plan)) == 1
    assert "EqualTo(order_status,delivered)" in plan


def test_large_geolocation_is_read_once_and_centroids_are_broadcast(
    spark, small_dir, plan_of
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "60KB"}):
        plan = plan_of(build_master(TableFolder(spark, small_dir), ["geo"]))
    assert "geolocation.parquet" not in plan
    assert (
        len(
            re.findall(
                r"\) BroadcastExchange\nInput .*(?:customer|seller)_zip_code_prefix#\w+, \w+_lat",
                plan,
            )
        )
        == 2
    )


@pytest.mark.usefixtures("as_if_large")
def test_review_filters_are_pushed_down_through_salted_join(
    spark, awkward_dir, plan_of
):
    plan = plan_of(business.lateness_buckets(spark, awkward_dir))
    assert "_salt" in plan and "IsNotNull(review_score)" in plan


def test_stratified_split_and_tfidf_avoid_shuffling_rows(spark, tiny_dir, plan_of):
    assert "Exchange" not in plan_of(review_text.review_tfidf_weights(spark, tiny_dir))
    assert not re.search(
        "Window|Sort", plan_of(features.stratified_split(spark, tiny_dir))
    )


def test_request_bodies_are_parsed_once_without_python_udfs(spark, tiny_dir, plan_of):
    plan = plan_of(requests.request_feature_fill(spark, tiny_dir))
    assert plan.count("regexp_replace") == 1 and "Python" not in plan
