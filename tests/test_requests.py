"""Compare the request jobs with a per-record reference implementation that uses Python's JSON parser."""

import json
import random

import pyarrow.parquet as pq
import pytest

from marketlens.features.catalogue import FEATURE_DEFAULTS
from marketlens.functions.risk import risk_columns
from marketlens.models.store import ModelNotFoundError, load_model
from marketlens.plans import requests as jobs
from marketlens.scoring.requests import FORM_DEFAULTS, parse_request_records
from marketlens.sources.storage import current_version, read_published
from marketlens.sources.tables import create_small_table
from tests.brute_force import (
    SavedModel,
    parse_number,
    find_non_numeric_fields,
    parse_body,
    predict_probability,
    get_risk_tier,
)
from tests.compare import assert_same_rows

ACTIONS = {
    "HIGH": "Proactive outreach needed — contact customer about delivery status",
    "MEDIUM": "Monitor closely — ensure delivery stays on track",
    "LOW": "No action needed — order is on track",
}


@pytest.fixture(scope="module")
def model(awkward_dir):
    return SavedModel(awkward_dir)


def read_request_bodies(data_dir, endpoint):
    rows = pq.read_table(f"{data_dir}/scoring_requests.parquet").to_pylist()
    return {
        row["request_id"]: parse_body(row["body"])
        for row in rows
        if row["endpoint"] == endpoint
    }


def batches(data_dir):
    bodies = read_request_bodies(data_dir, "/predict/batch")
    orders_by_request = {
        request_id: isinstance(body, dict) and body.get("orders")
        for request_id, body in bodies.items()
    }
    return {
        request_id: orders if isinstance(orders, list) else None
        for request_id, orders in orders_by_request.items()
    }


def read_responses(spark, location):
    lines = spark.read.text(current_version(spark, str(location))).collect()
    return {
        response["request_id"]: response
        for response in (json.loads(line.value) for line in lines)
    }


def test_single_requests(spark, awkward_dir, model, tmp_path):
    expected = []
    for request_id, body in read_request_bodies(awkward_dir, "/predict").items():
        risk = predict_probability(model, body)
        if (
            not isinstance(body, dict)
            or not body
            or find_non_numeric_fields(body, FEATURE_DEFAULTS)
        ):
            expected.append((request_id, 400, *[None] * 8))
        elif risk is None:
            expected.append((request_id, 500, *[None] * 8))
        else:
            num_provided = len(body.keys() & FEATURE_DEFAULTS)
            labels = (
                get_risk_tier(risk),
                ACTIONS[get_risk_tier(risk)],
                "negative" if risk >= 0.5 else "positive",
            )
            expected.append(
                (
                    request_id,
                    200,
                    round(risk, 4),
                    round(100 * risk, 1),
                    *labels,
                    33,
                    num_provided,
                    33 - num_provided,
                )
            )
    assert {row[1] for row in expected} == {200, 400, 500}
    assert_same_rows(
        jobs.predict_single_requests(spark, awkward_dir, str(tmp_path)).collect(),
        expected,
    )

    responses = read_responses(spark, tmp_path / "single_responses")
    assert {
        request_id: response["status"] for request_id, response in responses.items()
    } == {row[0]: row[1] for row in expected}
    assert all(
        bool(response.get("errors")) == (response["status"] != 200)
        for response in responses.values()
    )


def test_batch_predictions(spark, awkward_dir, model, tmp_path):
    expected = []
    for request_id, orders in batches(awkward_dir).items():
        for index, record in enumerate(orders or ()):
            risk = predict_probability(model, record)
            risk_fields = (
                (None,) * 3
                if risk is None
                else (
                    round(100 * risk, 1),
                    get_risk_tier(risk),
                    ACTIONS[get_risk_tier(risk)],
                )
            )
            expected.append((request_id, index, risk is None, *risk_fields))
    result_df = jobs.predict_batch_requests(spark, awkward_dir, str(tmp_path))
    assert_same_rows(result_df.drop("error").collect(), expected)
    assert all(
        row.error if row.failed else row.error is None for row in result_df.collect()
    )

    responses = read_responses(spark, tmp_path / "batch_responses")
    for request_id, orders in batches(awkward_dir).items():
        if orders is None:
            assert (
                responses[request_id]["status"] == 400
                and responses[request_id]["errors"][0]
            )
        else:
            assert [
                entry["order_index"] for entry in responses[request_id]["predictions"]
            ] == list(range(len(orders)))
            assert (
                sum(responses[request_id]["summary"].values())
                == responses[request_id]["total"]
                == len(orders)
            )


def test_batch_summaries(spark, awkward_dir, model):
    expected = []
    for request_id, orders in batches(awkward_dir).items():
        tiers = [
            risk and get_risk_tier(risk)
            for risk in (predict_probability(model, record) for record in orders or ())
        ]
        counts = (
            len(tiers) > 100,
            len(tiers),
            *map(tiers.count, ("HIGH", "MEDIUM", "LOW", None)),
        )
        expected.append(
            (request_id, False, *[None] * 6)
            if orders is None
            else (request_id, True, *counts)
        )
    assert_same_rows(jobs.batch_request_summary(spark, awkward_dir).collect(), expected)


def test_validation_and_quarantine(spark, awkward_dir, tmp_path):
    expected = []
    for request_id, body in read_request_bodies(awkward_dir, "/predict").items():
        if isinstance(body, dict) and body:
            missing, non_numeric = sorted(
                {"delivery_delta_days"} - body.keys()
            ), find_non_numeric_fields(body, FEATURE_DEFAULTS)
            expected.append(
                (
                    request_id,
                    not missing and not non_numeric,
                    False,
                    missing,
                    non_numeric,
                )
            )
        else:
            expected.append((request_id, False, True, [], []))
    assert_same_rows(
        jobs.request_validation(spark, awkward_dir, str(tmp_path)).collect(), expected
    )

    error_counts = {
        request_id: empty + len(missing) + len(non_numeric)
        for request_id, valid, empty, missing, non_numeric in expected
        if not valid
    }
    quarantined_rows = read_published(spark, f"{tmp_path}/request_quarantine").collect()
    assert {row.request_id: len(row.errors) for row in quarantined_rows} == error_counts


def test_feature_fill(spark, awkward_dir, model):
    records = [
        (request_id, 0, body)
        for request_id, body in read_request_bodies(awkward_dir, "/predict").items()
        if body
    ]
    records += [
        (request_id, *entry)
        for request_id, orders in batches(awkward_dir).items()
        for entry in enumerate(orders or ())
    ]
    expected = []
    for request_id, index, record in records:
        if isinstance(record, dict) and not find_non_numeric_fields(
            record, model.names
        ):
            for position, name in enumerate(model.names):
                source = (
                    "given"
                    if name in record
                    else "default" if name in FEATURE_DEFAULTS else "zero"
                )
                value = parse_number(record.get(name, FEATURE_DEFAULTS.get(name, 0)))
                expected.append((request_id, index, position, name, value, source))
    assert_same_rows(jobs.request_feature_fill(spark, awkward_dir).collect(), expected)


def test_risk_form_scores(spark, awkward_dir, model):
    expected = []
    for request_id, body in read_request_bodies(awkward_dir, "/form").items():
        if isinstance(body, dict) and not find_non_numeric_fields(body, FORM_DEFAULTS):
            form = {
                name: parse_number(body.get(name, default))
                for name, default in FORM_DEFAULTS.items()
            }
            freight_ratio = form["total_freight"] / max(form["total_price"], 1)
            is_nearby = form["seller_customer_distance_km"] < 200
            form |= {
                "freight_ratio": freight_ratio,
                "avg_item_price": form["total_price"],
                "same_state": is_nearby,
            }
            risk = predict_probability(model, form)
            prediction = "negative" if risk >= 0.5 else "positive"
            expected.append(
                (
                    request_id,
                    freight_ratio,
                    int(is_nearby),
                    round(100 * risk, 1),
                    get_risk_tier(risk),
                    prediction,
                )
            )
    assert_same_rows(jobs.risk_form_scores(spark, awkward_dir).collect(), expected)


def test_malformed_body_parsing_matches_python_json(spark):
    # Fuzz the parser by randomly corrupting a synthetic request body.
    valid_json = '{"a": -1.5e2, "b": " 7 ", "n": {"a": [1, "x\\"y\\\\"], "a": null}, "c": true, "a": "2.", "d": 0}'
    rng, texts = random.Random(7), []
    for _ in range(5000):
        text = valid_json
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *'"\\{}[],: 0.e-+a/\n'])
                + text[offset + rng.choice([0, 1, 1, 5]) :]
            )
        texts.append(text)
    requests_df = create_small_table(
        spark, [(text, "/predict") for text in texts], "body string, endpoint string"
    )
    for row in parse_request_records(requests_df, "abcd").collect():
        body = parse_body(row.body)
        expected = (
            {name: parse_number(body[name]) for name in "abcd" if name in body}
            if isinstance(body, dict)
            else None
        )
        assert row.fields == expected, row.body


def test_risk_tier_thresholds_are_inclusive(spark):
    columns = risk_columns()
    df = create_small_table(
        spark,
        [(0.0,), (0.29999,), (0.3,), (0.5,), (0.6,), (None,)],
        "probability double",
    )
    assert [
        tuple(row)
        for row in df.selectExpr(columns["risk_tier"], columns["prediction"]).collect()
    ] == [
        ("LOW", "positive"),
        ("LOW", "positive"),
        ("MEDIUM", "positive"),
        ("MEDIUM", "negative"),
        ("HIGH", "negative"),
        (None, None),
    ]


def test_missing_model_raises_descriptive_error(spark, tiny_dir, tmp_path):
    with pytest.raises(ModelNotFoundError, match="retired_model"):
        load_model(spark, tiny_dir, "retired_model")
    with pytest.raises(ModelNotFoundError, match="saved_models"):
        load_model(spark, str(tmp_path))
