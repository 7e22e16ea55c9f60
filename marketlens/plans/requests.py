"""Batch jobs that validate and score the risk service's logged requests.

`model_name` is either a model name in `saved_models` or the path to a trained model.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlens.models.store import BEST_MODEL, load_model
from marketlens.operators.sizing import repartition_if_small
from marketlens.plans.inputs import resolve_output_folder
from marketlens.scoring import requests, responses
from marketlens.scoring.requests import BATCH, FORM, SINGLE
from marketlens.sources.storage import materialize, publish
from marketlens.sources.tables import read_table


def predict_single_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = BEST_MODEL,
) -> DataFrame:
    """Validate and score single-order requests, and write one JSON response per request."""
    scored = requests.score_records(
        _load_requests(spark, data_dir, SINGLE), load_model(spark, data_dir, model_name)
    )
    responses_df = materialize(responses.single_responses(scored))
    responses.publish_responses(
        responses_df,
        f"{resolve_output_folder(spark, out_dir, 'predict_single_requests')}/single_responses",
    )
    return responses_df.drop("errors")


def predict_batch_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = BEST_MODEL,
) -> DataFrame:
    """Score every order in the batch requests, and write one JSON response per batch."""
    elements = materialize(_score_batch_elements(spark, data_dir, model_name))
    output_dir = resolve_output_folder(spark, out_dir, "predict_batch_requests")
    responses.publish_responses(
        responses.batch_responses(elements), f"{output_dir}/batch_responses"
    )
    return elements.filter("order_index IS NOT NULL").drop("well_formed")


def batch_request_summary(
    spark: SparkSession, data_dir: str, model_name: str = BEST_MODEL
) -> DataFrame:
    """Return risk tier and error counts per batch request, flagging malformed and oversized batches."""
    return responses.batch_summaries(_score_batch_elements(spark, data_dir, model_name))


def request_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    required: Sequence[str] = ("delivery_delta_days",),
) -> DataFrame:
    """Validate single-order requests, and quarantine the invalid ones with their error messages."""
    result_columns = (
        "request_id",
        "is_valid",
        "is_empty",
        "missing_fields",
        "non_numeric_fields",
    )
    validated = requests.validate(_load_requests(spark, data_dir, SINGLE), required)
    validated = materialize(
        validated.selectExpr(
            *result_columns, "errors", "if(is_valid, NULL, body) AS body"
        )
    )
    invalid = validated.filter("NOT is_valid").select("request_id", "body", "errors")
    publish(
        invalid,
        f"{resolve_output_folder(spark, out_dir, 'request_validation')}/request_quarantine",
    )
    return validated.select(*result_columns)


def request_feature_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's value and source for every valid record in single and batch requests."""
    return requests.fill_model_inputs(
        _load_requests(spark, data_dir, SINGLE, BATCH),
        load_model(spark, data_dir).feature_names,
    )


def risk_form_scores(
    spark: SparkSession, data_dir: str, model_name: str = BEST_MODEL
) -> DataFrame:
    """Score what-if form submissions."""
    scored = requests.score_forms(
        _load_requests(spark, data_dir, FORM), load_model(spark, data_dir, model_name)
    )
    return scored.select(
        "request_id",
        "freight_ratio",
        "same_state",
        "risk_score",
        "risk_tier",
        "prediction",
    )


def _load_requests(spark: SparkSession, data_dir: str, *endpoints: str) -> DataFrame:
    return repartition_if_small(
        requests.deduplicate_requests(
            read_table(spark, data_dir, "scoring_requests"), *endpoints
        )
    )


def _score_batch_elements(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    scored = requests.score_records(
        _load_requests(spark, data_dir, BATCH), load_model(spark, data_dir, model_name)
    )
    return responses.batch_elements(scored)
