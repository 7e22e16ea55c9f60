"""Bulk parsing, validation, default filling and scoring of risk service requests.

Only deduplication requires a shuffle, and every transformation also supports streaming DataFrames.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketlens.features.catalogue import FEATURE_DEFAULTS
from marketlens.functions.expressions import (
    array_of,
    derive,
    double_array,
    double_literal,
    project,
    string_array,
    text_literal,
)
from marketlens.functions.json_records import (
    element_json,
    element_list,
    element_object,
    numeric_fields,
    parse_object,
)
from marketlens.functions.risk import risk_columns
from marketlens.models.risk_model import RiskModel, with_probability
from marketlens.models.store import TrainedModel

SINGLE = "/predict"
BATCH = "/predict/batch"
FORM = "/form"
IS_BATCH = f"endpoint = '{BATCH}'"

# The what-if form's fields and their default values.
FORM_DEFAULTS = {
    "delivery_time_days": 12,
    "delivery_delta_days": -5,
    "is_late": 0,
    "total_price": 120,
    "total_freight": 20,
    "seller_avg_review": 4,
    "seller_customer_distance_km": 500,
    "payment_installments": 1,
}
# The form has no state fields, so a seller closer than this is assumed to be in the customer's state.
SAME_STATE_KM = 200

_EMPTY_BODY_ERROR = "The body must be a JSON object with at least one field"
_MALFORMED_BATCH_ERROR = 'The body must be a JSON object with a list under "orders"'
_NOT_AN_OBJECT_ERROR = "The element must be a JSON object"


def deduplicate_requests(requests: DataFrame, *endpoints: str) -> DataFrame:
    """Filter requests to the given endpoints and deduplicate them by `request_id`."""
    filtered = requests.filter(col("endpoint").isin(*endpoints))
    if requests.isStreaming:
        # Deduplicate map-side first: unlike a batch query, a stream would shuffle every duplicate to the same task.
        filtered = filtered.mapInArrow(_deduplicate_within_batches, filtered.schema)
    return filtered.dropDuplicates(["request_id"])


def parse_request_records(requests: DataFrame, field_names: Iterable[str]) -> DataFrame:
    """Parse requests into one row per record: a single request's body, or the batch element at `order_index`.

    A batch that is empty or not `well_formed` yields one row with a null index. `key_count` is null
    unless the record is a JSON object. `fields` maps the `field_names` present to their numeric values, and
    `non_numeric` lists those with any other value. For a batch element, `body` is the element's own JSON.
    """
    parsed = derive(requests, content=parse_object("body"))
    with_elements = derive(
        parsed,
        elements=f"if({IS_BATCH}, {element_list('content', 'orders')}, array(NULL))",
    )
    # Null out the batch body before exploding to avoid copying it to every element.
    payload_exprs = {
        name: f"if({IS_BATCH} AND elements IS NOT NULL, NULL, {name})"
        for name in ("body", "content")
    }
    exploded = derive(
        with_elements, well_formed="elements IS NOT NULL", **payload_exprs
    ).selectExpr(
        *requests.columns,
        "well_formed",
        "content",
        "posexplode_outer(elements) AS (order_index, element)",
    )
    exploded = derive(
        exploded,
        record=f"if({IS_BATCH}, {element_object('element')}, content)",
        body=f"if({IS_BATCH} AND order_index IS NOT NULL, {element_json('element')}, body)",
    ).drop("content", "element")
    records = derive(
        exploded,
        key_count="if(record IS NULL, NULL, size(record))",
        fields=numeric_fields("record", field_names),
    )
    non_numeric = (
        "sort_array(map_keys(map_filter(fields, (name, number) -> number IS NULL)))"
    )
    return derive(records, non_numeric=f"coalesce({non_numeric}, array())").drop(
        "record"
    )


def validate(requests: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Check single requests for an empty body, missing required fields and non-numeric values."""
    records = parse_request_records(
        requests, dict.fromkeys([*FEATURE_DEFAULTS, *required])
    )
    check_results = derive(
        records,
        is_empty="coalesce(key_count, 0) = 0",
        missing_fields=f"if(key_count > 0, array_except({string_array(required)}, map_keys(fields)), array())",
        non_numeric_fields=f"array_intersect(non_numeric, {string_array(FEATURE_DEFAULTS)})",
    )
    missing_errors = (
        "transform(missing_fields, name -> 'The field ' || name || ' is required')"
    )
    return derive(
        check_results,
        is_valid="NOT is_empty AND size(missing_fields) + size(non_numeric_fields) = 0",
        errors=f"if(is_empty, array('{_EMPTY_BODY_ERROR}'), {missing_errors} || {_number_errors('non_numeric_fields')})",
    )


def score_records(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Score every record in single and batch requests. An invalid record does not affect the others.

    `status` is 200 on success, 400 for a bad request, or 500 if only undocumented model features
    are invalid. Records marked `failed` have `errors` populated and null results.
    """
    records = parse_request_records(
        requests, dict.fromkeys([*FEATURE_DEFAULTS, *model.feature_names])
    )
    # Validate all parsed fields for single requests, but only the model's features for batch elements.
    records = derive(
        records,
        non_numeric=f"if({IS_BATCH}, array_intersect(non_numeric, {string_array(model.feature_names)}), non_numeric)",
        shape_error=f"""CASE WHEN NOT well_formed THEN '{_MALFORMED_BATCH_ERROR}'
                             WHEN order_index IS NULL THEN NULL
                             WHEN {IS_BATCH} THEN if(key_count IS NULL, '{_NOT_AN_OBJECT_ERROR}', NULL)
                             WHEN coalesce(key_count, 0) = 0 THEN '{_EMPTY_BODY_ERROR}' END""",
    )
    validated = derive(
        records,
        status=f"""CASE WHEN shape_error IS NULL AND size(non_numeric) = 0 THEN 200
                        WHEN shape_error IS NULL AND NOT arrays_overlap(non_numeric, {string_array(FEATURE_DEFAULTS)})
                        THEN 500 ELSE 400 END""",
        failed="shape_error IS NOT NULL OR size(non_numeric) > 0",
        errors=f"if(shape_error IS NULL, {_number_errors('non_numeric')}, array(shape_error))",
        features=array_of(_fields_with_defaults(model).values(), "double"),
        provided=f"size(array_intersect(map_keys(fields), {string_array(FEATURE_DEFAULTS)}))",
    )
    probability_expr = "if(failed OR order_index IS NULL, NULL, probability)"
    scored = derive(with_probability(validated, model), probability=probability_expr)
    feature_count = len(model.feature_names)
    return derive(
        scored,
        **risk_columns(),
        features_used=f"if(failed, NULL, {feature_count})",
        features_provided="if(failed, NULL, provided)",
        features_defaulted=f"if(failed, NULL, {feature_count} - provided)",
    )


def fill_model_inputs(requests: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Return one row per valid record and feature, with the value and its source (given, default or zero)."""
    records = parse_request_records(requests, feature_names)
    is_valid = f"key_count >= if({IS_BATCH}, 0, 1) AND size(non_numeric) = 0"
    default = f"{double_array(map(FEATURE_DEFAULTS.get, feature_names))}[feature_index]"
    explode_expr = f"posexplode(if({is_valid}, {string_array(feature_names)}, NULL)) AS (feature_index, feature)"
    return project(
        records.selectExpr("*", explode_expr),
        *("request_id", "order_index", "feature_index", "feature"),
        feature_value=f"coalesce(fields[feature], {default}, 0)",
        source=f"if(fields[feature] IS NOT NULL, 'given', if({default} IS NOT NULL, 'default', 'zero'))",
    )


def score_forms(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Compute derived features and score the what-if form submissions whose fields are all numeric."""
    form_exprs = {
        name: f"coalesce(fields['{name}'], {double_literal(default)})"
        for name, default in FORM_DEFAULTS.items()
    }
    derived_exprs = {
        "freight_ratio": f"{form_exprs['total_freight']} / greatest({form_exprs['total_price']}, 1)",
        "avg_item_price": form_exprs["total_price"],
        "same_state": f"int({form_exprs['seller_customer_distance_km']} < {SAME_STATE_KM})",
    }
    feature_exprs = (
        (form_exprs | derived_exprs).get(name, double_literal(model.default_of(name)))
        for name in model.feature_names
    )
    forms = parse_request_records(requests, FORM_DEFAULTS).filter(
        "key_count IS NOT NULL AND size(non_numeric) = 0"
    )
    scored = with_probability(
        derive(forms, **derived_exprs, features=array_of(feature_exprs, "double")),
        model,
    )
    return derive(scored, **risk_columns())


def score_with_trained(requests: DataFrame, trained: TrainedModel) -> DataFrame:
    """Score single requests with a model trained by this package, applying its fitted scaler.

    Requests cannot specify a payment type, category or state, so those features default to their training mean.
    """
    feature_names = trained.model.feature_names
    field_exprs = _fields_with_defaults(trained.model)
    scaled = trained.recipe.scaler.scaled(
        {name: field_exprs[name] for name in feature_names if name in FEATURE_DEFAULTS}
    )
    # Clip extreme but finite values so they cannot overflow and produce a NaN probability.
    clipped = (
        f"least(1e150, greatest(-1e150, coalesce({scaled.get(name, 'NULL')}, 0D)))"
        for name in feature_names
    )
    features = array_of(clipped, "double")
    scored = with_probability(
        derive(validate(requests), features=features), trained.model
    )
    responses = project(
        scored,
        "request_id",
        accepted="is_valid",
        probability="if(is_valid, probability, NULL)",
    )
    return derive(responses, risk_tier=risk_columns()["risk_tier"])


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(
            np.unique(batch["request_id"].to_numpy(), return_index=True)[1]
        )


def _fields_with_defaults(model: RiskModel) -> dict[str, str]:
    defaults = {
        name: double_literal(model.default_of(name)) for name in model.feature_names
    }
    return {
        name: f"coalesce(fields[{text_literal(name)}], {default})"
        for name, default in defaults.items()
    }


def _number_errors(field_names_expr: str) -> str:
    return f"transform({field_names_expr}, name -> 'The field ' || name || ' is not a finite number')"
