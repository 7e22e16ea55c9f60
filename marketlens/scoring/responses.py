"""Aggregate scored records into one response per request."""

from pyspark.sql import DataFrame

from marketlens.functions.expressions import aggregate, project
from marketlens.sources.storage import new_version

# Soft limit on the service's batch size. Larger batches are flagged but still scored in full.
BATCH_LIMIT = 100

SINGLE_RESULTS = (
    *(
        "risk_probability",
        "risk_score",
        "risk_tier",
        "recommended_action",
        "prediction",
    ),
    *("features_used", "features_provided", "features_defaulted"),
)
ELEMENT_RESULTS = ("risk_score", "risk_tier", "recommended_action")

_TIER_COUNTS = {
    "high_risk": "count_if(risk_tier = 'HIGH')",
    "medium_risk": "count_if(risk_tier = 'MEDIUM')",
    "low_risk": "count_if(risk_tier = 'LOW')",
    "errors": "count_if(failed)",
}


def single_responses(scored: DataFrame) -> DataFrame:
    """Return each single request's status with either its results or its error messages."""
    return project(
        scored,
        "request_id",
        "status",
        *SINGLE_RESULTS,
        errors="if(failed, errors, NULL)",
    )


def batch_elements(scored: DataFrame) -> DataFrame:
    """Select the columns needed to build batch responses from scored records."""
    error_expr = "if(failed, array_join(errors, '; '), NULL) AS error"
    return scored.selectExpr(
        "request_id",
        "well_formed",
        "order_index",
        "failed",
        error_expr,
        *ELEMENT_RESULTS,
    )


def batch_summaries(elements: DataFrame) -> DataFrame:
    """Return each batch's size and element counts by outcome. All aggregates are null for a malformed batch."""
    agg_exprs = {
        "over_limit": f"count(order_index) > {BATCH_LIMIT}",
        "total": "count(order_index)",
        **_TIER_COUNTS,
    }
    return aggregate(
        elements, "request_id", "well_formed", **_if_well_formed(agg_exprs)
    )


def batch_responses(elements: DataFrame) -> DataFrame:
    """Return each batch's ordered predictions, total and tier summary, or an error if it is malformed."""
    prediction_struct = f"struct(order_index, {', '.join(ELEMENT_RESULTS)}, error)"
    summary_fields = ", ".join(
        f"{count_expr} AS {name}" for name, count_expr in _TIER_COUNTS.items()
    )
    # Each collect_list holds the elements of one request body, so its size is bounded by a single input row.
    agg_exprs = {
        "predictions": f"sort_array(collect_list({prediction_struct}) FILTER (WHERE order_index IS NOT NULL))",
        "total": "count(order_index)",
        "summary": f"struct({summary_fields})",
    }
    responses = aggregate(
        elements,
        "request_id",
        "well_formed",
        status="if(well_formed, 200, 400)",
        **_if_well_formed(agg_exprs),
        errors="if(well_formed, NULL, array(max(error)))",
    )
    return responses.drop("well_formed")


def publish_responses(responses: DataFrame, location: str) -> None:
    """Replace the responses at `location` with a new JSON Lines version, omitting null fields."""
    with new_version(responses.sparkSession, location) as version_dir:
        responses.write.json(version_dir, ignoreNullFields=True)


def _if_well_formed(agg_exprs: dict[str, str]) -> dict[str, str]:
    return {name: f"if(well_formed, {expr}, NULL)" for name, expr in agg_exprs.items()}
