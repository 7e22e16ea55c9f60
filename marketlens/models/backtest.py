"""Backtest checkout risk: train on past orders using only purchase-time features, then score later orders."""

from datetime import datetime

from pyspark.sql import DataFrame

from marketlens.analytics.master import filter_delivered
from marketlens.features.catalogue import LABEL, NUMERIC_FEATURES
from marketlens.features.inputs import with_calendar_features
from marketlens.features.scaling import Scaler
from marketlens.features.seller_history import seller_stats_as_of
from marketlens.functions.expressions import (
    aggregate,
    array_of,
    derive,
    double_literal,
    project,
)
from marketlens.functions.measures import IS_NEGATIVE, IS_SCORED
from marketlens.models.risk_model import with_probability
from marketlens.models.search import fit_model
from marketlens.models.training_set import TrainingSet
from marketlens.operators.quantiles import exact_quantiles
from marketlens.operators.sampling import COPIES, with_random_draws
from marketlens.sources.storage import materialize

POST_DELIVERY_FEATURES = ("delivery_time_days", "delivery_delta_days", "is_late")


def score_at_checkout(orders: DataFrame, reviews: DataFrame, cutoff: str) -> DataFrame:
    """Score delivered orders purchased at or after the ISO timestamp `cutoff`.

    Returns `order_id`, the label and `probability` for each scored review. The logistic model is trained on
    reviews answered before the cutoff. Probabilities are null unless those reviews include both classes.
    """
    cutoff_expr = f"TIMESTAMP_NTZ '{datetime.fromisoformat(cutoff)}'"
    weighted_samples = materialize(
        _build_weighted_samples(materialize(orders), reviews, cutoff_expr)
    )
    feature_names = [
        name for name in NUMERIC_FEATURES if name in weighted_samples.columns
    ]
    samples = with_random_draws(weighted_samples, ["order_id", LABEL])
    class_sizes = dict(
        aggregate(
            weighted_samples.filter("is_train"), LABEL, size=f"sum({COPIES})"
        ).collect()
    )
    if len(class_sizes) < 2:
        return project(
            samples.filter("NOT is_train"),
            "order_id",
            LABEL,
            probability="double(NULL)",
        )

    quantiles = exact_quantiles(
        weighted_samples.filter("is_train"), feature_names, [0.5], weight=COPIES
    )
    medians = {
        series.column: quantile.values[0] for series, quantile in quantiles.items()
    }
    imputed = {
        name: f"coalesce({name}, {double_literal(medians.get(name, 0))})"
        for name in feature_names
    }
    scaled = Scaler.fit(samples.filter("is_train"), imputed).scaled(imputed)
    vectors = derive(samples, features=array_of(scaled.values(), "double"), fold="1")
    train = vectors.filter("is_train").select(LABEL, "features", "fold", "draw")
    fold_sizes = {(1, label): size for label, size in class_sizes.items()}
    model = fit_model(TrainingSet(train, tuple(feature_names), fold_sizes), "logistic")
    return with_probability(vectors.filter("NOT is_train"), model).select(
        "order_id", LABEL, "probability"
    )


def _build_weighted_samples(
    orders: DataFrame, reviews: DataFrame, cutoff_expr: str
) -> DataFrame:
    """Return purchase-time features per order and label, weighted by the number of eligible reviews."""
    review_counts = aggregate(
        reviews.filter(IS_SCORED),
        "order_id",
        f"int({IS_NEGATIVE}) AS {LABEL}",
        answered="count(*)",
        answered_in_time=f"count_if(review_answer_timestamp < {cutoff_expr})",
    )
    delivered = with_calendar_features(
        filter_delivered(orders).filter("order_purchase_timestamp IS NOT NULL")
    )
    samples = delivered.join(
        seller_stats_as_of(orders, reviews).drop("seller_id"), "order_id"
    ).join(review_counts, "order_id")
    feature_names = (
        name
        for name in NUMERIC_FEATURES
        if name in samples.columns and name not in POST_DELIVERY_FEATURES
    )
    is_train = f"order_purchase_timestamp < {cutoff_expr}"
    weights = {COPIES: f"if({is_train}, answered_in_time, answered)"}
    return project(
        samples, "order_id", LABEL, *feature_names, is_train=is_train, **weights
    ).filter(f"{COPIES} > 0")
