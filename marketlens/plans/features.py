"""Jobs that run individual feature engineering steps or the full feature pipeline."""

import logging

from pyspark.sql import DataFrame, SparkSession

from marketlens.analytics.master import filter_delivered, filter_reviewed
from marketlens.features import inputs, seller_history
from marketlens.features.catalogue import (
    LABEL,
    NUMERIC_PARTS,
    ONE_HOT_FEATURE,
    TARGET_ENCODED_FEATURES,
)
from marketlens.features.encoding import CategoryEncoder
from marketlens.features.inputs import IS_TRAIN, TRAIN_BEFORE
from marketlens.features.matrix import build_feature_matrix
from marketlens.features.oversampling import synthetic_rows
from marketlens.features.scaling import Scaler
from marketlens.functions.expressions import (
    aggregate,
    array_of,
    derive,
    project,
    string_array,
)
from marketlens.functions.measures import IS_NEGATIVE, IS_SCORED
from marketlens.models.store import build_feature_table
from marketlens.operators import sampling
from marketlens.operators.joins import lookup_join
from marketlens.operators.sampling import SEED, TEST_SHARE
from marketlens.plans.inputs import (
    load_master,
    load_model_inputs,
    load_orders,
    resolve_output_folder,
)
from marketlens.sources.storage import materialize, publish
from marketlens.sources.tables import read_table

log = logging.getLogger(__name__)


def feature_matrix_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_share: float = TEST_SHARE,
    oversample: bool = True,
    seed: int = SEED,
) -> DataFrame:
    """Return scaled train and test feature vectors, and publish the feature names in vector order."""
    matrix = build_feature_matrix(
        load_model_inputs(spark, data_dir), test_share, oversample, seed
    )
    publish(
        build_feature_table(spark, matrix.recipe),
        f"{resolve_output_folder(spark, out_dir, 'feature_matrix_build')}/features",
    )
    return matrix.rows.drop("fold", "draw")


def labelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled rows with their calendar features, and log the class balance."""
    calendar_cols = (
        "purchase_hour",
        "purchase_dayofweek",
        "purchase_month",
        "is_weekend",
    )
    df = inputs.build_labelled_rows(load_master(spark, data_dir)).select(
        "order_id", "review_score", LABEL, *calendar_cols
    )
    df = materialize(df)
    row_count, negative_rate = aggregate(
        df, size="count(*)", share=f"coalesce(avg({LABEL}), 0)"
    ).first()
    log.info(
        "%d labelled rows, %.1f %% of them negative reviews",
        row_count,
        100 * negative_rate,
    )
    return df


def seller_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviewed, delivered orders with their seller's all-time statistics."""
    key_cols = ("order_id", "review_score", "seller_id")
    reviewed_df = filter_reviewed(load_master(spark, data_dir, "items")).select(
        *key_cols, "delivery_time_days"
    )
    return seller_history.with_seller_stats(reviewed_df).select(
        *key_cols, *seller_history.SELLER_STATS_AGGS
    )


def seller_history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with point-in-time seller statistics as of its purchase timestamp."""
    reviews_df = read_table(spark, data_dir, "order_reviews")
    return seller_history.seller_stats_as_of(
        load_orders(spark, data_dir, "items"), reviews_df
    )


def filled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 27 numeric and four categorical features, imputing nulls with medians and 'unknown' respectively."""
    return (
        load_model_inputs(spark, data_dir).per_review().drop("order_purchase_timestamp")
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians, quartiles and tail percentiles of the continuous features."""
    return inputs.approximate_percentiles(
        load_master(spark, data_dir, "products", "geo")
    )


def stratified_split(
    spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Assign each labelled review to the test set or one of five training folds, stratified by label."""
    reviews_df = read_table(spark, data_dir, "order_reviews").filter(IS_SCORED)
    labels_df = project(
        reviews_df, "order_id", "review_id", **{LABEL: f"int({IS_NEGATIVE})"}
    )
    orders_df = filter_delivered(read_table(spark, data_dir, "market_orders")).select(
        "order_id"
    )
    counts_df = materialize(
        sampling.count_copies(
            lookup_join(labels_df, orders_df, "order_id", how="inner")
        )
    )
    randomized_df = sampling.with_random_draws(counts_df, labels_df.columns, seed)
    return sampling.stratified_split(randomized_df, LABEL, test_share).select(
        "order_id", "review_id", LABEL, "split", "fold"
    )


def payment_one_hot(
    spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """One-hot encode payment type using the categories seen before `train_before`."""
    split_df = _split_categoricals_by_date(
        load_master(spark, data_dir, "payments"), train_before, ONE_HOT_FEATURE
    )
    indicators = CategoryEncoder.fit(split_df.filter(IS_TRAIN)).indicators
    return project(
        split_df,
        *("order_id", "split", ONE_HOT_FEATURE),
        indicator_names=string_array(indicators),
        indicators=array_of(indicators.values(), "int"),
    )


def target_encoding(
    spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Encode category, customer state and seller state as their smoothed negative review rate before `train_before`."""
    master_df = load_master(spark, data_dir, "customers", "translation", "sellers")
    split_df = _split_categoricals_by_date(
        master_df, train_before, *TARGET_ENCODED_FEATURES
    )
    encoder = CategoryEncoder.fit(split_df.filter(IS_TRAIN))
    return encoder.with_rates(split_df).select(*split_df.columns, *encoder.rate_columns)


def feature_scaling(
    spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Standardise the numeric features with a scaler fitted on orders purchased before `train_before`."""
    model_inputs = load_model_inputs(spark, data_dir, NUMERIC_PARTS)
    df = inputs.split_by_date(model_inputs.per_review(), train_before)
    numeric_cols = {name: name for name in model_inputs.medians}
    return project(
        df,
        "order_id",
        LABEL,
        "split",
        **Scaler.fit(df.filter(IS_TRAIN), numeric_cols).scaled(numeric_cols),
    )


def minority_oversampling(
    spark: SparkSession,
    data_dir: str,
    train_before: str = TRAIN_BEFORE,
    seed: int = SEED,
) -> DataFrame:
    """Return the synthetic minority-class rows needed to balance the scaled training set."""
    model_inputs = load_model_inputs(spark, data_dir, NUMERIC_PARTS)
    split_df = inputs.split_by_date(model_inputs.drawn_reviews(seed), train_before)
    train_df = materialize(model_inputs.filled(split_df.filter(IS_TRAIN)))
    numeric_cols = {name: name for name in model_inputs.medians}
    vectors_df = derive(
        train_df,
        features=array_of(
            Scaler.fit(train_df, numeric_cols).scaled(numeric_cols).values(), "double"
        ),
    )
    return synthetic_rows(vectors_df, seed).drop("position")


def _split_categoricals_by_date(
    master: DataFrame, train_before: str, *features: str
) -> DataFrame:
    split_df = inputs.split_by_date(inputs.build_labelled_rows(master), train_before)
    return materialize(
        inputs.fill_missing_categories(
            split_df.select("order_id", LABEL, "split", *features)
        )
    )
