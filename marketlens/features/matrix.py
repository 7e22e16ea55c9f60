"""Feature pipeline from the master table to scaled train and test vectors, with a balanced training set."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketlens.features.catalogue import LABEL
from marketlens.features.encoding import MAX_INDICATORS, CategoryEncoder
from marketlens.features.inputs import IS_TRAIN, ModelInputs, fill_missing_categories
from marketlens.features.oversampling import synthetic_rows
from marketlens.features.scaling import Scaler
from marketlens.functions.expressions import array_of, derive, double_literal, project
from marketlens.operators.sampling import (
    FOLDS,
    SEED,
    TEST_SHARE,
    assign_fold,
    stratified_split,
    uniform,
)
from marketlens.sources.storage import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Fitted imputation, encoding and scaling state, used to apply the same preprocessing to new data."""

    medians: dict[str, float]
    encoder: CategoryEncoder
    scaler: Scaler

    @property
    def feature_names(self) -> tuple[str, ...]:
        """Feature names in vector order."""
        return tuple(_unscaled_feature_exprs(self.medians, self.encoder))

    def with_features(self, df: DataFrame) -> DataFrame:
        """Impute, encode and scale the numeric and categorical features into a `features` column."""
        fill_exprs = {
            name: f"coalesce({name}, {double_literal(median)})"
            for name, median in self.medians.items()
        }
        return derive(
            self.encoder.with_rates(fill_missing_categories(derive(df, **fill_exprs))),
            features=self.vector,
        )

    @property
    def vector(self) -> str:
        """SQL for the scaled vector of an imputed, target-encoded row; all zeros if the training set was empty."""
        scaled_exprs = self.scaler.scaled(
            _unscaled_feature_exprs(self.medians, self.encoder)
        )
        return array_of(
            scaled_exprs.values() if self.scaler.means else ["0"] * len(scaled_exprs),
            "double",
        )


@dataclass(frozen=True)
class FeatureMatrix:
    """Materialized feature data, ready for training.

    `rows` has `order_id`, the label, `split`, `is_synthetic`, `features`, `fold` (null on test rows)
    and a random `draw` that identifies each row. `sizes` holds row counts by fold and label.
    """

    rows: DataFrame
    recipe: FeaturePreprocessor
    sizes: dict[tuple[int | None, int], int]


def build_feature_matrix(
    inputs: ModelInputs,
    test_share: float = TEST_SHARE,
    oversample: bool = True,
    seed: int = SEED,
    num_folds: int = FOLDS,
    max_indicators: int = MAX_INDICATORS,
) -> FeatureMatrix:
    """Split the labelled rows, fit the encoder and scaler on the training set, and optionally oversample it."""
    split_df = fill_missing_categories(
        stratified_split(inputs.drawn_reviews(seed), LABEL, test_share, num_folds)
    )
    encoder = CategoryEncoder.fit(
        split_df.filter(IS_TRAIN), max_indicators=max_indicators
    )
    encoded_df = materialize(
        inputs.filled(encoder.with_rates(split_df)).drop("order_purchase_timestamp")
    )
    scaler = Scaler.fit(
        encoded_df.filter(IS_TRAIN), _unscaled_feature_exprs(inputs.medians, encoder)
    )
    preprocessor = FeaturePreprocessor(inputs.medians, encoder, scaler)

    df = project(
        encoded_df,
        "order_id",
        LABEL,
        "split",
        "fold",
        "draw",
        is_synthetic="false",
        features=preprocessor.vector,
    )
    if oversample:
        synthetic_df = project(
            synthetic_rows(df.filter(IS_TRAIN), seed),
            LABEL,
            "features",
            split="'train'",
            fold=assign_fold("position", num_folds),
            draw=uniform(seed, "synthetic", "position"),
            is_synthetic="true",
        )
        df = df.unionByName(materialize(synthetic_df), allowMissingColumns=True)

    row_counts = {
        (fold, label): count
        for fold, label, count in df.groupBy("fold", LABEL).count().collect()
    }
    _log_split_summary(preprocessor, row_counts)
    return FeatureMatrix(df, preprocessor, row_counts)


def _unscaled_feature_exprs(
    medians: dict[str, float], encoder: CategoryEncoder
) -> dict[str, str]:
    return (
        {name: name for name in medians}
        | encoder.indicators
        | {column: column for column in encoder.rate_columns}
    )


def _log_split_summary(
    preprocessor: FeaturePreprocessor, row_counts: dict[tuple[int | None, int], int]
) -> None:
    log.info("The features are %s", ", ".join(preprocessor.feature_names))
    for split, is_test in (("train", False), ("test", True)):
        split_counts = {
            key: count
            for key, count in row_counts.items()
            if (key[0] is None) == is_test
        }
        negative_count = sum(
            count for (_, label), count in split_counts.items() if label == 1
        )
        log.info(
            "%d %s rows, %d of them negative reviews",
            sum(split_counts.values()),
            split,
            negative_count,
        )
