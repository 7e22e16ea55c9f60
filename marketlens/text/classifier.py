"""Classifier that predicts whether a review is negative from its text alone."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import unwrap_udt

from marketlens.features.inputs import IS_TEST, IS_TRAIN
from marketlens.functions.expressions import derive, double_literal, project
from marketlens.functions.measures import IS_NEGATIVE
from marketlens.functions.risk import DECISION_THRESHOLD
from marketlens.models import metrics
from marketlens.models.logistic import MAX_ITERATIONS, prior_log_odds
from marketlens.models.risk_model import RiskModel
from marketlens.operators.sampling import (
    SEED,
    count_copies,
    stratified_split,
    with_random_draws,
)
from marketlens.operators.sizing import estimate_partition_count
from marketlens.sources.storage import materialize
from marketlens.sources.tables import create_small_table
from marketlens.text.tfidf import (
    Vocabulary,
    top_and_bottom_terms,
    fit_phrase_vocabulary,
)

_LABEL = "is_negative"
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TextClassifier:
    """A class-balanced logistic regression on TF-IDF vectors, along with its train and test documents."""

    documents: DataFrame
    vocabulary: Vocabulary
    model: RiskModel

    @classmethod
    def fit(cls, documents: DataFrame, seed: int = SEED) -> Self:
        """Fit the vocabulary on all documents and the model on a stratified 80% training split."""
        labelled_df = project(
            documents,
            "review_id",
            "order_id",
            "clean_text",
            **{_LABEL: f"int({IS_NEGATIVE})"},
        )
        split_df = stratified_split(
            materialize(
                with_random_draws(count_copies(labelled_df), labelled_df.columns, seed)
            ),
            _LABEL,
        )
        counts = {
            (split, label): count
            for split, label, count in split_df.groupBy("split", _LABEL)
            .count()
            .collect()
        }
        vocabulary = fit_phrase_vocabulary(split_df, sum(counts.values()))

        class_counts = (counts.get(("train", 0), 0), counts.get(("train", 1), 0))
        num_partitions = estimate_partition_count(
            split_df.sparkSession, sum(class_counts)
        )
        train_df = (
            vocabulary.with_vectors(split_df.filter(IS_TRAIN))
            .select(_LABEL, "features")
            .repartition(num_partitions)
        )
        return cls(
            split_df,
            vocabulary,
            _fit_balanced(train_df, vocabulary.terms, *class_counts),
        )

    def predictions(self) -> DataFrame:
        """Return the label, split, probability and prediction for each document."""
        coefficients_expr = (
            f"from_json('{list(self.model.coefficients)}', 'array<double>')"
        )
        contributions_expr = f"zip_with(sparse.indices, sparse.values, (id, weight) -> weight * {coefficients_expr}[id])"
        log_odds_expr = f"aggregate({contributions_expr}, {double_literal(self.model.intercept)}, (total, term) -> total + term)"
        vectors_df = self.vocabulary.with_vectors(self.documents).withColumn(
            "sparse", unwrap_udt("features")
        )
        scored_df = project(
            vectors_df,
            "review_id",
            "order_id",
            _LABEL,
            "split",
            probability=f"1 / (1 + exp(-{log_odds_expr}))",
        )
        return derive(scored_df, prediction=f"int(probability >= {DECISION_THRESHOLD})")

    def coefficients(self) -> DataFrame:
        """Return each vocabulary term's coefficient. Positive values indicate a negative review."""
        rows = zip(self.vocabulary.terms, self.model.coefficients, strict=True)
        return create_small_table(
            self.documents.sparkSession, rows, "term string, coefficient double"
        )

    def predictive_terms(self, top_n: int = 15) -> DataFrame:
        """Return the terms most predictive of negative reviews and of positive reviews."""
        return top_and_bottom_terms(
            self.coefficients(), "coefficient", "negative", "positive", top_n
        )


def held_out_quality(predictions: DataFrame) -> DataFrame:
    """Compute ROC-AUC and the other evaluation metrics on the test set."""
    return metrics.quality_summary(
        metrics.curve_points(_held_out_outcomes(predictions), ["split"]), ["split"]
    )


def held_out_report(predictions: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support on the test set."""
    return metrics.classification_report(_held_out_outcomes(predictions), ["split"])


def _fit_balanced(
    train_df: DataFrame, terms: tuple[str, ...], class_0_count: int, class_1_count: int
) -> RiskModel:
    """Minimise the class-balanced log loss plus an L2 penalty of half the sum of squared coefficients."""
    if not (terms and class_0_count and class_1_count):
        return RiskModel(
            terms,
            prior_log_odds(min(class_0_count, 1), min(class_1_count, 1)),
            (0.0,) * len(terms),
        )
    num_samples = class_0_count + class_1_count
    # MLlib averages the loss, so divide the regularisation strength by the total sample weight.
    estimator = LogisticRegression(
        labelCol=_LABEL,
        weightCol="weight",
        regParam=1 / num_samples,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    model = estimator.fit(
        derive(
            train_df,
            weight=f"{num_samples}D / 2 / if({_LABEL} = 1, {class_1_count}, {class_0_count})",
        )
    )
    return RiskModel(
        terms, model.intercept, tuple(model.coefficients.toArray().tolist())
    )


def _held_out_outcomes(predictions: DataFrame) -> DataFrame:
    return metrics.label_outcomes(predictions.filter(IS_TEST), _LABEL)
