"""L2-regularized logistic regression using Newton's method, with gradients and Hessians aggregated in Spark.

With a few dozen features the Hessian is tiny, so about ten scans reach the exact optimum, and all trials
of a hyperparameter search share them. MLlib's solver needs about a thousand scans for the same search.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from marketlens.features.catalogue import LABEL
from marketlens.models.risk_model import RiskModel, logistic
from marketlens.models.training_set import (
    HELD_OUT_COLUMNS,
    Settings,
    TrainingSet,
    Trial,
)
from marketlens.operators.matrices import (
    Sums,
    sum_over_blocks,
    to_blocks,
    to_columns,
    to_vectors,
)
from marketlens.operators.sizing import estimate_partition_count

MAX_ITERATIONS = 1000

_MIN_RELATIVE_GAIN = 1e-10


def prior_log_odds(num_negatives: float, num_positives: float) -> float:
    """Return the optimal intercept of an intercept-only model, which is infinite if there is only one class."""
    if num_negatives and num_positives:
        return math.log(num_positives / num_negatives)
    return (
        math.copysign(math.inf, num_positives - num_negatives)
        if num_negatives or num_positives
        else 0.0
    )


class _OptimizerState:
    """The current intercept, coefficients and convergence state of one trial."""

    def __init__(self, train: TrainingSet, trial: Trial):
        num_negatives, num_positives = train.class_sizes(trial.held_out)
        self.weights = np.array(
            [prior_log_odds(num_negatives, num_positives)]
            + [0.0] * len(train.feature_names)
        )
        self.is_done = not (num_negatives and num_positives)
        self._penalty = np.array(
            [0.0] + [1 / trial.settings["c"]] * len(train.feature_names)
        )
        self._lowest_loss = math.inf
        self._step = np.zeros_like(self.weights)

    def advance(
        self, log_loss: float, gradient: np.ndarray, hessian: np.ndarray
    ) -> None:
        """Take a Newton step, or backtrack by halving the previous step if the loss increased."""
        loss = log_loss + self._penalty @ np.square(self.weights) / 2
        if loss > self._lowest_loss * (1 + _MIN_RELATIVE_GAIN):
            self._step /= 2
            self.weights -= self._step
            return
        gradient = gradient + self._penalty * self.weights
        self._lowest_loss, self._step = loss, -np.linalg.solve(
            hessian + np.diag(self._penalty), gradient
        )
        self.weights += self._step
        self.is_done = -gradient @ self._step <= _MIN_RELATIVE_GAIN * loss


def fit_logistic(
    train: TrainingSet, trials: Sequence[Trial], seed: int
) -> list[RiskModel]:
    """Fit one model per trial, minimizing `c` times the total log loss plus half the sum of squared coefficients.

    The optimum is unique, so `seed` is unused.
    """
    spark = train.rows.sparkSession
    num_features = len(train.feature_names)
    states = [_OptimizerState(train, trial) for trial in trials]

    def build_block(batch: pa.RecordBatch) -> dict:
        design = np.vstack(
            [np.ones(len(batch)), to_columns(batch["features"], num_features)]
        )
        return {
            "design": design,
            "labels": batch[LABEL].to_numpy(),
            "folds": batch["fold"].to_numpy(),
        }

    num_partitions = estimate_partition_count(spark, sum(train.class_sizes()))
    # The rows are already materialized, so blocks are built without a shuffle and can be recomputed if lost.
    blocks = to_blocks(train.rows.coalesce(num_partitions), build_block).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        for _ in range(MAX_ITERATIONS):
            active_ids = [
                trial_id for trial_id, state in enumerate(states) if not state.is_done
            ]
            if not active_ids:
                break
            requests = {
                trial_id: (states[trial_id].weights, trials[trial_id].held_out)
                for trial_id in active_ids
            }
            sums = sum_over_blocks(blocks, partial(_loss_and_derivatives, requests))
            for trial_id in active_ids:
                states[trial_id].advance(
                    sums[trial_id, "loss"],
                    sums[trial_id, "gradient"],
                    sums[trial_id, "hessian"],
                )
    finally:
        blocks.unpersist()
    solutions = (state.weights.tolist() for state in states)
    return [
        RiskModel(train.feature_names, intercept, tuple(coefficients))
        for intercept, *coefficients in solutions
    ]


def cross_validate_logistic(
    train: TrainingSet, candidates: Sequence[Settings], seed: int
) -> DataFrame:
    """Return out-of-fold probabilities for every hyperparameter candidate."""
    num_features = len(train.feature_names)
    trial_keys = [
        (candidate_id, fold)
        for candidate_id in range(len(candidates))
        for fold in train.folds
    ]
    models = fit_logistic(
        train,
        [Trial(candidates[candidate_id], fold) for candidate_id, fold in trial_keys],
        seed,
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = to_columns(batch["features"], num_features)
            labels = batch[LABEL].to_numpy() == 1
            for key, model in zip(trial_keys, models, strict=True):
                in_fold = batch["fold"].to_numpy() == key[1]
                fold_results = to_vectors(labels[None, in_fold]), to_vectors(
                    model.probabilities(features[:, in_fold])[None]
                )
                yield pa.record_batch(
                    [*np.int32(key)[:, None], *fold_results],
                    ["candidate", "fold", "labels", "probabilities"],
                )

    return train.rows.mapInArrow(predict, HELD_OUT_COLUMNS)


def _loss_and_derivatives(
    requests: dict[int, tuple[np.ndarray, int]], block: dict
) -> Sums:
    design = block["design"]
    labels = block["labels"]
    sums = {}
    for trial_id, (weights, held_out) in requests.items():
        margins = weights @ design
        is_train = block["folds"] != held_out
        probabilities = logistic(margins)
        weighted_design = design * np.sqrt(
            is_train * probabilities * (1 - probabilities)
        )
        sums[trial_id, "loss"] = is_train @ (
            np.logaddexp(0, margins) - labels * margins
        )
        sums[trial_id, "gradient"] = design @ (is_train * (probabilities - labels))
        sums[trial_id, "hessian"] = weighted_design @ weighted_design.T
    return sums
