"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import itertools
import json
import math
import re
from collections.abc import Collection, Mapping

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from marketlens.features.catalogue import FEATURE_DEFAULTS
from marketlens.plans.sql import load_definition
from tests.compare import create_duckdb_connection


def run_reference_query(name: str, data_dir: str) -> pd.DataFrame:
    """Run the named reference query in DuckDB and return the result."""
    with create_duckdb_connection(data_dir) as conn:
        return conn.sql(load_definition(name)).df()


class SavedModel:
    """A model loaded from `saved_models` that scores one record at a time."""

    def __init__(self, data_dir: str, name: str = "best_model"):
        rows = pq.read_table(f"{data_dir}/saved_models.parquet").to_pylist()
        (row,) = (row for row in rows if row["model_name"] == name)
        self.names = row["feature_names"]
        self.intercept = row["intercept"]
        self.coefficients = dict(zip(self.names, row["coefficients"], strict=False))
        self.trees = {}
        for node in row["nodes"]:
            self.trees.setdefault(node["tree"], {})[node["node"]] = node

    def inputs(self, order: Mapping) -> dict[str, float]:
        features = {**order, f"payment_type_{order['payment_type']}": 1.0}
        return {name: float(features.get(name, 0)) for name in self.names}

    def log_odds(self, features: Mapping[str, float]) -> float:
        linear_term = sum(
            weight * features[name] for name, weight in self.coefficients.items()
        )
        return (
            self.intercept
            + linear_term
            + sum(
                _conditional_expectation(tree, features, features)
                for tree in self.trees.values()
            )
        )

    def probability(self, features: Mapping[str, float]) -> float:
        return 1 / (1 + math.exp(-self.log_odds(features)))

    def base_value(self) -> float:
        return self.intercept + sum(
            _conditional_expectation(tree, {}, ()) for tree in self.trees.values()
        )

    def shapley_values(self, features: Mapping[str, float]) -> dict[str, float]:
        """Compute exact Shapley values by enumerating all subsets of each tree's features."""
        values = dict.fromkeys(self.names, 0.0)
        for tree in self.trees.values():
            split_features = {node["feature"] for node in tree.values()} - {None}
            subsets = [
                frozenset(s)
                for size in range(len(split_features) + 1)
                for s in itertools.combinations(split_features, size)
            ]
            expectations = {
                subset: _conditional_expectation(tree, features, subset)
                for subset in subsets
            }
            for subset in subsets:
                for name in split_features - subset:
                    weight = 1 / (
                        len(split_features)
                        * math.comb(len(split_features) - 1, len(subset))
                    )
                    values[name] += weight * (
                        expectations[subset | {name}] - expectations[subset]
                    )
        return values


def _conditional_expectation(
    tree: dict,
    features: Mapping[str, float],
    observed: Collection[str],
    node_id: int = 0,
) -> float:
    node = tree[node_id]
    if node["feature"] is None:
        return node["leaf_value"]
    children = (node["left_node"], node["right_node"])
    if node["feature"] in observed:
        return _conditional_expectation(
            tree,
            features,
            observed,
            children[int(features[node["feature"]] > node["threshold"])],
        )
    return (
        sum(
            tree[child]["cover"]
            * _conditional_expectation(tree, features, observed, child)
            for child in children
        )
        / node["cover"]
    )


def get_risk_tier(probability: float) -> str:
    return "HIGH" if probability >= 0.6 else "MEDIUM" if probability >= 0.3 else "LOW"


def roc_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the intercept and coefficients minimising weighted log loss plus half the coefficients' squared L2 norm."""
    design = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    beta = np.zeros(design.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ beta))
        hessian = (design.T * (weights * probs * (1 - probs))) @ design + penalty
        beta -= np.linalg.solve(
            hessian, design.T @ (weights * (probs - labels)) + penalty @ beta
        )
    return beta


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix with the diagonal set to infinity."""
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return distances


def parse_body(body: str | None):
    """Parse a request body as strict JSON (no NaN or Infinity), returning None if it is invalid."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None


def parse_number(value) -> float | None:
    """Convert a number, boolean or numeric string to a finite float, or return None."""
    if isinstance(value, str) and re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", value, re.ASCII
    ):
        value = float(value)
    return (
        float(value)
        if isinstance(value, int | float) and math.isfinite(value)
        else None
    )


def find_non_numeric_fields(record, field_names):
    return sorted(
        name
        for name in field_names
        if name in record and parse_number(record[name]) is None
    )


def predict_probability(model, record):
    if not isinstance(record, dict) or find_non_numeric_fields(record, model.names):
        return None
    return model.probability(
        {
            name: parse_number(record.get(name, FEATURE_DEFAULTS.get(name, 0)))
            for name in model.names
        }
    )
