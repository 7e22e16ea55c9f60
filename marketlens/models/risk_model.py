"""A common representation for all risk models, and scoring of DataFrames with it."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from marketlens.features.catalogue import FEATURE_DEFAULTS
from marketlens.functions.expressions import derive, double_literal
from marketlens.operators.matrices import to_columns
from marketlens.sources.storage import materialize

LEAF = -1
# About 25 MB. Larger forests are processed in batches of whole trees; batching does not affect the model.
BATCH_NODES = 2**19

# Up to this size, evaluating every split on whole columns is faster than traversing each row's path.
_SMALL_TREE_NODES = 127


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 1 / (1 + np.exp(-np.maximum(log_odds, -700)))


class Node(NamedTuple):
    """One node of a `Tree`."""

    feature: int
    threshold: float | None
    left: int | None
    right: int | None
    value: float | None
    cover: int
    gain: float = 0.0


@dataclass(frozen=True, eq=False)
class Tree:
    """A decision tree stored as arrays indexed by node, with the root at index 0.

    A split sends values <= its threshold to the left child. A leaf has the feature `LEAF` and a `value`.
    `cover` is the number of training rows that reached each node, and `gain` is the reduction in the
    training objective from its split, if known.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: Mapping[int, Node]) -> Self:
        """Build the tree rooted at node 0, dropping unreachable nodes."""
        queue, renumbered = [nodes[0]], []
        for node in queue:
            if node.feature == LEAF:
                renumbered.append(node._replace(threshold=0.0, left=LEAF, right=LEAF))
            else:
                renumbered.append(
                    node._replace(left=len(queue), right=len(queue) + 1, value=0.0)
                )
                queue += [nodes[node.left], nodes[node.right]]
        return cls(*map(np.array, zip(*renumbered, strict=True)))

    def predict(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row; `columns` holds one array of values per feature."""
        return self.value.take(self.leaves_of(columns))

    def leaves_of(self, columns: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches."""
        if self.feature[0] != LEAF and len(self.feature) <= _SMALL_TREE_NODES:
            return self._leaves_below(0, columns)
        node_ids = np.zeros(columns.shape[1], np.int32)
        active_rows = np.flatnonzero(self.feature[node_ids] != LEAF)
        while len(active_rows):
            current = node_ids[active_rows]
            goes_right = (
                columns[self.feature[current], active_rows] > self.threshold[current]
            )
            node_ids[active_rows] = current = np.where(
                goes_right, self.right[current], self.left[current]
            )
            active_rows = active_rows[self.feature[current] != LEAF]
        return node_ids

    def _leaves_below(self, node_id: int, columns: np.ndarray) -> np.ndarray:
        if self.feature[node_id] == LEAF:
            return np.int8(node_id)
        left = self._leaves_below(self.left[node_id], columns)
        right = self._leaves_below(self.right[node_id], columns)
        goes_right = columns[self.feature[node_id]] > self.threshold[node_id]
        return left + goes_right.view(np.int8) * (right - left)


@dataclass(frozen=True, eq=False)
class StoredTrees:
    """A large forest stored as one row per node. `load` reads the trees for one of the index ranges in `spans`.

    `rows` is the full node table, or None if `load` transforms the trees it reads.
    """

    spans: tuple[range, ...]
    load: Callable[[range], tuple[Tree, ...]]
    rows: DataFrame | None = None

    def batches(self) -> Iterator[tuple[Tree, ...]]:
        """Load the trees in order, one batch at a time."""
        return map(self.load, self.spans)

    def __len__(self) -> int:
        return sum(map(len, self.spans))

    def __iter__(self) -> Iterator[Tree]:
        return (tree for batch in self.batches() for tree in batch)

    def __reduce__(self) -> tuple:
        # Tasks cannot read a DataFrame, so pickling the model loads and serializes all of its trees.
        return tuple, (list(self),)


@dataclass(frozen=True, eq=False)
class RiskModel:
    """An additive model: an intercept, plus a linear term per feature, plus a leaf value per tree.

    The sum is the margin. With the 'logit' link it is the log-odds of a negative review; with the
    'identity' link, used by forests, it is the probability itself. `input_means` is available
    only for models trained by this package.
    """

    feature_names: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...] = ()
    trees: tuple[Tree, ...] | StoredTrees = ()
    link: Literal["logit", "identity"] = "logit"
    input_means: Mapping[str, float] | None = None

    def default_of(self, name: str) -> float:
        """Return the fill value for a missing feature: its documented default, else its training mean, else 0."""
        return FEATURE_DEFAULTS.get(name, (self.input_means or {}).get(name, 0.0))

    def margins(self, columns: np.ndarray) -> np.ndarray:
        """Compute the margin for each row; `columns` holds one array of values per feature."""
        total = np.full(columns.shape[1], self.intercept, float)
        for index, coefficient in enumerate(self.coefficients):
            total += coefficient * columns[index]
        for tree in self.trees:
            total += tree.predict(columns)
        return total

    def to_probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to probabilities."""
        return logistic(margins) if self.link == "logit" else margins.clip(0, 1)

    def probabilities(self, columns: np.ndarray) -> np.ndarray:
        """Predict the probability of a negative review for each row."""
        return self.to_probabilities(self.margins(columns))


def with_probability(df: DataFrame, model: RiskModel) -> DataFrame:
    """Score the array column `features`, adding `margin` and `probability` columns.

    Trees are evaluated on Arrow batches. A single SQL expression would be too large for the JVM to JIT-compile
    and would take more than twice as long. Stored trees need one pass per batch, except on streaming DataFrames.
    """
    if isinstance(model.trees, StoredTrees) and not df.isStreaming:
        df = with_probability(df, replace(model, trees=()))
        for trees in model.trees.batches():
            df = materialize(
                df.withColumn(
                    "margin", _add_tree_margins(trees, len(model.feature_names))
                )
            )
        margin = col("margin")
    elif model.trees:

        @arrow_udf("double")
        def predict_margin(features: pa.Array) -> pa.Array:
            return pa.array(
                model.margins(to_columns(features, len(model.feature_names)))
            )

        margin = predict_margin("features")
    else:
        terms = (
            f"{double_literal(weight)} * features[{index}]"
            for index, weight in enumerate(model.coefficients)
        )
        margin = expr(" + ".join([double_literal(model.intercept), *terms]))
    probability = (
        "1 / (1 + exp(-margin))"
        if model.link == "logit"
        else "least(1D, greatest(0D, margin))"
    )
    return derive(df.withColumn("margin", margin), probability=probability)


def _add_tree_margins(trees: tuple[Tree, ...], num_features: int) -> Column:
    @arrow_udf("double")
    def add_margins(margins: pa.Array, features: pa.Array) -> pa.Array:
        columns = to_columns(features, num_features)
        return pa.array(
            sum((tree.predict(columns) for tree in trees), margins.to_numpy())
        )

    return add_margins("margin", "features")
