"""Complaint topic modelling by non-negative matrix factorisation (NMF) of negative reviews' TF-IDF weights.

X ≈ WH is fitted by alternating least squares. W (one row per review) is never stored or shuffled: in
each iteration, a task solves its rows against the current H and returns only WᵀX and WᵀW, whose size
scales with the vocabulary, not the review count. H is then solved from their sums.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, unwrap_udt

from marketlens.functions.expressions import aggregate, derive
from marketlens.functions.measures import IS_NEGATIVE
from marketlens.operators.matrices import Sums, sum_over_blocks, to_blocks, to_vectors
from marketlens.operators.sampling import SEED
from marketlens.operators.sizing import estimate_partition_count
from marketlens.sources.storage import checkpoint_blocks
from marketlens.sources.tables import create_small_table
from marketlens.text.tfidf import Vocabulary

TOPICS = 5
TOP_WORDS = 10
MAX_ITERATIONS = 300

# NMF can converge to a poor local optimum, so run several initialisations for a few iterations and keep the best.
_NUM_INITIALIZATIONS = 4
_SHARED_PASSES = 6
_MIN_RELATIVE_GAIN = 1e-4
_SWEEPS = 30


@dataclass(frozen=True)
class ComplaintTopics:
    """An NMF topic model: the negative reviews, their count and vocabulary, and the row-normalised topic-term matrix H."""

    complaints: DataFrame
    size: int
    vocabulary: Vocabulary
    components: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, num_topics: int = TOPICS, seed: int = SEED
    ) -> Self:
        """Fit the topic model on the negative reviews in `documents`, which should already be materialised."""
        spark = documents.sparkSession
        complaints = documents.filter(IS_NEGATIVE)
        num_complaints = complaints.count()
        vocabulary = Vocabulary.fit(
            complaints, num_complaints, size=1000, min_documents=5
        )
        if not vocabulary.terms:
            return cls(
                complaints, num_complaints, vocabulary, np.zeros((num_topics, 0))
            )

        text_df = complaints.select("clean_text").repartition(
            estimate_partition_count(spark, num_complaints)
        )
        vectors_df = vocabulary.with_vectors(text_df).select(
            unwrap_udt("features").alias("sparse")
        )
        blocks = checkpoint_blocks(
            spark, to_blocks(vectors_df, lambda batch: _to_coo_block(batch["sparse"]))
        )
        initial_components = np.random.default_rng(seed).random(
            (_NUM_INITIALIZATIONS, num_topics, len(vocabulary.terms))
        )
        try:
            return cls(
                complaints,
                num_complaints,
                vocabulary,
                _factorise(blocks, dict(enumerate(initial_components))),
            )
        finally:
            blocks.unpersist()

    def term_table(self) -> DataFrame:
        """Return the weight and rank of every term in each topic."""
        rows = [
            (topic, term, weight, rank)
            for topic, ranking in self._rankings().items()
            for rank, (term, weight) in enumerate(ranking, start=1)
        ]
        return create_small_table(
            self.complaints.sparkSession,
            rows,
            "topic int, term string, weight double, term_rank int",
        )

    def assignments(self) -> DataFrame:
        """Return each negative review's topic weights (its row of W) and dominant topic."""
        components = self.components

        @arrow_udf("array<double>")
        def infer_topic_weights(sparse_vectors: pa.Array) -> pa.Array:
            return to_vectors(
                _solve_topic_weights(_to_coo_block(sparse_vectors), components).T
            )

        vectors_df = self.vocabulary.with_vectors(self.complaints)
        topic_weights_df = vectors_df.select(
            "review_id",
            "order_id",
            "review_score",
            infer_topic_weights(unwrap_udt("features")).alias("topic_weights"),
        )
        return derive(
            topic_weights_df,
            dominant_topic="int(array_position(topic_weights, array_max(topic_weights)))",
        )

    def overview(self, assignments: DataFrame) -> DataFrame:
        """Return each topic's top words and the number of reviews in which it is the dominant topic."""
        rows = [
            (topic, [term for term, _ in ranking[:TOP_WORDS]])
            for topic, ranking in self._rankings().items()
        ]
        review_counts_df = aggregate(
            assignments, "dominant_topic AS topic", reviews="count(*)"
        )
        topics_df = create_small_table(
            assignments.sparkSession, rows, "topic int, top_words array<string>"
        )
        return topics_df.join(review_counts_df, "topic", "left").fillna(0, ["reviews"])

    def _rankings(self) -> dict[int, list[tuple[str, float]]]:
        return {
            topic: sorted(
                zip(self.vocabulary.terms, weights, strict=True),
                key=lambda entry: (-entry[1], entry[0]),
            )
            for topic, weights in enumerate(self.components.tolist(), start=1)
            if weights
        }


def _factorise(blocks: RDD[dict], candidates: dict[int, np.ndarray]) -> np.ndarray:
    """Run alternating least squares on the candidate H matrices until the best converges, up to `MAX_ITERATIONS`."""
    prev_best_score = -math.inf
    for iteration in range(1, MAX_ITERATIONS + 1):
        sums = sum_over_blocks(blocks, partial(_normal_equations, candidates))
        scores = {}
        for candidate_id, prev_components in candidates.items():
            gram = sums[candidate_id, "gram"]
            cross = sums[candidate_id, "cross"]
            components = _solve_nnls(gram, cross, prev_components)
            # The score is the explained sum of squares: ‖X‖² − ‖X − WH‖².
            scores[candidate_id] = np.sum(components * (2 * cross - gram @ components))
            candidates[candidate_id] = components / np.linalg.norm(
                components, axis=1, keepdims=True
            ).clip(min=1e-12)
        best_id = max(scores, key=scores.get)
        if iteration >= _SHARED_PASSES:
            candidates = {best_id: candidates[best_id]}
            if (
                scores[best_id] - prev_best_score
                <= _MIN_RELATIVE_GAIN * scores[best_id]
            ):
                break
        prev_best_score = scores[best_id]
    # Order topics by their top term so topic IDs are stable regardless of which initialisation is selected.
    return candidates[best_id][candidates[best_id].argmax(axis=1).argsort(stable=True)]


def _to_coo_block(sparse_vectors: pa.StructArray) -> dict:
    """Convert sparse vectors to a block in coordinate (COO) format."""
    indices = sparse_vectors.field("indices")
    values = sparse_vectors.field("values")
    return {
        "size": len(sparse_vectors),
        "rows": np.repeat(
            np.arange(len(sparse_vectors)), indices.value_lengths().to_numpy()
        ),
        "columns": indices.flatten().to_numpy().astype(np.intp),
        "values": values.flatten().to_numpy(),
    }


def _solve_topic_weights(block: dict, components: np.ndarray) -> np.ndarray:
    """Solve for the block's slice of Wᵀ. Each row's result is independent of the rest of the block."""
    products = (block["values"] * topic[block["columns"]] for topic in components)
    cross = np.array(
        [np.bincount(block["rows"], weights, block["size"]) for weights in products],
        float,
    )
    return _solve_nnls(components @ components.T, cross, np.zeros_like(cross))


def _normal_equations(candidates: dict[int, np.ndarray], block: dict) -> Sums:
    sums = {}
    for candidate_id, components in candidates.items():
        topic_weights, num_terms = (
            _solve_topic_weights(block, components),
            components.shape[1],
        )
        products = (block["values"] * topic[block["rows"]] for topic in topic_weights)
        sums[candidate_id, "cross"] = np.array(
            [np.bincount(block["columns"], weights, num_terms) for weights in products]
        )
        sums[candidate_id, "gram"] = topic_weights @ topic_weights.T
    return sums


def _solve_nnls(
    gram: np.ndarray, cross: np.ndarray, initial_guess: np.ndarray
) -> np.ndarray:
    """Solve non-negative least squares for all columns at once, by coordinate descent on the normal equations."""
    solution = initial_guess.copy()
    for _ in range(_SWEEPS):
        for row in np.flatnonzero(gram.diagonal()):
            solution[row] = np.maximum(
                0, solution[row] + (cross[row] - gram[row] @ solution) / gram[row, row]
            )
    return solution
