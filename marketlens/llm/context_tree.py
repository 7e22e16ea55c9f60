"""Context-tree weighting (Willems, Shtarkov and Tjalkens 1995) over the bytes of a corpus.

A byte is coded as eight binary decisions. Each decision, identified by the preceding bits, has a tree whose
nodes are the contexts of 0 to `depth` preceding bytes. A node's weighted probability is the mean of its
own Krichevsky-Trofimov (KT) block estimate and the product of its children's weighted probabilities. These
depend only on counts, so training is a single aggregation. A text is then scored with the posterior mixture
over all depths, without updating the model on that text.

The subtrees under different two-byte contexts are independent and are weighted in separate tasks. Only
the top two levels, at most 256 x 255 nodes, are collected and broadcast.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from marketlens.llm.arrays import (
    encode_padded_texts,
    concat_ranges,
    sliding_window_ints,
)
from marketlens.llm.event_scores import EventModel, count_events

DEPTH = 4

# This byte never occurs in UTF-8. It pads the initial contexts and is also scored as the end-of-text marker.
BOUNDARY = b"\xff"

_BRANCH_DEPTH = 2
_GRAMS_PER_SHARD = 50_000


class Level(NamedTuple):
    """The nodes at one depth. A node id packs its context (most recent byte highest), then a byte for the decision.

    `own_share` is the posterior weight of a node's own estimate relative to its children's.
    """

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    own_share: np.ndarray
    log_weighted: np.ndarray

    def parents(self) -> "Level":
        """Build the parent level by dropping the oldest byte of each context."""
        return _build_level(
            _parent(self.nodes), self.zeros, self.ones, self.log_weighted
        )

    def mix(
        self, nodes: np.ndarray, bits: np.ndarray, child_probability: np.ndarray
    ) -> np.ndarray:
        """Mix each node's estimate of a bit with the probability from deeper levels. Unseen nodes leave it unchanged."""
        if len(self.nodes) == 0:
            return child_probability
        idx = np.minimum(np.searchsorted(self.nodes, nodes), len(self.nodes) - 1)
        zeros, ones = self.zeros[idx], self.ones[idx]
        estimate = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        weight = np.where(self.nodes[idx] == nodes, self.own_share[idx], 0)
        return weight * estimate + (1 - weight) * child_probability


def fit_context_tree(texts: DataFrame, depth: int = DEPTH) -> EventModel:
    """Count each byte with its context of `depth` bytes (2 to 6) and compute the tree weights."""
    if not _BRANCH_DEPTH <= depth <= 6:
        raise ValueError("The depth of a context tree must lie between 2 and 6")
    extract_events = partial(byte_grams, depth=depth)
    counts = count_events(texts, extract_events)
    num_shards = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        counts.count() // _GRAMS_PER_SHARD,
    )
    branch_key = shiftright("key", 8 * (depth - _BRANCH_DEPTH)).bitwiseAND(0xFFFF)

    def group_by_shard(ngrams: DataFrame):
        return ngrams.withColumn(
            "shard", pmod(xxhash64(branch_key), lit(4 * num_shards))
        ).groupBy("shard")

    def compute_branch_roots(ngrams: pa.Table) -> pa.Table:
        roots = [_branch_levels(ngrams, depth, bit)[-1] for bit in range(8)]
        nodes, zeros, ones, _, log_weighted = (
            np.concatenate(column) for column in zip(*roots)
        )
        return pa.table(
            {
                "node": _parent(nodes),
                "zeros": zeros,
                "ones": ones,
                "log_children": log_weighted,
            }
        )

    roots = group_by_shard(counts).applyInArrow(
        compute_branch_roots,
        "node long, zeros double, ones double, log_children double",
    )
    node_totals = roots.groupBy("node").sum("zeros", "ones", "log_children").toArrow()
    first_level = _build_level(*(column.to_numpy() for column in node_totals.columns))
    top_levels_bc = texts.sparkSession.sparkContext.broadcast(
        [tuple(first_level), tuple(first_level.parents())]
    )

    def score_shard(ngrams: pa.Table) -> pa.Table:
        return _score_ngrams(
            ngrams, depth, [Level(*columns) for columns in top_levels_bc.value]
        )

    def compute_probabilities(keys: DataFrame) -> DataFrame:
        counts_and_queries = counts.unionByName(keys.withColumn("count", lit(None)))
        return group_by_shard(counts_and_queries).applyInArrow(
            score_shard, "key long, log10_p double, known boolean"
        )

    return EventModel(extract_events, counts, compute_probabilities)


def byte_grams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte and end-of-text marker with its context as a little-endian integer, plus per-text offsets."""
    data, offsets = encode_padded_texts(texts, BOUNDARY * depth, BOUNDARY)
    within_text = np.ones(len(data), bool)
    within_text[concat_ranges(offsets[1:] - depth, np.full(len(texts), depth))] = False
    return sliding_window_ints(data, "<i8")[within_text] & (
        256 ** (depth + 1) - 1
    ), offsets - depth * np.arange(len(offsets))


def _score_ngrams(ngrams: pa.Table, depth: int, top_levels: list[Level]) -> pa.Table:
    """Score the query rows (null `count`) using the training rows (non-null `count`)."""
    train_counts = ngrams.drop_null()
    query_keys = ngrams.filter(ngrams["count"].is_null())["key"].to_numpy()
    log10_p = np.zeros(len(query_keys))
    for bit in range(8 if len(query_keys) else 0):
        nodes, bits = _bit_decisions(query_keys, depth, bit)
        probability = np.full(len(query_keys), 0.5)
        for level in _branch_levels(train_counts, depth, bit) + top_levels:
            probability = level.mix(nodes, bits, probability)
            nodes = _parent(nodes)
        log10_p += np.log10(probability)
    return pa.table(
        {
            "key": query_keys,
            "log10_p": log10_p,
            "known": np.isin(query_keys, train_counts["key"].to_numpy()),
        }
    )


def _branch_levels(ngrams: pa.Table, depth: int, bit: int) -> list[Level]:
    """Build the tree levels for one bit position, from the leaves up to the branch roots."""
    nodes, bits = _bit_decisions(ngrams["key"].to_numpy(), depth, bit)
    counts = ngrams["count"].to_numpy()
    levels = [_build_level(nodes, counts * (1 - bits), counts * bits)]
    for _ in range(depth - _BRANCH_DEPTH):
        levels.append(levels[-1].parents())
    return levels


def _bit_decisions(
    ngrams: np.ndarray, depth: int, bit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf node id and value for one bit of each n-gram's last byte. Bit 0 is the most significant."""
    byte = ngrams >> 8 * depth
    context = ngrams & (256**depth - 1)
    return context << 8 | (256 | byte) >> (8 - bit), byte >> (7 - bit) & 1


def _parent(nodes: np.ndarray) -> np.ndarray:
    return nodes >> 16 << 8 | nodes & 0xFF


def _build_level(
    nodes: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    log_children: np.ndarray | None = None,
) -> Level:
    """Aggregate rows by node and compute the weighted probabilities. `log_children` is None for leaves."""
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    zeros = np.bincount(inverse, zeros)
    ones = np.bincount(inverse, ones)
    log_kt = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )
    if log_children is None:
        return Level(unique_nodes, zeros, ones, np.ones(len(unique_nodes)), log_kt)
    log_sum = np.logaddexp(log_kt, np.bincount(inverse, log_children))
    return Level(
        unique_nodes, zeros, ones, np.exp(log_kt - log_sum), log_sum - math.log(2)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, unique_values), float)[inverse]
