"""Cluster exact and near-duplicate documents using Order MinHash and edit distance verification.

Two texts are linked if they share a sketch and their sequences of five-word shingles have an edit
similarity, 1 - distance / longer length, of at least 0.8. Clusters are the connected components of
this graph. Two long texts right at the threshold share none of 32 sketches about once in 70,000 times.

Candidate generation avoids all-pairs comparison within a bucket without capping bucket sizes:

1. Texts with identical word sequences are deduplicated into one node.
2. Each node is compared with the hub of each of its buckets, which connects groups of near duplicates.
3. Where a bucket still spans several clusters, prefix filtering finds the pairs that could merge them:
   similar texts must share one of their rarest shingles. Texts that merely quote the same passage do not.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from marketlens.llm import corpus, order_minhash
from marketlens.llm.alignment import within_edit_distance
from marketlens.llm.arrays import chunks, to_list_array, offsets_to_group_ids
from marketlens.llm.components import connected_components
from marketlens.operators.joins import lookup_join
from marketlens.operators.sizing import repartition_if_small
from marketlens.sources.storage import materialize

_FLOAT_TOLERANCE = 1e-9
# Target number of texts per salt value (`lane`), so the join on a skewed shingle is split across tasks.
_LANE_HOLDERS = 10_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate threshold and Order MinHash settings: shingle size, sketch count and `minima` per sketch."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    sketches: int = 32
    minima: int = 3

    def max_edits(self, size: int | Column) -> float | Column:
        """Return the maximum edit distance, before rounding down, when the longer text has `size` shingles."""
        return size * (1 - self.min_similarity) + _FLOAT_TOLERANCE


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a cluster, returning `doc_id`, `text_hash`, `class_id`, `class_size` and a `representative` flag.

    The representative has the smallest id, which is also the cluster id; null ids sort last, and ties are
    broken by `text_hash`. Words are split on non-alphanumeric ASCII characters, with A to Z lowercased.
    A text of fewer than five words only matches texts with the same words, so all null, empty and wordless
    texts form one cluster. Duplicate rows get the same result, long texts are compared without truncation,
    other columns are ignored, and empty input returns no rows.
    """
    sketched = materialize(_compute_sketches(corpus.select_texts(docs), config))
    doc_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    deduplicated = sketched.groupBy("digest", "size").agg(
        F.min(doc_key).alias("first"),
        count("*").alias("copies"),
        first("buckets").alias("buckets"),
    )
    nodes = materialize(deduplicated.withColumn("node", monotonically_increasing_id()))

    members = _find_shared_buckets(nodes)
    candidate_keys = nodes.join(members, "node", "left_semi").select(
        "node", "first.doc_id", "first.text_hash"
    )
    texts = _lookup_texts(docs, materialize(candidate_keys))
    roots = connected_components(
        _filter_similar_pairs(_hub_candidate_pairs(members, config), texts, config)
    )
    extra_edges = materialize(
        _filter_similar_pairs(
            _remaining_candidate_pairs(members, roots, texts, config), texts, config
        )
    )
    if not extra_edges.isEmpty():
        roots = connected_components(roots.union(extra_edges))

    clustered_nodes = materialize(_with_root(nodes.drop("buckets"), roots))
    clusters = clustered_nodes.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("class_size")
    )
    duplicate_nodes = lookup_join(
        clustered_nodes,
        materialize(clusters.filter("class_size > 1")),
        "root",
        how="inner",
        spread_by="node",
    )
    clusters_by_digest = materialize(
        duplicate_nodes.select("digest", "leader", "class_size")
    )
    representative_key = coalesce("leader", doc_key)
    return lookup_join(sketched.drop("buckets"), clusters_by_digest, "digest").select(
        "doc_id",
        "text_hash",
        representative_key["doc_id"].alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (representative_key == doc_key).alias("representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the representative row of each cluster from `cluster_near_duplicates`, preserving all columns.

    If several rows have the representative's id and text, the one with the smallest row hash is kept.
    """
    duplicates = cluster_near_duplicates(docs, config).filter("class_size > 1")
    key_counts = materialize(
        duplicates.groupBy("doc_id", "text_hash", "representative").count()
    )
    unique_docs = corpus.join_on_document_keys(
        docs, key_counts.filter("NOT representative OR count > 1"), "left_anti"
    )
    tied_keys = key_counts.filter("representative AND count > 1")
    if tied_keys.isEmpty():
        return unique_docs
    tied_rows = corpus.join_on_document_keys(docs, tied_keys, "left_semi").select(
        docs["doc_id"],
        xxhash64(corpus.text_or_empty(docs)).alias("text_hash"),
        struct("*").alias("row"),
    )
    deduplicated = tied_rows.groupBy("doc_id", "text_hash").agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            hashes, offsets = order_minhash.hash_shingles(
                chunk["text"], config.shingle_words
            )
            occurrence_hashes = order_minhash.hash_with_occurrence_index(
                hashes, offsets
            )
            buckets = order_minhash.sketches(
                occurrence_hashes, offsets, config.sketches, config.minima
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text_hash": chunk["text_hash"],
                    "digest": [
                        hashlib.sha256(hashes[start:end]).digest()[:16]
                        for start, end in pairwise(offsets)
                    ],
                    "size": np.diff(offsets),
                    "buckets": to_list_array(
                        np.arange(len(offsets)) * config.sketches, buckets.ravel()
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, text_hash long, digest binary, size long, buckets array<long>",
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return `bucket`, `node`, `size` and the bucket's `hub` for buckets with more than one node.

    The hub is the member with the largest total bucket size. Among edited copies that is usually the original.
    """
    node_buckets = nodes.select("node", "size", explode("buckets").alias("bucket"))
    bucket_sizes = materialize(
        node_buckets.groupBy("bucket").count().filter("count > 1")
    )
    shared_buckets = lookup_join(
        node_buckets, bucket_sizes, "bucket", how="inner", spread_by="node"
    )
    members = materialize(
        shared_buckets.withColumn(
            "company", F.sum("count").over(Window.partitionBy("node"))
        ).drop("count")
    )
    hubs = materialize(
        members.groupBy("bucket").agg(
            F.max(struct("company", "node", "size")).alias("hub")
        )
    )
    return materialize(
        lookup_join(members, hubs, "bucket", spread_by="node").drop("company")
    )


def _lookup_texts(docs: DataFrame, keys: DataFrame) -> DataFrame:
    matched = corpus.join_on_document_keys(docs, keys, "inner").select(
        keys["node"], corpus.text_or_empty(docs).alias("text")
    )
    return materialize(matched.distinct())


def _hub_candidate_pairs(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    size, hub_size = col("size"), col("hub.size")
    length_filter = F.abs(size - hub_size) <= config.max_edits(greatest(size, hub_size))
    candidates = members.filter(length_filter & expr("node != hub.node"))
    return candidates.selectExpr("node", "hub.node AS partner").distinct()


def _remaining_candidate_pairs(
    members: DataFrame, roots: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return all unverified candidate pairs that share a bucket but belong to different clusters."""
    non_hub_members = materialize(
        _with_root(members.filter("node != hub.node").drop("hub"), roots)
    )
    mixed_buckets = (
        non_hub_members.groupBy("bucket")
        .agg(expr("min(root) < max(root) AS mixed"))
        .filter("mixed")
        .select("bucket")
    )
    mixed_bucket_members = lookup_join(
        non_hub_members,
        materialize(mixed_buckets),
        "bucket",
        how="inner",
        spread_by="node",
    )
    candidate_nodes = materialize(
        mixed_bucket_members.groupBy("node", "root").agg(
            collect_list("bucket").alias("buckets")
        )
    )
    prefixes = _rarest_shingles(
        repartition_if_small(texts.join(candidate_nodes.drop("buckets"), "node")),
        config,
    )

    # Probe only with nodes outside a shingle's largest cluster, so no cluster is paired with itself.
    cluster_counts = prefixes.groupBy("shingle", "root").count()
    shingle_stats = cluster_counts.groupBy("shingle").agg(
        max_by("root", "count").alias("largest"),
        count("*").alias("classes"),
        ceil(F.sum("count") / _LANE_HOLDERS).alias("lanes"),
    )
    shingle_stats = materialize(shingle_stats.filter("classes > 1").drop("classes"))
    postings = materialize(
        lookup_join(prefixes, shingle_stats, "shingle", how="inner", spread_by="node")
    )
    max_size = greatest("a.size", "b.size")
    positional_filter = max_size - least(
        "a.remaining", "b.remaining"
    ) <= config.max_edits(max_size)
    join_condition = expr(
        "a.shingle = b.shingle AND a.lane = b.lane AND (b.root = b.largest OR a.root < b.root)"
    )
    replicated = postings.filter("root != largest").withColumn(
        "lane", expr("explode(sequence(0, lanes - 1))")
    )
    salted = postings.withColumn("lane", expr("pmod(xxhash64(node), lanes)"))
    pairs = replicated.alias("a").join(
        salted.alias("b"), join_condition & positional_filter
    )
    canonical_pairs = pairs.selectExpr(
        "greatest(a.node, b.node) AS node", "least(a.node, b.node) AS partner"
    )

    with_buckets = _join_pair_column(
        materialize(canonical_pairs.distinct()), candidate_nodes.drop("root"), "buckets"
    )
    return with_buckets.filter(arrays_overlap("buckets", "partner_buckets")).select(
        "node", "partner"
    )


def _rarest_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each text's `max_edits` + 1 rarest shingles, omitting those that occur in no other text.

    `remaining` counts the text's shingles from that one on, rarest first, which bounds a pair's overlap.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            hashes, offsets = order_minhash.hash_shingles(
                chunk["text"], config.shingle_words
            )
            rows = (
                chunk.select(["node", "root"])
                .append_column("size", pa.array(np.diff(offsets)))
                .take(offsets_to_group_ids(offsets))
            )
            yield rows.append_column(
                "shingle",
                pa.array(
                    order_minhash.hash_with_occurrence_index(hashes, offsets).view(
                        np.int64
                    )
                ),
            )

    shingles = texts.mapInArrow(
        explode_shingles, "node long, root long, size long, shingle long"
    )
    doc_frequencies = materialize(
        shingles.groupBy("shingle").count().filter("count > 1")
    )
    most_common_first = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    shared_shingles = lookup_join(
        shingles, doc_frequencies, "shingle", how="inner", spread_by="node"
    )
    ranked = shared_shingles.withColumn(
        "remaining", row_number().over(most_common_first)
    ).drop("count")
    return materialize(
        ranked.filter(col("size") - col("remaining") <= config.max_edits(col("size")))
    )


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the (`node`, `partner`) pairs whose texts meet the edit similarity threshold."""

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        max_edits = int(config.max_edits(max(len(left), len(right))))
        # Each shingle missing from the other text needs an edit, which prunes most false positives cheaply.
        sorted_right = np.sort(right)
        num_missing = np.count_nonzero(
            sorted_right.take(np.searchsorted(sorted_right, left), mode="clip") != left
        )
        return num_missing <= max_edits and within_edit_distance(left, right, max_edits)

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            shingles_by_side = (
                order_minhash.hash_shingles(chunk[name], config.shingle_words)
                for name in ("text", "partner_text")
            )
            match_flags = map(
                is_similar,
                *(
                    np.split(hashes, offsets[1:-1])
                    for hashes, offsets in shingles_by_side
                ),
            )
            yield chunk.select(["node", "partner"]).filter(
                np.fromiter(match_flags, bool)
            )

    return _join_pair_column(
        repartition_if_small(materialize(pairs)), texts, "text"
    ).mapInArrow(verify_pairs, "node long, partner long")


def _join_pair_column(
    pairs: DataFrame, node_lookup: DataFrame, column: str
) -> DataFrame:
    """Join `column` from `node_lookup` onto both nodes of each pair, prefixing the second with `partner_`."""
    partner_lookup = node_lookup.select(
        col("node").alias("partner"), col(column).alias(f"partner_{column}")
    )
    with_node_column = lookup_join(
        pairs, node_lookup, "node", how="inner", spread_by="partner"
    )
    return lookup_join(
        with_node_column,
        partner_lookup,
        "partner",
        how="inner",
        keys_like=pairs,
        spread_by="node",
    )


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
