"""Test near-duplicate clustering against brute-force pairwise alignment."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import alignment, jobs, near_dedup, order_minhash
from marketlens.llm.components import connected_components
from marketlens.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from marketlens.sources.tables import create_small_table
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    write_tables,
    documents,
    tokenize_normalized,
    generate_words,
    read_sample_rows,
)


def edit_distance(source, target):
    offsets = dp_row = np.arange(len(target) + 1)
    for token in source:
        costs = np.append(
            dp_row[0] + 1,
            np.minimum(dp_row[1:] + 1, dp_row[:-1] + (np.asarray(target) != token)),
        )
        dp_row = np.minimum.accumulate(costs - offsets) + offsets
    return dp_row[-1]


def apply_random_edits(words, num_edits, seed):
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_words(
            rng.random(), rng.randrange(2)
        )
    return words


def cluster_by_brute_force(rows):
    shingles = {}
    for doc_id, text in rows:
        words = tokenize_normalized(text)
        shingles[doc_id] = np.array(
            [hash(tuple(words[pos : pos + 5])) for pos in range(max(len(words) - 4, 1))]
        )
    shingle_sets = {doc_id: set(hashes.tolist()) for doc_id, hashes in shingles.items()}
    roots = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        max_distance = max(len(shingles[a]), len(shingles[b])) // 5
        if (
            roots[a] != roots[b]
            and len(shingle_sets[a] - shingle_sets[b]) <= max_distance
            and edit_distance(shingles[a], shingles[b]) <= max_distance
        ):
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return roots


def test_banded_alignment_matches_full_edit_distance(monkeypatch):
    monkeypatch.setattr(alignment, "_COLUMNS_AT_ONCE", 7)
    monkeypatch.setattr(alignment, "_FIRST_BAND", 2)
    rng = random.Random(5)
    for seed in range(400):
        words = generate_words(
            seed, rng.randrange(41, 120), vocabulary=rng.choice([2, 4, 500])
        )
        edited_words = apply_random_edits(
            words[rng.randrange(3) :], rng.randrange(38), seed
        )
        source, target = (
            np.array([hash(word) for word in tokens])
            for tokens in (words, edited_words)
        )
        distance = int(edit_distance(source, target))
        for max_distance in {0, max(distance - 1, 0), distance, distance + 9}:
            assert alignment.within_edit_distance(source, target, max_distance) == (
                distance <= max_distance
            )


def test_sketches_are_sensitive_to_order_and_repetition():
    words = generate_words("base", 600)
    repeated_block = generate_words("chorus", 60)
    reordered = [
        word for start in range(500, -1, -100) for word in words[start : start + 100]
    ]
    texts = [
        " ".join(tokens)
        for tokens in (
            words,
            apply_random_edits(words, 6, 0),
            reordered,
            repeated_block * 2,
            repeated_block * 8,
        )
    ]
    hashes, bounds = order_minhash.hash_shingles(pa.array(texts), 5)
    sketches = order_minhash.sketches(
        order_minhash.hash_with_occurrence_index(hashes, bounds), bounds, 400, 3
    )
    assert (sketches[0] == sketches[1]).mean() > 0.65
    assert (sketches[0] == sketches[2]).mean() < 0.1
    assert (sketches[3] == sketches[4]).mean() < 0.1


@pytest.mark.parametrize("block_links", [10, 1000])
def test_connected_components_on_shuffled_chain_and_star_graphs(spark, block_links):
    chain = random.Random(6).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (7, 7),
        (chain[1], chain[0]),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 300), 500]
    ]
    components_df = connected_components(
        create_small_table(spark, edges, "a long, b long"), block_links
    )
    assert_same_rows(components_df.collect(), expected)


def test_job_matches_brute_force_clustering(spark, tiny_dir):
    actual = jobs.near_duplicate_classes(spark, tiny_dir).collect()
    expected = cluster_by_brute_force(read_sample_rows(spark, tiny_dir))
    cluster_sizes = {
        root: list(expected.values()).count(root) for root in expected.values()
    }
    assert max(cluster_sizes.values()) > 1
    assert_same_rows(
        actual,
        [
            (doc_id, root, cluster_sizes[root], doc_id == root)
            for doc_id, root in expected.items()
        ],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("lane_holders", [3, 10_000])
def test_finds_all_near_duplicates_in_skewed_buckets(spark, monkeypatch, lane_holders):
    monkeypatch.setattr(near_dedup, "_LANE_HOLDERS", lane_holders)
    original = generate_words("original", 120)
    shared_prefix = generate_words("passage", 100)
    revisions = [generate_words("drift", 150)]
    for step in range(25):
        revisions.append(apply_random_edits(revisions[-1], 6, step))
    texts = [
        *(apply_random_edits(original, 2 + seed % 9, seed) for seed in range(200)),
        *(
            shared_prefix + generate_words(f"own{seed}", 15 + seed % 40)
            for seed in range(150)
        ),
        *revisions,
        original[60:] + original[:60],
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    actual = {
        row.doc_id: row.class_id
        for row in cluster_near_duplicates(documents(spark, rows)).collect()
    }
    assert actual == cluster_by_brute_force(rows)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    long_doc = generate_words("long", 40_000)
    duplicates = [
        (1, " ".join(long_doc)),
        (2, ", ".join(apply_random_edits(long_doc, 500, 0)).upper()),
        (None, " ".join(long_doc)),
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS + duplicates)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = {row for row in EDGE_CASE_ROWS if tokenize_normalized(row[1])} | {
        (9001, None),
        duplicates[0],
    }
    assert_same_rows([row[:2] for row in deduped_df.collect()], expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        jobs.near_duplicate_classes(
            spark, write_tables(tmp_path, documents=documents(spark, []))
        ).collect()
        == []
    )
