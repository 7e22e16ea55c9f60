"""Tests that the generic operators return exact results and distribute hot keys across partitions."""

import gc
import itertools
import math
import tracemalloc
import weakref
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from marketlens.operators import sampling
from marketlens.operators.joins import fan_out_join, find_hot_keys, lookup_join
from marketlens.operators.matrices import PairCounts, sum_over_blocks
from marketlens.operators.ordering import running_totals, top_n_per_group
from marketlens.operators.quantiles import exact_quantiles
from marketlens.operators.sizing import is_broadcastable
from marketlens.sources.storage import materialize
from marketlens.sources.tables import create_small_table
from tests.compare import assert_same_rows
from tests.conftest import session_settings


@pytest.fixture(autouse=True)
def many_partitions(spark, as_if_large):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    return spark.range(12_000, numPartitions=40).selectExpr(key_expr, "id")


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_hot_key_salt_count_scales_with_frequency(skewed):
    assert find_hot_keys(
        skewed.selectExpr("if(id % 30 = 1, -1, key) AS key"), "key"
    ) == {7: 32, -1: 4}
    assert find_hot_keys(skewed, "id") == {}


def test_null_keys_are_distributed_even_if_absent_from_sampled_table(spark, skewed):
    lookup_df = spark.range(400).selectExpr("id AS key", "id AS found")
    assert (
        max_partition_fraction(
            lookup_join(
                skewed.where("NOT key <=> 7"), lookup_df, "key", keys_like=lookup_df
            )
        )
        < 0.2
    )


def test_broadcast_requires_known_small_size(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert is_broadcastable(spark.range(1000))
        assert not is_broadcastable(spark.range(10**9).where("id = 1"))
        assert not is_broadcastable(
            spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "id int")
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_is_exact_and_balanced(spark, skewed, how):
    lookup_df = spark.range(400).selectExpr("id AS key", "id * 2 AS found")
    joined_df = lookup_join(skewed, lookup_df, "key", how=how)
    assert_same_rows(joined_df.collect(), skewed.join(lookup_df, "key", how).collect())
    assert max_partition_fraction(joined_df) < 0.2


def test_fan_out_join_is_exact_and_balanced(spark, skewed):
    keys_df = spark.range(600).selectExpr("id AS key")
    joined_df = fan_out_join(keys_df, skewed, "key")
    assert_same_rows(joined_df.collect(), keys_df.join(skewed, "key", "left").collect())
    assert max_partition_fraction(joined_df) < 0.2


def test_running_totals_match_window_function_and_are_balanced(skewed):
    df = skewed.dropna()
    totals_df = running_totals(df, ["key"], [desc("id")], amount="id % 11")
    expected_df = df.selectExpr(
        "*",
        "sum(id % 11) OVER (PARTITION BY key ORDER BY id DESC)",
        "sum(id % 11) OVER (PARTITION BY key)",
    )
    assert_same_rows(
        totals_df.select("key", "id", "amount", "amount_total").collect(),
        expected_df.collect(),
    )
    assert max_partition_fraction(totals_df) < 0.3


def test_top_n_per_group_limits_before_shuffle(skewed, capsys):
    top_n_per_group(skewed, ["key"], ["id"], 3, "place").explain()
    assert "Partial" in capsys.readouterr().out


def test_quantiles_are_exact_for_edge_case_distributions(spark):
    rng = np.random.default_rng(1)
    distributions = {
        "smooth": rng.normal(size=30_001),
        "heavy_ties": np.where(rng.random(9000) < 0.4, 3.0, rng.lognormal(size=9000)),
        "one_cell": np.append(1e9 + rng.random(5000) * 1e-3, 1e9 + 1e5),
        "huge_range": np.array(
            [-1e308, -1e-300, 0.0, 1e-300, 2e-300, 3e-300, 1e-5, 1e300]
        ),
        "single": np.array([4.5]),
    }
    weights = [rng.integers(1, 4, len(values)) for values in distributions.values()]
    rows = [
        (group, value, weight)
        for group, values in enumerate(distributions.values())
        for value, weight in [
            *zip(values.tolist(), weights[group].tolist(), strict=True),
            (None, 9),
        ]
    ]
    df = create_small_table(
        spark, [*rows, (-1, None, 1)], "kind int, amount double, times int"
    )
    probabilities = [0, 0.05, 0.25, 0.5, 0.95, 1]
    quantiles = exact_quantiles(
        df, ["amount"], probabilities, by="kind", weight="times"
    )
    assert len(quantiles) == len(distributions)
    for group, values in enumerate(distributions.values()):
        repeated = values.repeat(weights[group])
        assert quantiles["amount", group].size == len(repeated)
        np.testing.assert_allclose(
            quantiles["amount", group].values,
            np.quantile(repeated, probabilities),
            rtol=1e-15,
        )


def test_split_is_exact_deterministic_and_assigns_duplicates_independently(spark):
    df = spark.range(36_015).selectExpr(
        "if(id < 25000, 0, id) AS name", "int(id >= 36000) AS label"
    )

    def count_assignments(df, seed):
        split_df = sampling.stratified_split(
            sampling.with_random_draws(sampling.count_copies(df), ["name"], seed),
            "label",
        )
        return Counter(map(tuple, split_df.select("name", "label", "fold").collect()))

    assignments = count_assignments(df, 42)
    for label, size in ((0, 36_000), (1, 15)):
        fold_sizes = Counter(
            fold for _, row_label, fold in assignments.elements() if row_label == label
        )
        assert fold_sizes.pop(None) == math.ceil(size / 5)
        assert (
            sorted(fold_sizes) == [1, 2, 3, 4, 5]
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )
    assert assignments[0, 0, None] == pytest.approx(5000, abs=200)
    assert count_assignments(df, 43) != assignments
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert count_assignments(df.orderBy(desc("name")), 42) == assignments


@pytest.mark.parametrize(
    ("size", "test_share", "folds"),
    [
        (1, 0.2, [None]),
        (4, 0.2, [1, 2, 3, None]),
        (7, 0, [1, 1, 2, 2, 3, 4, 5]),
        (2, 1, [None, None]),
    ],
)
def test_split_handles_tiny_class(spark, size, test_share, folds):
    df = spark.range(size).selectExpr("0 AS label", "id / 10 AS draw")
    assert [
        row.fold for row in sampling.stratified_split(df, "label", test_share).collect()
    ] == folds


def test_positions_are_ordered_by_random_draw_across_blocks(spark):
    df = spark.range(45_000).selectExpr(
        f"0.8 * {sampling.uniform(1, 'test', 'id')} AS draw"
    )
    ranked = (
        sampling.with_random_positions(df, 45_000, 0.8).toPandas().sort_values("draw")
    )
    assert ranked.position.tolist() == list(range(1, 45_001))


def test_sample_is_uniform_and_noise_is_normal(spark):
    df = sampling.with_random_draws(sampling.count_copies(spark.range(50_000)), ["id"])
    sample_df = sampling.random_sample(df, 4000)
    ids, noise = np.array(
        sample_df.selectExpr("id", sampling.standard_normal(1, "draw")).collect()
    ).T
    assert len(set(ids)) == 4000
    assert np.histogram(ids, 5)[0] == pytest.approx([800] * 5, abs=100)
    assert (noise.mean(), noise.std()) == pytest.approx((0, 1), abs=0.06)
    assert sampling.random_sample(df.where("id < 30"), 4000).count() == 30


def test_block_sums_are_correct_with_multilevel_tree_aggregation(spark):
    blocks = spark.sparkContext.parallelize(
        [{"number": number} for number in range(50)], 20
    )
    sums = sum_over_blocks(
        blocks, lambda block: {block["number"] % 2: np.array([1, block["number"]])}
    )
    assert list(itertools.chain(sums[0], sums[1])) == [25, 600, 25, 625]


def test_pair_counts_are_finalised_from_exact_sum_of_all_blocks(spark):
    def count_pairs(block):
        counts = np.zeros((3, 3), complex)
        counts[block["number"] % 2, 1] = block["number"] + 2**33 * 1j
        return {
            "cells": PairCounts(counts, np.ndarray.tolist),
            "none": PairCounts(counts[:0], np.shape),
        }

    blocks = spark.sparkContext.parallelize(
        [{"number": number} for number in range(50)], 20
    )
    expected_counts = [[0, 600 + 25j * 2**33, 0], [0, 625 + 25j * 2**33, 0], [0, 0, 0]]
    assert sum_over_blocks(blocks, count_pairs) == {
        "cells": expected_counts,
        "none": (0, 3),
    }
