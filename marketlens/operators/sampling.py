"""Deterministic random ordering, splitting and sampling that depend only on the data and the seed.

Random draws are hashes of a row's key, so they are stable across repartitioning and task retries.
Any number of duplicate rows is supported: duplicates are counted, and each copy gets its own index.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from marketlens.functions.expressions import aggregate, derive, double_literal
from marketlens.operators.ordering import BLOCK, running_totals_by_block
from marketlens.operators.quantiles import order_statistics
from marketlens.operators.sizing import estimate_partition_count
from marketlens.session import shuffle_partitions

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5

COPIES, COPY = "_copies", "_copy"

_COPIES_PER_CHUNK = 10_000


def random_bits(seed: int, salt: str, *columns: str) -> str:
    """Return SQL that hashes the columns to a random 64-bit integer. Different salts give independent draws."""
    return f"xxhash64({seed}L, '{salt}', {', '.join(columns)})"


def uniform(seed: int, salt: str, *columns: str) -> str:
    """Return SQL for a uniform draw in [0, 1)."""
    return f"(shiftrightunsigned({random_bits(seed, salt, *columns)}, 11) / {2**53}D)"


def standard_normal(seed: int, *columns: str) -> str:
    """Return SQL for a standard normal draw, using the Box-Muller transform."""
    radius = uniform(seed, "radius", *columns)
    angle = uniform(seed, "angle", *columns)
    return f"(sqrt(-2 * ln(1 - {radius})) * cos(2 * pi() * {angle}))"


def repeat_rows(counts_df: DataFrame) -> DataFrame:
    """Repeat each row `COPIES` times, adding a zero-based `COPY` index.

    Rows with very large counts are exploded in chunks across many tasks to avoid skew.
    """
    first_chunks_df = derive(counts_df.filter(f"{COPIES} > 0"), _first="0L")
    later_chunks_df = derive(
        counts_df.filter(f"{COPIES} > {_COPIES_PER_CHUNK}"),
        _first=f"explode(sequence({_COPIES_PER_CHUNK}L, {COPIES} - 1, {_COPIES_PER_CHUNK}L))",
    ).repartition(
        shuffle_partitions(counts_df.sparkSession), "_first", *counts_df.columns
    )
    copy_index_expr = (
        f"explode(sequence(_first, least(_first + {_COPIES_PER_CHUNK}, {COPIES}) - 1))"
    )
    return derive(
        first_chunks_df.unionByName(later_chunks_df), **{COPY: copy_index_expr}
    ).drop(COPIES, "_first")


def count_copies(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in `COPIES`."""
    return aggregate(df, *df.columns, **{COPIES: "count(*)"})


def with_random_draws(
    counts_df: DataFrame, key_cols: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Repeat each row `COPIES` times and add an independent uniform `draw` to each copy.

    `key_cols` must uniquely identify the rows of `counts_df`.
    """
    return derive(
        repeat_rows(counts_df), draw=uniform(seed, "order", *key_cols, COPY)
    ).drop(COPY)


def random_sample(df: DataFrame, sample_size: int) -> DataFrame:
    """Return a uniform sample: the `sample_size` rows with the lowest `draw`, or all rows if there are fewer."""
    # Pre-filter unlikely candidates to keep the final merge small. With this margin, the probability
    # of keeping too few rows is below 1e-30.
    candidates_df = df.filter(f"draw < {(2 * sample_size + 200) / max(df.count(), 1)}D")
    return candidates_df.orderBy("draw").limit(sample_size)


def with_random_positions(df: DataFrame, num_rows: int, max_draw: float) -> DataFrame:
    """Add a 1-based `position` column that numbers the rows in `draw` order."""
    # Draws are uniform, so equal-width ranges give evenly sized blocks.
    num_blocks = estimate_partition_count(df.sparkSession, num_rows)
    blocks_df = derive(
        df,
        **{BLOCK: f"least(int(draw / {max_draw}D * {num_blocks}), {num_blocks - 1})"},
    )
    return running_totals_by_block(
        blocks_df, num_blocks, [], ["draw"], position="1"
    ).drop("position_total")


def assign_fold(position: str, num_folds: int) -> str:
    """Return SQL that assigns 1-based positions round-robin to folds numbered from 1."""
    return f"int(({position} - 1) % {num_folds} + 1)"


def stratified_split(
    df: DataFrame, label: str, test_fraction: float = TEST_SHARE, num_folds: int = FOLDS
) -> DataFrame:
    """Add `split` and `fold` columns, exactly stratified by `label`.

    In each class, `test_fraction` of the rows, rounded up, are 'test' and have a null fold. The 'train' rows form
    folds of the same sizes as with `assign_fold`. Only the `draw` cutoffs are computed; no rows are shuffled.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}"
        )

    def get_split_boundaries(size: int) -> list[int]:
        """Return the start positions of each fold after the first and of the test set, omitting any out of range."""
        # Use exact arithmetic, because in binary 15 * 0.2 is slightly greater than 3.
        fold_size, remainder = divmod(
            size - math.ceil(size * Fraction(str(test_fraction))), num_folds
        )
        starts = (
            fold * fold_size + min(fold, remainder) for fold in range(1, num_folds + 1)
        )
        return [start for start in starts if start < size]

    cutoff_indicators = (
        f"int({label} = {series.group} AND draw >= {double_literal(cutoff)})"
        for series, cutoffs in order_statistics(
            df, ["draw"], get_split_boundaries, by=label
        ).items()
        for cutoff in cutoffs.values
    )
    folds_df = derive(
        df, fold=f"nullif({' + '.join(['1', *cutoff_indicators])}, {num_folds + 1})"
    )
    return derive(folds_df, split="if(fold IS NULL, 'test', 'train')")
