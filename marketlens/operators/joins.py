"""Skew-aware joins that broadcast only after a size check, and otherwise salt hot keys."""

import math
from collections import defaultdict
from collections.abc import Hashable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    grouping,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from marketlens.operators.sizing import input_bytes, is_broadcastable
from marketlens.session import shuffle_partitions
from marketlens.sources.storage import materialize

# Stable across task retries, and distributes even identical rows.
BY_INPUT_PARTITION = "spark_partition_id()"

_SALT = "_salt"
_SAMPLE_BYTES_PER_PARTITION = 256 * 2**10
# Any key beyond this limit holds under 0.1% of the rows and is left to AQE skew handling.
_MAX_HOT_KEYS = 1000
_MIN_HOT_KEY_ROWS = 100
# Maximum number of 64-bit words in the duplicate-key bitmap, regardless of table size.
_BITMAP_WORDS = 2**18


def find_hot_keys(df: DataFrame, key: str) -> dict[Hashable, int]:
    """Return the salt count for each key value that would fill over a quarter of an average shuffle partition.

    Hot keys are estimated from a sample. They affect only a join's partitioning, never its result.
    """
    counts_df = (
        _sample(df.select(key))
        .rollup(key)
        .agg(F.count("*").alias("size"), grouping(key).alias("is_total"))
    )
    frequent_df = counts_df.filter(f"size > {_MIN_HOT_KEY_ROWS}")
    top_counts = frequent_df.orderBy(desc("is_total"), desc("size")).take(
        _MAX_HOT_KEYS + 1
    )
    salts = {
        row[0]: _max_salts(df) * row.size / top_counts[0].size
        for row in top_counts[1:]
        if row[0] is not None
    }
    return {
        value: 2 ** math.ceil(math.log2(num_salts))
        for value, num_salts in salts.items()
        if num_salts > 1
    }


def sample_join_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return a DataFrame to reuse as `keys_like` across joins, so that a large table is sampled only once."""
    return df if is_broadcastable(df) else materialize(_sample(df.select(*keys)))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    how: str = "left",
    keys_like: DataFrame | None = None,
    spread_by: str = BY_INPUT_PARTITION,
) -> DataFrame:
    """Join `df`, whose join key may be skewed, to a lookup table with at most one row per key.

    Hot keys are salted using the `spread_by` expression, and the matching lookup row is replicated per salt.
    Null keys are always salted in shuffle joins that retain them. If given, `keys_like` is a cheaper
    DataFrame with the same hot keys, and is sampled instead of `df`.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    hot_keys = find_hot_keys(df if keys_like is None else keys_like, key)
    if not hot_keys and how in ("inner", "left_semi"):
        return df.join(lookup_df, key, how)
    salted_df = _salt_rows(df, key, hot_keys, expr(spread_by))
    return salted_df.join(
        _replicate_per_salt(lookup_df, key, hot_keys), [key, _SALT], how
    ).drop(_SALT)


def fan_out_join(df: DataFrame, details_df: DataFrame, key: str) -> DataFrame:
    """Left-join `df`, which has one row per key, to `details_df`, whose join key may be heavily skewed."""
    if is_broadcastable(details_df):
        return df.join(broadcast(details_df), key, "left")
    hot_keys = find_hot_keys(details_df, key)
    if not hot_keys:
        return df.join(details_df, key, "left")
    salted_df = _salt_rows(
        details_df, key, hot_keys, _input_split(details_df)
    ).withColumn("_matched", lit(True))
    joined_df = _replicate_per_salt(df, key, hot_keys).join(
        salted_df, [key, _SALT], "left"
    )
    # A hot key is known to have detail rows, so its unmatched replicas can be dropped.
    return joined_df.filter(
        col("_matched").isNotNull() | (_salt_count(key, hot_keys) == 1)
    ).drop(_SALT, "_matched")


def split_by_key_uniqueness(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split a materialized table into rows with unique keys and possible duplicates, shuffling only key hashes."""
    word = expr(f"pmod(_hash, {_BITMAP_WORDS})")
    bit = expr("shiftleft(1L, int(shiftrightunsigned(_hash, 58)))")
    hashed_df = df.withColumn("_hash", xxhash64(key))
    duplicate_hashes_df = hashed_df.groupBy("_hash").count().filter("count > 1")
    bitmap_df = materialize(
        duplicate_hashes_df.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits"))
    )
    flagged_df = hashed_df.join(broadcast(bitmap_df), word == col("_word"), "left")
    is_unique = coalesce("_bits", lit(0)).bitwiseAND(bit) == 0
    return flagged_df.filter(is_unique).select(df.columns), flagged_df.filter(
        ~is_unique
    ).select(df.columns)


def _sample(df: DataFrame) -> DataFrame:
    target_bytes = shuffle_partitions(df.sparkSession) * _SAMPLE_BYTES_PER_PARTITION
    return df.sample(
        fraction=min(1.0, max(target_bytes / max(input_bytes(df), 1), 1e-4)), seed=0
    )


def _input_split(df: DataFrame) -> Column:
    """Identify each row's input file split. Unlike the partition id, this does not block predicate pushdown."""
    if df._jdf.queryExecution().analyzed().metadataOutput().size() != 1:
        return expr(BY_INPUT_PARTITION)
    file_metadata = df.metadataColumn("_metadata")
    return F.hash(file_metadata["file_path"], file_metadata["file_block_start"])


def _max_salts(df: DataFrame) -> int:
    return 4 * shuffle_partitions(df.sparkSession)


def _salt_count(key: str, hot_keys: dict[Hashable, int]) -> Column:
    """Return each row's salt count. Counts are powers of two, so a few set lookups cover any number of hot keys."""
    keys_by_count = defaultdict(list)
    for value, count in hot_keys.items():
        keys_by_count[count].append(value)
    return coalesce(
        *(
            when(col(key).isin(values), count)
            for count, values in keys_by_count.items()
        ),
        lit(1),
    )


def _salt_rows(
    df: DataFrame, key: str, hot_keys: dict[Hashable, int], spread_by: Column
) -> DataFrame:
    num_salts = when(col(key).isNull(), _max_salts(df)).otherwise(
        _salt_count(key, hot_keys)
    )
    return df.withColumn(_SALT, pmod(F.hash(spread_by), num_salts))


def _replicate_per_salt(
    df: DataFrame, key: str, hot_keys: dict[Hashable, int]
) -> DataFrame:
    return df.withColumn(
        _SALT, explode(sequence(lit(0), _salt_count(key, hot_keys) - 1))
    )
