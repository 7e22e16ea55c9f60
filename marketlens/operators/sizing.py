"""Size-based heuristics for broadcasting and partitioning."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

_MIN_TASK_BYTES = 128 * 2**10
_MAX_REPARTITION_BYTES = 2**30
_MIN_PARTITION_ROWS = 10_000
_MAX_PARTITION_ROWS = 1_000_000


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's sources in bytes. Sources of unknown size count as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total size of the DataFrame's sources is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return input_bytes(df) <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame passes the size check."""
    return broadcast(df) if is_broadcastable(df) else df


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input of a few small files so that expensive per-row work does not leave cores idle.

    Large inputs are returned unchanged, since their scans already have enough tasks.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    if (
        size_bytes > _MAX_REPARTITION_BYTES
        or num_partitions < 2
        or num_partitions < 2 * len(df.inputFiles())
    ):
        return df
    return df.repartition(num_partitions, *keys)


def estimate_partition_count(
    spark: SparkSession, num_rows: int, num_cores: int | None = None
) -> int:
    """Return a partition count for `num_rows`: one per core, unless partitions would be too small or too large."""
    num_cores = num_cores or spark.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(num_rows / _MAX_PARTITION_ROWS),
        min(num_cores, num_rows // _MIN_PARTITION_ROWS),
    )
