"""Helpers for reading tables as streams and starting checkpointed streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketlens.sources.schemas import TABLES, ddl
from marketlens.sources.storage import exists
from marketlens.sources.tables import table_path

# Limits the micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 16 * 2**30

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's existing and new files as a stream with the declared schema."""
    if not exists(spark, table_path(data_dir, name)):
        raise FileNotFoundError(
            f"There is no table to stream at {table_path(data_dir, name)}"
        )
    reader = spark.readStream.schema(ddl(TABLES[name])).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    # By default, Spark skips late-arriving files more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    # Use a glob to support single-file tables; a plain path must be a directory.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def start(
    spark: SparkSession, writer: DataStreamWriter, location: str, interval: str | None
) -> StreamingQuery:
    """Start or resume the streaming query that writes to `location`.

    The query triggers every `interval`. Without one, it processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # These jobs accept arbitrarily late data, so state never expires and must be kept off-heap.
    default_conf = {_STATE_STORE: _ROCKSDB}
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and Spark's default of 200 is excessive in local mode.
        default_conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in default_conf if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, default_conf[key])
        return (
            writer.option("checkpointLocation", f"{location}/progress")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
