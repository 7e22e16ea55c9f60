"""Shared helpers for loading job inputs and resolving output folders."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from marketlens.analytics.master import build_master
from marketlens.features.catalogue import FEATURE_PARTS
from marketlens.features.inputs import ModelInputs
from marketlens.sources.storage import exists, find_version, new_output_path
from marketlens.sources.tables import TableFolder, read_table, table_path

log = logging.getLogger(__name__)

MASTER_TABLE = "master_orders"


def load_master(spark: SparkSession, data_dir: str, *parts: str) -> DataFrame:
    """Join orders to reviews and `parts`, falling back to the stored master table if there is no raw orders table."""
    if master_path := _find_stored_master(spark, data_dir):
        log.info("Reading the master table stored at %s", master_path)
        return spark.read.parquet(master_path)
    return build_master(TableFolder(spark, data_dir), ("reviews", *parts))


def load_orders(spark: SparkSession, data_dir: str, *parts: str) -> DataFrame:
    """Load one row per order with its durations and the requested master table `parts`, without reviews."""
    return build_master(TableFolder(spark, data_dir), parts)


def load_model_inputs(
    spark: SparkSession, data_dir: str, parts: Collection[str] = FEATURE_PARTS
) -> ModelInputs:
    """Load the model inputs from the same source as `load_master`."""
    if _find_stored_master(spark, data_dir):
        return ModelInputs.from_master(load_master(spark, data_dir))
    return ModelInputs.from_orders(
        load_orders(spark, data_dir, *parts),
        read_table(spark, data_dir, "order_reviews"),
    )


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> str:
    """Return `out_dir` if set, otherwise a new output path for the job under the shared folder."""
    output_folder = out_dir or new_output_path(spark, job_name)
    log.info("%s writes to %s", job_name, output_folder)
    return output_folder


def _find_stored_master(spark: SparkSession, data_dir: str) -> str | None:
    """Return the stored master table's path, or None; raw tables take precedence to avoid reading stale data."""
    has_raw_orders = exists(spark, table_path(data_dir, "market_orders"))
    return None if has_raw_orders else find_version(spark, f"{data_dir}/{MASTER_TABLE}")
