"""Jobs that ingest and profile the raw exports."""

import logging
from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketlens.analytics import profiling
from marketlens.plans.inputs import resolve_output_folder
from marketlens.session import run_concurrently
from marketlens.sources.csv_files import FileNames, load_raw_tables, read_raw_tables
from marketlens.sources.schemas import RAW_TABLES
from marketlens.sources.storage import materialize, publish
from marketlens.sources.tables import (
    TableFolder,
    Tables,
    read_table_as_stored,
    table_path,
)

log = logging.getLogger(__name__)


def raw_csv_profile(
    spark: SparkSession, raw_dir: str, file_names: FileNames = None
) -> DataFrame:
    """Load the nine CSV exports with their declared schemas and profile each column."""
    profile_df = materialize(
        profiling.content_profile(load_raw_tables(spark, raw_dir, file_names))
    )
    for (table, row_count), column_count in Counter(
        (row.table_name, row.row_count) for row in profile_df.collect()
    ).items():
        log.info("%s has %d rows and %d columns", table, row_count, column_count)
    return profile_df


def raw_csv_to_parquet(
    spark: SparkSession, raw_dir: str, data_dir: str, file_names: FileNames = None
) -> DataFrame:
    """Convert the nine CSV exports to Parquet tables in a new `data_dir` and return their column profile."""
    tables = read_raw_tables(spark, raw_dir, file_names)
    run_concurrently(
        spark,
        (
            partial(df.write.parquet, table_path(data_dir, name))
            for name, df in tables.items()
        ),
    )
    return profiling.column_profile(_read_stored_tables(spark, data_dir))


def raw_column_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile each raw column's stored type and nulls, and publish and log three sample rows per table."""
    tables = _read_stored_tables(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir, "raw_column_profile")
    for row in publish(
        profiling.example_rows(tables), f"{output_folder}/example_rows"
    ).collect():
        log.info("%s: %s", row.table_name, row.example)
    return profiling.column_profile(tables)


def schema_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check row counts, keys, missing dates and join fan-out of the raw tables before a build."""
    return profiling.exploration_report(TableFolder(spark, data_dir))


def _read_stored_tables(spark: SparkSession, data_dir: str) -> Tables:
    readers = (
        partial(read_table_as_stored, spark, data_dir, name) for name in RAW_TABLES
    )
    return dict(zip(RAW_TABLES, run_concurrently(spark, readers), strict=True))
