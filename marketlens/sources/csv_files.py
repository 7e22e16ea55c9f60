"""Read and write CSV: UTF-8 with a header, quotes escaped by doubling, literal backslashes, nulls as empty fields."""

import csv
import logging
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, from_csv, lit
from pyspark.sql.types import StringType, StructField, StructType

from marketlens.functions.expressions import aggregate, derive
from marketlens.functions.times import parse_timestamp
from marketlens.operators.sizing import input_bytes
from marketlens.session import run_concurrently
from marketlens.sources.schemas import (
    MASTER_COLUMNS,
    ORDER_TIMES,
    PRODUCT_MEASURES,
    RAW_TABLES,
    ddl,
)
from marketlens.sources.storage import current_version, exists, materialize, new_version

log = logging.getLogger(__name__)

FileNames = Mapping[str, str] | None

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_MALFORMED = "_malformed_record"
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    rows: DataFrame,
    output_dir: str,
    timestamp_format: str = TIME_FORMAT,
    compression: str = "none",
) -> None:
    """Write the rows as CSV to a new directory, one file per partition."""
    rows.write.options(
        **_DIALECT, emptyValue="", timestampNTZFormat=timestamp_format
    ).csv(output_dir, compression=compression)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    optional: Collection[str] = (),
    line_breaks: bool | None = None,
) -> DataFrame:
    """Parse a CSV file or directory once and materialize it, matching the declared columns to the header by name.

    Undeclared columns are dropped. Values that cannot be parsed as their declared type become null, and are
    counted and logged. A file with `line_breaks` in quoted fields is parsed by a single task; other files are
    splittable. If `line_breaks` is None, large files are checked with a quick parallel scan.
    """
    lines = spark.read.text(path, lineSep="\n")
    first_line = "".join(row.value for row in lines.take(1))
    header = next(csv.reader([first_line.removeprefix("\ufeff")]))
    missing = [name for name in columns if name not in header and name not in optional]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    schema = StructType.fromDDL(ddl(columns))
    fields = [
        schema[name] if name in columns else StructField(name, StringType())
        for name in [*header, _MALFORMED]
    ]
    # Set the line separator explicitly, as Spark's auto-detection rewrites line breaks in quoted fields.
    line_sep = "\r\n" if first_line.endswith("\r") else "\n"
    multiline = _may_be_multiline(lines) if line_breaks is None else line_breaks
    reader = spark.read.options(
        **_DIALECT, multiLine=multiline, lineSep=line_sep, enforceSchema=False
    )
    parsed = reader.schema(StructType(fields)).csv(
        path, columnNameOfCorruptRecord=_MALFORMED
    )
    materialized = materialize(
        parsed.select(*(name for name in columns if name in header), _MALFORMED)
    )
    _report_malformed(materialized, header, path)
    return materialized.drop(_MALFORMED)


def read_raw_tables(
    spark: SparkSession, raw_dir: str, file_names: FileNames = None
) -> dict[str, DataFrame]:
    """Read the nine raw exports, keyed by table name, leaving the order timestamps as strings.

    Each table is read from `<raw_dir>/<name>.csv` unless `file_names` maps it to another file or directory.
    """
    paths = {
        name: f"{raw_dir}/{(file_names or {}).get(name, f'{name}.csv')}"
        for name in RAW_TABLES
    }
    missing = [
        f"{name} ({path})" for name, path in paths.items() if not exists(spark, path)
    ]
    if missing:
        raise FileNotFoundError(f"Missing raw CSV sources: {', '.join(missing)}")
    readers = (
        partial(read_csv, spark, paths[name], RAW_TABLES[name], PRODUCT_MEASURES)
        for name in paths
    )
    return dict(zip(paths, run_concurrently(spark, readers), strict=True))


def load_raw_tables(
    spark: SparkSession, raw_dir: str, file_names: FileNames = None
) -> dict[str, DataFrame]:
    """Load the nine raw exports as typed DataFrames, with the order timestamps parsed."""
    tables = read_raw_tables(spark, raw_dir, file_names)
    return tables | {"market_orders": parse_order_times(tables["market_orders"])}


def parse_order_times(orders: DataFrame) -> DataFrame:
    """Parse any order timestamp columns that are still strings. Unparseable values become null."""
    string_columns = [
        name
        for name, data_type in orders.dtypes
        if name in ORDER_TIMES and data_type == "string"
    ]
    return derive(orders, **{name: parse_timestamp(name) for name in string_columns})


def export_master(master: DataFrame, location: str) -> str:
    """Replace the CSV export of the master table at `location` and return the new version's directory."""
    with new_version(master.sparkSession, location) as version_dir:
        write_csv(master, version_dir)
        return version_dir


def read_master_export(spark: SparkSession, location: str) -> DataFrame:
    """Read the current CSV export of the master table using its declared schema."""
    return read_csv(
        spark, current_version(spark, location), MASTER_COLUMNS, PRODUCT_MEASURES
    )


def _may_be_multiline(lines: DataFrame) -> bool:
    """Return True if any line ends inside a quoted field. Inputs too small to split return True without a scan."""
    split_bytes = (
        lines.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    quote_count = "octet_length(value) - octet_length(replace(value, '\"', ''))"
    return (
        input_bytes(lines) <= split_bytes
        or not lines.filter(f"({quote_count}) % 2 = 1").isEmpty()
    )


def _report_malformed(df: DataFrame, header: list[str], path: str) -> None:
    string_schema = ", ".join(f"field{index} string" for index in range(len(header)))
    raw = from_csv(btrim(_MALFORMED, lit("\r\n")), string_schema, {"escape": '"'})
    error_count_exprs = {
        name: f"count_if(`{name}` IS NULL AND raw.field{header.index(name)} IS NOT NULL)"
        for name, data_type in df.dtypes
        if data_type != "string"
    }
    malformed = df.filter(col(_MALFORMED).isNotNull()).withColumn("raw", raw)
    malformed_count, *error_counts = aggregate(
        malformed, _rows="count(*)", **error_count_exprs
    ).first()
    if malformed_count:
        errors_by_column = {
            name: count
            for name, count in zip(error_count_exprs, error_counts, strict=True)
            if count
        }
        log.warning(
            "%s has %d malformed rows; values read as null: %s",
            path,
            malformed_count,
            errors_by_column,
        )
