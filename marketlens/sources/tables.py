"""Parquet input tables. `<folder>/<name>.parquet` may be one file or a folder of files."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.sources.schemas import OPTIONAL_COLUMNS, TABLES, ddl

Tables = Mapping[str, DataFrame]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, omitting optional columns missing from its files."""
    missing_columns = set(OPTIONAL_COLUMNS.get(name, ()))
    if missing_columns:
        missing_columns -= set(read_table_as_stored(spark, data_dir, name).columns)
    columns = {
        column: dtype
        for column, dtype in TABLES[name].items()
        if column not in missing_columns
    }
    return spark.read.schema(ddl(columns)).parquet(table_path(data_dir, name))


def read_table_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files."""
    return spark.read.parquet(table_path(data_dir, name))


class TableFolder(dict[str, DataFrame]):
    """Mapping of table names to DataFrames. Tables load lazily, so only those accessed need to exist."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__()
        self._spark = spark
        self._data_dir = data_dir

    def __missing__(self, name: str) -> DataFrame:
        self[name] = read_table(self._spark, self._data_dir, name)
        return self[name]


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted constants, with exact size statistics for the optimiser."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
