"""Run ad hoc SQL queries against the marketplace tables."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.analytics.master import PART_DEPENDENCIES
from marketlens.functions.times import days_between
from marketlens.plans.inputs import MASTER_TABLE, load_master
from marketlens.sources.schemas import RAW_TABLES, TABLES
from marketlens.sources.storage import exists, find_version
from marketlens.sources.tables import read_table, table_path

# Short aliases, registered as temp views alongside the full table names.
TABLE_ALIASES = {
    "market_orders": "orders",
    "market_customers": "customers",
    "order_items": "items",
    "order_payments": "payments",
    "order_reviews": "reviews",
}

_JULIAN_DAY_OF_1970 = 2440587.5
# Maps each supported `strftime` format code to its (start, length) in yyyy-MM-dd HH:mm:ss.
_TIME_FIELDS = {
    "%Y": (1, 4),
    "%m": (6, 2),
    "%d": (9, 2),
    "%H": (12, 2),
    "%M": (15, 2),
    "%S": (18, 2),
}


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the tables in `data_dir` and the `master_orders` view.

    Also registers `julianday` and `strftime` so that SQLite queries run unchanged.
    """
    existing_tables = [
        name for name in TABLES if exists(spark, table_path(data_dir, name))
    ]
    for name in existing_tables:
        for view in {name, TABLE_ALIASES.get(name, name)}:
            read_table(spark, data_dir, name).createOrReplaceTempView(view)
    if RAW_TABLES.keys() <= set(existing_tables) or find_version(
        spark, f"{data_dir}/{MASTER_TABLE}"
    ):
        load_master(spark, data_dir, *PART_DEPENDENCIES).createOrReplaceTempView(
            MASTER_TABLE
        )
    _define_time_functions(spark)
    return spark.sql(statement)


def _define_time_functions(spark: SparkSession) -> None:
    timestamp_expr = "try_cast(moment AS timestamp_ntz)"
    epoch_days_expr = days_between("TIMESTAMP_NTZ '1970-01-01'", timestamp_expr)
    format_expr = "pattern"
    for format_code, (start, length) in _TIME_FIELDS.items():
        format_expr = f"replace({format_expr}, '{format_code}', substr(string({timestamp_expr}), {start}, {length}))"
    ddl_prefix = "CREATE OR REPLACE TEMPORARY FUNCTION"
    spark.sql(
        f"{ddl_prefix} julianday(moment string) RETURNS double RETURN {epoch_days_expr} + {_JULIAN_DAY_OF_1970}D"
    )
    spark.sql(
        f"{ddl_prefix} strftime(pattern string, moment string) RETURNS string RETURN {format_expr}"
    )
