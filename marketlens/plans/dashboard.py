"""Jobs that compute the dashboard's datasets."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.analytics import dashboard
from marketlens.plans.inputs import load_master, load_orders, resolve_output_folder
from marketlens.sources.storage import publish


def dashboard_explorer_view(
    spark: SparkSession,
    data_dir: str,
    state: str = "SP",
    category: str = dashboard.ALL,
    date_from: str = "2023-02-01",
    date_to: str = "2024-06-30",
) -> DataFrame:
    """Return the data for all explorer page charts, filtered by state, category and date range."""
    product_part = "items" if category == dashboard.ALL else "translation"
    master_df = load_master(spark, data_dir, "customers", "payments", product_part)
    return dashboard.explorer_panels(
        dashboard.filter_orders(master_df, state, category, date_from, date_to)
    )


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the explorer's state, category and date filters."""
    return dashboard.filter_options(
        load_orders(spark, data_dir, "customers", "translation")
    )


def dashboard_monthly_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a pre-aggregated KPI cube by state, category and month, so the dashboard only needs lookups."""
    cube_df = dashboard.monthly_cube(
        load_master(spark, data_dir, "customers", "translation")
    )
    return publish(
        cube_df,
        f"{resolve_output_folder(spark, out_dir, 'dashboard_monthly_cube')}/dashboard_monthly_cube",
    )


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct customer counts for each combination of state and month."""
    return dashboard.unique_customer_cube(load_orders(spark, data_dir, "customers"))
