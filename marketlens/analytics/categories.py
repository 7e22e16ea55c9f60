"""Revenue and review metrics by product category. Each order is fully attributed to its primary product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from marketlens.analytics.master import filter_delivered, filter_reviewed
from marketlens.functions.expressions import aggregate, project
from marketlens.functions.measures import ROUNDED_REVENUE, ROUNDED_AVG_REVIEW
from marketlens.operators.ordering import with_row_number, top_n


def top_source_categories(master: DataFrame, count: int = 10) -> DataFrame:
    """Return the top untranslated categories by revenue from delivered orders."""
    categories = aggregate(
        filter_delivered(master).filter("product_category_name IS NOT NULL"),
        "product_category_name",
        orders="count(*)",
        revenue=ROUNDED_REVENUE,
        avg_review=ROUNDED_AVG_REVIEW,
    )
    return top_n(
        categories, [desc("revenue"), "product_category_name"], count, "revenue_rank"
    )


def category_stats(master: DataFrame) -> DataFrame:
    """Aggregate reviewed orders by English category and rank by revenue rounded to two decimals."""
    sort_keys = [F.round("revenue", 2).desc(), "product_category"]
    return with_row_number(
        _aggregate_reviewed_categories(master), sort_keys, "place"
    ).selectExpr(
        "product_category",
        "int(place) AS revenue_rank",
        "orders",
        "revenue",
        "avg_review",
        "avg_price",
    )


def lowest_rated_categories(
    master: DataFrame, count: int = 10, min_orders: int = 50
) -> DataFrame:
    """Return the lowest-rated categories with at least `min_orders` reviews, banded red, orange or green."""
    rated = project(
        _aggregate_reviewed_categories(master).filter(f"orders >= {min_orders}"),
        "product_category",
        "orders",
        "avg_review",
        band="CASE WHEN avg_review < 3.5 THEN 'red' WHEN avg_review < 4 THEN 'orange' ELSE 'green' END",
    )
    return top_n(rated, ["avg_review", "product_category"], count, "worst_rank")


def _aggregate_reviewed_categories(master: DataFrame) -> DataFrame:
    # Filter on the source name to allow predicate pushdown; the English name is null only when the source name is.
    return aggregate(
        filter_reviewed(master).filter("product_category_name IS NOT NULL"),
        "product_category",
        orders="count(*)",
        revenue="sum(total_price)",
        avg_review="avg(review_score)",
        avg_price="avg(total_price)",
    )
