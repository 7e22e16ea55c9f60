"""Seller quality metrics over reviewed deliveries, attributed to each order's primary seller."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from marketlens.analytics.master import filter_reviewed
from marketlens.functions.expressions import aggregate, derive, project
from marketlens.functions.measures import (
    IS_NEGATIVE,
    ROUNDED_REVENUE,
    ROUNDED_AVG_REVIEW,
    mean_days,
    percent,
)
from marketlens.operators.ordering import running_totals, top_n_per_group
from marketlens.sources.storage import materialize

ACTIVE_SELLER_MIN_ORDERS = 10
QUALITY_THRESHOLD = 3.5

# Leaderboard sort metrics, mapped to whether a higher value is better.
HIGHER_IS_BETTER = {
    "avg_review": True,
    "orders": True,
    "revenue": True,
    "negative_pct": False,
    "avg_delivery": False,
}


def seller_performance(master: DataFrame) -> DataFrame:
    """Compute per-seller metrics, flagging active sellers and those below the quality threshold."""
    return _aggregate_by_seller(
        master,
        order_count="count(*)",
        avg_review="avg(review_score)",
        negative_count=f"count_if({IS_NEGATIVE})",
        avg_delivery=mean_days("delivery_time_days"),
        is_active=f"count(*) >= {ACTIVE_SELLER_MIN_ORDERS}",
        below_threshold=f"avg(review_score) < {QUALITY_THRESHOLD}",
    )


def worst_seller_share(
    master: DataFrame, thresholds: Sequence[int] = (0, ACTIVE_SELLER_MIN_ORDERS)
) -> DataFrame:
    """Compute the share of all negative reviews received by the lowest-rated decile of eligible sellers.

    Returns one row per threshold, the minimum order count for a seller to be eligible.
    """
    ranked_df = running_totals(
        seller_performance(master).select(
            "seller_id", "order_count", "avg_review", "negative_count"
        ),
        groups=[],
        order=["avg_review", "seller_id"],
        **{
            f"place_{min_orders}": f"int(order_count >= {min_orders})"
            for min_orders in thresholds
        },
    )

    def build_summary_expr(min_orders: int) -> str:
        is_eligible = f"order_count >= {min_orders}"
        is_worst = (
            f"{is_eligible} AND place_{min_orders} <= place_{min_orders}_total div 10"
        )
        return f"""named_struct('min_orders', {min_orders},
                                'eligible_sellers', count_if({is_eligible}),
                                'worst_sellers', count_if({is_worst}),
                                'worst_negatives', coalesce(sum(negative_count) FILTER (WHERE {is_worst}), 0),
                                'total_negatives', coalesce(sum(negative_count), 0))"""

    summary_df = aggregate(
        ranked_df, lines=f"array({', '.join(map(build_summary_expr, thresholds))})"
    ).selectExpr("inline(lines)")
    return derive(
        summary_df, share_pct="try_divide(100D * worst_negatives, total_negatives)"
    )


def leaderboard(
    master: DataFrame,
    min_orders: int = ACTIVE_SELLER_MIN_ORDERS,
    sort_by: Sequence[str] = tuple(HIGHER_IS_BETTER),
    limit: int = 10,
) -> DataFrame:
    """Return the top and bottom sellers for each sort metric, with their overall rank.

    The bottom board is a top-N in reverse sort order, which avoids ranking the sellers in between.
    """
    metrics = {
        "orders": "count(*)",
        "avg_review": ROUNDED_AVG_REVIEW,
        "negative_pct": f"round({percent(IS_NEGATIVE)}, 1)",
        "revenue": ROUNDED_REVENUE,
        "avg_delivery": f"round({mean_days('delivery_time_days')}, 2)",
    }
    sellers_df = materialize(
        _aggregate_by_seller(master, **metrics).filter(f"orders >= {min_orders}")
    )
    sort_key_pairs = ", ".join(
        f"'{column}', coalesce({'-' if HIGHER_IS_BETTER[column] else ''}double({column}), double('inf'))"
        for column in sort_by
    )
    candidates_df = derive(
        sellers_df.selectExpr(
            "*", f"stack({len(sort_by)}, {sort_key_pairs}) AS (sort_by, badness)"
        ),
        board="explode(array('top', 'bottom'))",
    )
    order_by = [
        expr("if(board = 'top', badness, -badness)"),
        expr("if(board = 'top', seller_id, NULL)"),
        desc("seller_id"),
    ]
    return project(
        top_n_per_group(candidates_df, ["sort_by", "board"], order_by, limit, "place"),
        "sort_by",
        "board",
        f"if(board = 'top', place, {sellers_df.count()}L + 1 - place) AS seller_rank",
        "seller_id",
        "left(seller_id, 12) || '...' AS seller_label",
        *metrics,
    )


def _aggregate_by_seller(master: DataFrame, **measures: str) -> DataFrame:
    return aggregate(
        filter_reviewed(master).filter("seller_id IS NOT NULL"), "seller_id", **measures
    )
