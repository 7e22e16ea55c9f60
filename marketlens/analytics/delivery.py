"""Impact of delivery time and delay on review scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from marketlens.analytics.master import filter_reviewed
from marketlens.functions.expressions import (
    aggregate,
    derive,
    project,
    string_array,
    unpivot_numeric,
)
from marketlens.functions.measures import (
    IS_NEGATIVE,
    ROUNDED_AVG_REVIEW,
    mean_days,
    percent,
)
from marketlens.operators.quantiles import exact_quantiles
from marketlens.operators.sizing import broadcast_if_small
from marketlens.sources.storage import materialize
from marketlens.sources.tables import create_small_table

QUARTILES = (0.25, 0.5, 0.75)

# Maps each bucket label to its inclusive upper bound on the delay, in days.
LATENESS_BUCKETS = {
    "10+ days early": -10,
    "5-10 days early": -5,
    "0-5 days early": 0,
    "0-5 days late": 5,
    "5-10 days late": 10,
    "10+ days late": None,
}

_HAS_DELIVERY_DATES = (
    "delivery_time_days IS NOT NULL AND delivery_delta_days IS NOT NULL"
)


def delivery_by_score(master: DataFrame) -> DataFrame:
    """Compute delivery time, delay and late rate per review score, for all rows and for those with complete dates."""

    def mean_with_complete_dates(days_col: str) -> str:
        return mean_days(f"if({_HAS_DELIVERY_DATES}, {days_col}, NULL)")

    return aggregate(
        filter_reviewed(master),
        "review_score",
        order_count="count(*)",
        avg_delivery_days=f"round({mean_days('delivery_time_days')}, 1)",
        avg_delta_days=f"round({mean_days('delivery_delta_days')}, 1)",
        pct_late=f"round({percent('is_late = 1')}, 1)",
        dated_count=f"count_if({_HAS_DELIVERY_DATES})",
        dated_avg_delivery=f"round({mean_with_complete_dates('delivery_time_days')}, 2)",
        dated_avg_delta=f"round({mean_with_complete_dates('delivery_delta_days')}, 2)",
        dated_late_share=f"round(avg(is_late) FILTER (WHERE {_HAS_DELIVERY_DATES}), 2)",
    )


def box_plot_stats(master: DataFrame) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of delivery time and delay per review score."""
    metrics = ("delivery_time_days", "delivery_delta_days")
    join_keys = ["review_score", "metric"]
    durations = materialize(
        filter_reviewed(master).select("review_score", *metrics)
    ).filter(_HAS_DELIVERY_DATES)
    unpivoted = unpivot_numeric(durations, metrics, "metric", kept=["review_score"])
    quartiles = exact_quantiles(durations, metrics, QUARTILES, by="review_score")
    quartiles_df = create_small_table(
        master.sparkSession,
        [
            (score, metric, stats.size, *stats.values)
            for (metric, score), stats in quartiles.items()
        ],
        "review_score int, metric string, row_count bigint, q1 double, median double, q3 double",
    )
    is_inlier = "value BETWEEN q1 - 1.5D * (q3 - q1) AND q3 + 1.5D * (q3 - q1)"
    return aggregate(
        unpivoted.join(broadcast(quartiles_df), join_keys),
        *quartiles_df.columns,
        whisker_low=f"min(if({is_inlier}, value, NULL))",
        whisker_high=f"max(if({is_inlier}, value, NULL))",
        outliers=f"count_if(NOT ({is_inlier}))",
    )


def lateness_buckets(master: DataFrame) -> DataFrame:
    """Compute the average review score and negative review rate per lateness bucket."""
    when_clauses = " ".join(
        f"WHEN delivery_delta_days {'IS NOT NULL' if upper_bound is None else f'<= {upper_bound}'} THEN {bucket_order}"
        for bucket_order, upper_bound in enumerate(LATENESS_BUCKETS.values(), start=1)
    )
    bucketed = derive(
        filter_reviewed(master).filter("delivery_delta_days IS NOT NULL"),
        bucket_order=f"CASE {when_clauses} END",
    )
    return aggregate(
        bucketed,
        f"element_at({string_array(LATENESS_BUCKETS)}, bucket_order) AS delivery_bucket",
        "bucket_order",
        orders="count(*)",
        avg_review=ROUNDED_AVG_REVIEW,
        pct_negative=f"round({percent(IS_NEGATIVE)}, 1)",
    )


def late_alerts(
    orders: DataFrame, reviews: DataFrame, grace_days: int = 5
) -> DataFrame:
    """Return orders delayed beyond the grace period, flagging whether an alert would have preceded any review."""
    first_reviews = aggregate(
        reviews, "order_id", first_review_at="min(review_answer_timestamp)"
    )
    late_orders = project(
        orders.filter(f"delivery_delta_days > {grace_days}"),
        "order_id",
        "customer_id",
        "delivery_delta_days",
        alert_at=f"order_estimated_delivery_date + INTERVAL {grace_days} DAYS",
    )
    return derive(
        late_orders.join(broadcast_if_small(first_reviews), "order_id", "left"),
        before_review="coalesce(first_review_at > alert_at, true)",
    )
