"""Business definitions and aggregate measures shared across reports.

Ratios are computed as a single division of two exact totals, so rounding ties resolve the same
way regardless of partitioning.
"""

from marketlens.functions.times import SECONDS_PER_DAY, days_to_seconds

IS_DELIVERED = "order_status = 'delivered'"
IS_SCORED = "review_score IS NOT NULL"
IS_NEGATIVE = "review_score <= 2"

ROUNDED_REVENUE = "round(sum(total_price), 2)"
# The inner round removes floating-point summation error that could change how an exact half cent rounds.
ROUNDED_AVG_ORDER_VALUE = "round(round(avg(total_price), 9), 2)"
ROUNDED_AVG_REVIEW = "round(avg(review_score), 2)"


def percent(condition: str, row_filter: str = "true") -> str:
    """Compute the percentage of rows matching `row_filter` that meet `condition`; null if the filter matches none.

    Rows where `condition` is null still count in the denominator.
    """
    return f"try_divide(100D * count_if(({condition}) AND ({row_filter})), count_if({row_filter}))"


def mean_days(days: str) -> str:
    """Compute the mean of a duration in fractional days, ignoring nulls."""
    return (
        f"try_divide(sum({days_to_seconds(days)}), {SECONDS_PER_DAY}D * count({days}))"
    )


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Compute a ratio, defaulting to 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"
