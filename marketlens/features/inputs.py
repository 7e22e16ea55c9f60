"""Labelled rows and their features, before any preprocessing is fitted on a training split."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame

from marketlens.analytics.master import filter_delivered, filter_reviewed
from marketlens.features.catalogue import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    UNKNOWN,
)
from marketlens.features.seller_history import (
    REVIEW_COUNT_EXPRS,
    REVIEW_COUNT_AGGS,
    seller_records,
)
from marketlens.functions.expressions import (
    aggregate,
    array_of,
    derive,
    double_array,
    double_literal,
    project,
    unpivot_numeric,
)
from marketlens.functions.measures import IS_NEGATIVE, IS_SCORED
from marketlens.operators.joins import lookup_join, split_by_key_uniqueness
from marketlens.operators.quantiles import exact_quantiles
from marketlens.operators.sampling import COPIES, COPY, repeat_rows, with_random_draws
from marketlens.operators.sizing import broadcast_if_small
from marketlens.sources.storage import materialize
from marketlens.sources.tables import create_small_table

TRAIN_BEFORE = "2024-07-01"
IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"

# Continuous features whose distributions are monitored.
MONITORED_FEATURES = (
    "delivery_time_days",
    "estimated_delivery_days",
    "delivery_delta_days",
    "total_price",
    "total_freight",
    "freight_ratio",
    "product_weight_g",
    "seller_customer_distance_km",
)


@dataclass(frozen=True)
class ModelInputs:
    """Features of reviewed deliveries, with the medians used to impute missing values.

    All reviews of an order share its features, so `orders` holds one row per order with counts of
    negative (`ones`) and non-negative (`zeros`) reviews. Features absent from the master table are omitted.
    """

    orders: DataFrame
    sellers: DataFrame
    medians: dict[str, float]

    @classmethod
    def from_master(cls, master: DataFrame) -> Self:
        """Build from a review-level master table, aggregating only orders that may have multiple reviews."""
        columns = _input_columns(master)
        unique_df, remaining_df = split_by_key_uniqueness(
            filter_reviewed(master), "order_id"
        )
        counts_df = project(
            unique_df,
            *columns,
            **{name: f"bigint({expr})" for name, expr in REVIEW_COUNT_EXPRS.items()},
        )
        return cls._from_tallies(
            counts_df.union(aggregate(remaining_df, *columns, **REVIEW_COUNT_AGGS))
        )

    @classmethod
    def from_orders(cls, orders_df: DataFrame, reviews_df: DataFrame) -> Self:
        """Build from a master table without reviews, pre-aggregating `reviews_df` to avoid grouping wide rows."""
        counts_df = aggregate(
            reviews_df.filter(IS_SCORED), "order_id", **REVIEW_COUNT_AGGS
        )
        delivered_df = filter_delivered(orders_df).selectExpr(
            *_input_columns(orders_df)
        )
        return cls._from_tallies(
            delivered_df.join(broadcast_if_small(counts_df), "order_id")
        )

    @classmethod
    def _from_tallies(cls, orders_with_counts_df: DataFrame) -> Self:
        """Materialize orders and seller stats, and compute exact feature medians weighted by review count."""
        orders_df = materialize(with_calendar_features(orders_with_counts_df))
        sellers_df = seller_records(orders_df)

        # Each seller row is weighted by its review count, so seller feature medians need no join.
        combined_df = orders_df.unionByName(sellers_df, allowMissingColumns=True)
        numeric_cols = [
            name for name in NUMERIC_FEATURES if name in combined_df.columns
        ]
        quantiles = exact_quantiles(
            combined_df,
            numeric_cols,
            [0.5],
            weight="coalesce(ones + zeros, seller_order_count)",
        )
        medians = {
            series.column: result.values[0] for series, result in quantiles.items()
        }
        return cls(
            orders_df,
            sellers_df,
            {name: medians.get(name, 0.0) for name in numeric_cols},
        )

    def per_order(self) -> DataFrame:
        """Return one row per order, with missing values imputed."""
        return self.filled(self.orders)

    def per_review(self) -> DataFrame:
        """Return one labelled row per review, with missing values imputed."""
        return self.filled(repeat_rows(self._counted_by_label()).drop(COPY))

    def drawn_reviews(self, seed: int) -> DataFrame:
        """Return one labelled row per review with a random `draw` column, before imputation."""
        return with_random_draws(self._counted_by_label(), ["order_id", LABEL], seed)

    def filled(self, df: DataFrame) -> DataFrame:
        """Join seller stats onto a DataFrame derived from `orders`, then impute missing feature values."""
        joined_df = lookup_join(df, self.sellers, "seller_id")
        fill_exprs = {
            name: f"coalesce({name}, {double_literal(median)})"
            for name, median in self.medians.items()
        }
        fill_exprs |= {
            name: f"coalesce({name}, '{UNKNOWN}')"
            for name in CATEGORICAL_FEATURES
            if name in df.columns
        }
        return project(
            joined_df,
            *(name for name in df.columns if name not in (*fill_exprs, "seller_id")),
            **fill_exprs,
        )

    def _counted_by_label(self) -> DataFrame:
        return self.orders.selectExpr(
            "*", f"stack(2, 1, ones, 0, zeros) AS ({LABEL}, {COPIES})"
        ).drop(*REVIEW_COUNT_AGGS)


def with_calendar_features(orders_df: DataFrame) -> DataFrame:
    """Add the purchase hour, day of week (Monday is 0), month and weekend flag."""
    return derive(
        orders_df,
        purchase_hour="hour(order_purchase_timestamp)",
        purchase_dayofweek="weekday(order_purchase_timestamp)",
        purchase_month="month(order_purchase_timestamp)",
        is_weekend="if(weekday(order_purchase_timestamp) >= 5, 1, 0)",
    )


def build_labelled_rows(master: DataFrame) -> DataFrame:
    """Filter to delivered orders with a review score, and add the label and calendar features."""
    return with_calendar_features(
        derive(filter_reviewed(master), **{LABEL: f"int({IS_NEGATIVE})"})
    )


def split_by_date(df: DataFrame, train_before: str = TRAIN_BEFORE) -> DataFrame:
    """Add `split`: 'train' for purchases before the ISO date, otherwise 'test' (including null timestamps)."""
    cutoff = f"TIMESTAMP_NTZ '{date.fromisoformat(train_before)}'"
    return derive(df, split=f"if(order_purchase_timestamp < {cutoff}, 'train', 'test')")


def fill_missing_categories(df: DataFrame) -> DataFrame:
    """Replace nulls in categorical features with 'unknown', which is treated as a regular level."""
    return df.fillna(
        UNKNOWN, [name for name in CATEGORICAL_FEATURES if name in df.columns]
    )


def approximate_percentiles(
    master: DataFrame,
    features: Sequence[str] = MONITORED_FEATURES,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    rank_error: float = 0.00025,
) -> DataFrame:
    """Estimate feature percentiles over the labelled rows in one pass, with relative rank error up to `rank_error`."""
    # Null placeholder rows keep every feature in the result when the input is empty.
    placeholder_df = create_small_table(
        master.sparkSession,
        [(name, None) for name in features],
        "feature string, value double",
    )
    probabilities = double_array(percentile / 100 for percentile in percentiles)
    estimates_df = aggregate(
        unpivot_numeric(filter_reviewed(master), features, "feature").union(
            placeholder_df
        ),
        "feature",
        value_count="count(value)",
        estimates=f"percentile_approx(value, {probabilities}, {round(1 / rank_error)})",
    )
    exploded_df = estimates_df.selectExpr(
        "*", f"posexplode({array_of(map(str, percentiles), 'int')}) AS (place, percent)"
    )
    return project(
        exploded_df, "feature", "percent", "value_count", estimate="estimates[place]"
    )


def _input_columns(master: DataFrame) -> list[str]:
    candidate_cols = (
        "order_id",
        "order_purchase_timestamp",
        "seller_id",
        *NUMERIC_FEATURES,
        *CATEGORICAL_FEATURES,
    )
    return [name for name in candidate_cols if name in master.columns]
