"""Categorical feature encoding, fitted on training data only."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from marketlens.features.catalogue import (
    CATEGORICAL_FEATURES,
    INDICATOR_PREFIX,
    LABEL,
    ONE_HOT_FEATURE,
    TARGET_ENCODED_FEATURES,
)
from marketlens.functions.expressions import (
    aggregate,
    derive,
    double_literal,
    project,
    text_literal,
)
from marketlens.operators.joins import lookup_join
from marketlens.sources.storage import materialize

# Prior weight, in rows, used to shrink each level's target rate towards the overall rate.
SMOOTHING = 10
MAX_INDICATORS = 1000

_ALL_ROWS = "*"


@dataclass(frozen=True)
class CategoryEncoder:
    """One-hot encoding for payment type and smoothed target encoding (Micci-Barreca, 2001) for other categoricals.

    `rates` has the columns `feature`, `level` and `rate`. It is kept as a DataFrame so that
    target-encoded features can have any cardinality.
    """

    indicator_levels: tuple[str, ...]
    encoded_features: tuple[str, ...]
    overall_rate: float | None
    rates: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        smoothing: float = SMOOTHING,
        max_indicators: int = MAX_INDICATORS,
    ) -> Self:
        """Fit encodings for the categorical features present in `train_df` in a single pass.

        Raises ValueError if more than `max_indicators` indicators are needed, since each one widens every vector.
        """
        stack_args = [
            f"'{name}', {name}"
            for name in CATEGORICAL_FEATURES
            if name in train_df.columns
        ]
        stack_args.append(f"'{_ALL_ROWS}', ''")
        long_df = train_df.selectExpr(
            LABEL,
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, level)",
        )
        counts_df = materialize(
            aggregate(
                long_df, "feature", "level", size="count(*)", ones=f"sum({LABEL})"
            )
        )

        summary_df = counts_df.filter(
            f"feature IN ('{_ALL_ROWS}', '{ONE_HOT_FEATURE}')"
        ).orderBy("feature", "level")
        summary_rows = summary_df.take(max_indicators + 3)
        # Drop the first level: it is the reference category, encoded as all zeros.
        indicator_levels = tuple(
            row.level for row in summary_rows if row.feature == ONE_HOT_FEATURE
        )[1:]
        if len(indicator_levels) > max_indicators:
            raise ValueError(
                f"{ONE_HOT_FEATURE} would need more than {max_indicators} indicators"
            )
        overall_rate = next(
            (row.ones / row.size for row in summary_rows if row.feature == _ALL_ROWS),
            None,
        )
        rate_expr = f"(ones + {double_literal(smoothing)} * {double_literal(overall_rate)}) / (size + {smoothing})"
        encoded_features = tuple(
            name for name in TARGET_ENCODED_FEATURES if name in train_df.columns
        )
        rates_df = project(
            counts_df.filter(counts_df.feature.isin(*encoded_features)),
            "feature",
            "level",
            rate=rate_expr,
        )
        return cls(indicator_levels, encoded_features, overall_rate, rates_df)

    @property
    def indicators(self) -> dict[str, str]:
        """One-hot SQL expressions keyed by column name. Levels unseen in training encode as all zeros."""
        return {
            INDICATOR_PREFIX + level: f"int({ONE_HOT_FEATURE} = {text_literal(level)})"
            for level in self.indicator_levels
        }

    @property
    def rate_columns(self) -> list[str]:
        """Names of the columns added by `with_rates`."""
        return [f"{name}_encoded" for name in self.encoded_features]

    def with_rates(self, df: DataFrame) -> DataFrame:
        """Add the target-encoded columns. Levels unseen in training fall back to the overall rate."""
        encoded_df = df
        for name, column in zip(self.encoded_features, self.rate_columns, strict=True):
            rates_df = project(
                self.rates.filter(f"feature = '{name}'"),
                **{name: "level", column: "rate"},
            )
            encoded_df = lookup_join(encoded_df, rates_df, name, keys_like=df)
        default_rate = double_literal(self.overall_rate)
        return derive(
            encoded_df,
            **{
                column: f"coalesce({column}, {default_rate})"
                for column in self.rate_columns
            },
        )
