"""Feature standardisation using the population standard deviation (MLlib uses the sample standard deviation)."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from marketlens.functions.expressions import aggregate, array_of, double_literal


@dataclass(frozen=True)
class Scaler:
    """Per-feature training means and standard deviations. Both are empty if the training set was empty."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, feature_exprs: Mapping[str, str]) -> Self:
        """Fit the scaler on the named feature expressions. Constant features are centred but not scaled."""
        long_df = train_df.selectExpr(
            f"posexplode({array_of(feature_exprs.values(), 'double')}) AS (place, value)"
        )
        # Detect constant features by comparing min and max; their computed stddev may not be exactly 0.
        stats = aggregate(
            long_df,
            "place",
            mean="if(min(value) < max(value), avg(value), min(value))",
            deviation="if(min(value) < max(value), stddev_pop(value), 1)",
        ).collect()
        names = list(feature_exprs)
        return cls(
            {names[row.place]: row.mean for row in stats},
            {names[row.place]: row.deviation for row in stats},
        )

    def scaled(self, feature_exprs: Mapping[str, str]) -> dict[str, str]:
        """Return standardised feature expressions, which evaluate to null if the training set was empty."""
        return {
            name: f"({sql} - {double_literal(self.means.get(name))}) / {double_literal(self.deviations.get(name))}"
            for name, sql in feature_exprs.items()
        }
