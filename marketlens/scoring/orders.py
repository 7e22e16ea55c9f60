"""Build feature vectors from orders and score them with a saved model."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from marketlens.features.catalogue import (
    FEATURE_PARTS,
    INDICATOR_PREFIX,
    NUMERIC_PARTS,
    ONE_HOT_FEATURE,
)
from marketlens.features.encoding import CategoryEncoder
from marketlens.features.inputs import fill_missing_categories
from marketlens.functions.expressions import (
    array_of,
    derive,
    double_literal,
    project,
    text_literal,
)
from marketlens.functions.measures import IS_SCORED
from marketlens.functions.risk import risk_columns
from marketlens.models.risk_model import RiskModel, with_probability
from marketlens.models.store import is_model_path, load_model, load_trained
from marketlens.operators.sizing import broadcast_if_small


@dataclass(frozen=True)
class OrderScorer:
    """Wraps a model that takes unscaled features, plus its target encoder if it was trained by this package."""

    model: RiskModel
    encoder: CategoryEncoder | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, name_or_path: str) -> Self:
        """Load an exported model by name, or a trained model by path."""
        if not is_model_path(name_or_path):
            return cls(load_model(spark, data_dir, name_or_path))
        trained = load_trained(spark, name_or_path)
        return cls(trained.unscaled(), trained.recipe.encoder)

    @property
    def master_parts(self) -> tuple[str, ...]:
        """The parts of the master table required to build the features."""
        return FEATURE_PARTS if self.encoder else NUMERIC_PARTS

    def with_inputs(self, orders: DataFrame) -> DataFrame:
        """Add a `features` array in model order, matching columns by name and falling back to feature defaults."""
        orders = (
            self.encoder.with_rates(fill_missing_categories(orders))
            if self.encoder
            else fill_missing_categories(orders)
        )
        numeric_columns = {
            field.name
            for field in orders.schema
            if isinstance(field.dataType, NumericType)
        }

        def build_feature_expr(name: str) -> str:
            if name.startswith(INDICATOR_PREFIX):
                return f"double({ONE_HOT_FEATURE} = {text_literal(name.removeprefix(INDICATOR_PREFIX))})"
            default = double_literal(self.model.default_of(name))
            return (
                f"coalesce({name}, {default})" if name in numeric_columns else default
            )

        return derive(
            orders,
            features=array_of(
                map(build_feature_expr, self.model.feature_names), "double"
            ),
        )

    def with_risk(self, orders: DataFrame) -> DataFrame:
        """Add the predicted `probability` and the risk columns derived from it."""
        return project(
            with_probability(self.with_inputs(orders), self.model),
            "*",
            **risk_columns(),
        )


def filter_unreviewed_orders(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the orders that have no scored review yet."""
    reviewed_order_ids = reviews.filter(IS_SCORED).select("order_id").distinct()
    return orders.join(broadcast_if_small(reviewed_order_ids), "order_id", "left_anti")
