"""Jobs that score orders with a saved model and explain its predictions.

`model_name` is either a name in the `saved_models` table or the path to a trained model.
`model_names` is a sequence of such values and defaults to all saved models.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from marketlens.analytics.kpis import negative_rate_comparison
from marketlens.analytics.master import build_master, filter_reviewed
from marketlens.analytics.sellers import worst_seller_share
from marketlens.features.inputs import ModelInputs, with_calendar_features
from marketlens.features.seller_history import seller_records, with_review_counts
from marketlens.functions.expressions import derive, project, string_array, text_literal
from marketlens.models import attributions, dependence, metrics
from marketlens.models.importance import split_counts
from marketlens.models.risk_model import RiskModel, with_probability
from marketlens.models.store import (
    BEST_MODEL,
    LINEAR_MODEL,
    is_model_path,
    load_all_models,
    read_model,
    read_trained_table,
)
from marketlens.operators.joins import lookup_join
from marketlens.operators.sampling import SEED, random_sample, uniform
from marketlens.plans.inputs import (
    load_master,
    load_model_inputs,
    resolve_output_folder,
)
from marketlens.scoring.orders import OrderScorer, filter_unreviewed_orders
from marketlens.session import run_concurrently
from marketlens.sources.storage import materialize, publish, publish_all
from marketlens.sources.tables import TableFolder, create_small_table


def order_risk_scores(
    spark: SparkSession, data_dir: str, model_name: str = BEST_MODEL
) -> DataFrame:
    """Return the risk score and tier for each reviewed, delivered order."""
    scorer = OrderScorer.load(spark, data_dir, model_name)
    scored_df = scorer.with_risk(
        _load_reviewed_orders(spark, data_dir, scorer.master_parts)
    )
    return scored_df.select(
        "order_id", "risk_probability", "risk_score", "risk_tier", "prediction"
    )


def unreviewed_order_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = BEST_MODEL,
) -> DataFrame:
    """Score unreviewed orders and overwrite the support queue with the high-risk ones."""
    scorer = OrderScorer.load(spark, data_dir, model_name)
    tables = TableFolder(spark, data_dir)
    seller_stats_df = seller_records(
        with_review_counts(filter_reviewed(build_master(tables, ("items", "reviews"))))
    )
    tables["market_orders"] = filter_unreviewed_orders(
        tables["market_orders"], tables["order_reviews"]
    )
    unreviewed_df = with_calendar_features(build_master(tables, scorer.master_parts))
    unreviewed_df = lookup_join(
        unreviewed_df,
        seller_stats_df,
        "seller_id",
        keys_like=tables["order_items"],
        spread_by="order_id",
    )
    scored_df = materialize(
        scorer.with_risk(unreviewed_df).select(
            "order_id", "order_status", "risk_probability", "risk_tier"
        )
    )
    output_folder = resolve_output_folder(spark, out_dir, "unreviewed_order_risk")
    publish(scored_df.filter("risk_tier = 'HIGH'"), f"{output_folder}/support_queue")
    return scored_df


def saved_model_performance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_names: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate each saved model on the reviewed orders and publish its curves and capture rates."""
    scorers = _load_scorers(spark, data_dir, model_names)
    group_cols = ["model_name"]
    orders_df = _load_reviewed_orders(spark, data_dir, _required_master_parts(scorers))
    outcome_dfs = (
        scorer.with_risk(orders_df).selectExpr(
            "ones",
            "zeros",
            "risk_probability AS probability",
            f"{text_literal(name)} AS model_name",
        )
        for name, scorer in scorers.items()
    )
    reports = metrics.performance_reports(
        reduce(DataFrame.union, outcome_dfs), group_cols
    )
    published = publish_all(
        spark,
        resolve_output_folder(spark, out_dir, "saved_model_performance"),
        **reports,
    )
    models_df = create_small_table(
        spark, [(name,) for name in scorers], "model_name string"
    )
    count_cols = ("positives", "tp", "fp", "fn", "tn")
    ratio_cols = ("precision", "recall", "f1")
    metrics_df = models_df.join(published["model_quality"], group_cols, "left").fillna(
        0, ["pairs", *count_cols, *ratio_cols]
    )
    return metrics_df.selectExpr(
        *group_cols, "pairs AS scored_rows", *count_cols, "roc_auc", *ratio_cols
    )


def feature_importance(
    spark: SparkSession, data_dir: str, model_name: str = BEST_MODEL
) -> DataFrame:
    """Return the saved tree model's top 15 features by split count."""
    if is_model_path(model_name):
        features_df, nodes_df = (
            read_trained_table(spark, model_name, name)
            for name in ("features", "nodes")
        )
        return split_counts(features_df, nodes_df)
    model_df = read_model(spark, data_dir, model_name)
    return split_counts(
        model_df.selectExpr("explode(feature_names) AS feature"),
        model_df.selectExpr("inline(nodes)"),
    )


def tree_attributions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = BEST_MODEL,
) -> DataFrame:
    """Return exact per-order feature attributions and publish dependence plot data for the key features."""
    orders_df, model = _load_orders_and_model(spark, data_dir, model_name)
    scored_df = with_probability(orders_df, model).select(
        "order_id", "features", "margin"
    )
    attributions_df = materialize(attributions.with_attributions(scored_df, model))
    output_folder = resolve_output_folder(spark, out_dir, "tree_attributions")
    publish(
        attributions.dependence_pairs(attributions_df, model),
        f"{output_folder}/attribution_dependence",
    )
    return attributions.attribution_table(attributions_df, model)


def attribution_dependence(
    spark: SparkSession, data_dir: str, model_name: str = BEST_MODEL
) -> DataFrame:
    """Return per-order feature values and attributions for delay, delivery time, seller rating and distance."""
    orders_df, model = _load_orders_and_model(spark, data_dir, model_name)
    return attributions.dependence_pairs(
        attributions.with_attributions(orders_df, model), model
    )


def linear_attributions(
    spark: SparkSession, data_dir: str, model_name: str = LINEAR_MODEL
) -> DataFrame:
    """Return per-order feature attributions for the saved linear model."""
    orders_df, model = _load_orders_and_model(spark, data_dir, model_name)
    return attributions.attribution_table(
        attributions.with_attributions(with_probability(orders_df, model), model), model
    )


def model_agnostic_attributions(
    spark: SparkSession,
    data_dir: str,
    size: int = 500,
    background_size: int = attributions.BACKGROUND_SIZE,
    seed: int = SEED,
    model_names: Sequence[str] | None = None,
) -> DataFrame:
    """Estimate attributions of each saved model's probability for sampled orders, using a background sample."""
    scorers = _load_scorers(spark, data_dir, model_names)
    orders_df = materialize(
        _load_reviewed_orders(spark, data_dir, _required_master_parts(scorers))
    )

    def sample_orders(salt: str, sample_size: int) -> DataFrame:
        return materialize(
            random_sample(
                derive(orders_df, draw=uniform(seed, salt, "order_id")), sample_size
            )
        )

    sample_df = sample_orders("explained", size)
    background_df = sample_orders("background", background_size)

    def compute_attributions(name: str, scorer: OrderScorer) -> DataFrame:
        input_dfs = scorer.with_inputs(sample_df), scorer.with_inputs(background_df)
        return project(
            attributions.sampled_attributions(*input_dfs, scorer.model),
            f"{text_literal(name)} model_name",
            "*",
        )

    return reduce(
        DataFrame.union,
        (compute_attributions(name, scorer) for name, scorer in scorers.items()),
    )


def attribution_ranking(
    spark: SparkSession, data_dir: str, model_name: str = BEST_MODEL
) -> DataFrame:
    """Return the top 20 features by mean absolute attribution."""
    orders_df, model = _load_orders_and_model(spark, data_dir, model_name)
    return attributions.feature_ranking(
        attributions.with_attributions(orders_df, model), model
    )


def extreme_order_explanations(
    spark: SparkSession, data_dir: str, model_name: str = BEST_MODEL
) -> DataFrame:
    """Return the top 15 feature attributions for the highest-risk order and for the lowest-risk order."""
    return attributions.extreme_cases(
        *_load_orders_and_model(spark, data_dir, model_name)
    )


def partial_dependence(
    spark: SparkSession, data_dir: str, model_name: str = BEST_MODEL
) -> DataFrame:
    """Compute the partial dependence of predicted risk on delay, delivery time, seller rating and price."""
    orders_df, model = _load_orders_and_model(spark, data_dir, model_name)
    return dependence.partial_dependence(
        orders_df, model, dependence.value_grids(orders_df)
    )


def model_findings_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = BEST_MODEL,
) -> DataFrame:
    """Return one row of metrics supporting delivery alerts, a seller programme, local fulfilment and risk scoring.

    Also publishes the feature ranking, the highest- and lowest-risk order explanations and the partial dependence.
    """
    scorer = OrderScorer.load(spark, data_dir, model_name)
    reviewed_df = materialize(
        filter_reviewed(load_master(spark, data_dir, *scorer.master_parts)).drop(
            "review_comment_message"
        )
    )
    model_inputs, worst_seller_share_df = run_concurrently(
        spark,
        [
            lambda: ModelInputs.from_master(reviewed_df),
            lambda: worst_seller_share(reviewed_df, [0]),
        ],
    )
    orders_df = scorer.with_inputs(materialize(model_inputs.per_order()))
    model = scorer.model
    outcomes_df = derive(
        with_probability(orders_df, model), probability="round(probability, 4)"
    )
    published = publish_all(
        spark,
        resolve_output_folder(spark, out_dir, "model_findings_report"),
        partial_dependence=lambda: dependence.partial_dependence(
            orders_df, model, dependence.value_grids(orders_df)
        ),
        model_quality=lambda: metrics.quality_summary(
            metrics.curve_points(outcomes_df, []), []
        ),
        attribution_ranking=lambda: attributions.feature_ranking(
            attributions.with_attributions(orders_df, model), model
        ),
        extreme_order_explanations=lambda: attributions.extreme_cases(orders_df, model),
        worst_seller_share=lambda: worst_seller_share_df,
    )
    top_features_expr = string_array(
        row.feature
        for row in published["attribution_ranking"].orderBy("feature_rank").take(3)
    )
    return negative_rate_comparison(reviewed_df).select(
        expr(top_features_expr).alias("top_features"),
        "*",
        published["worst_seller_share"]
        .select("share_pct")
        .scalar()
        .alias("worst_seller_pct"),
        published["model_quality"]
        .selectExpr("100 * capture_rate_top20")
        .scalar()
        .alias("capture_pct_top20"),
    )


def _load_scorers(
    spark: SparkSession, data_dir: str, model_names: Sequence[str] | None
) -> dict[str, OrderScorer]:
    if model_names is None:
        return {
            name: OrderScorer(model)
            for name, model in load_all_models(spark, data_dir).items()
        }
    return {name: OrderScorer.load(spark, data_dir, name) for name in model_names}


def _required_master_parts(scorers: dict[str, OrderScorer]) -> set[str]:
    return {part for scorer in scorers.values() for part in scorer.master_parts}


def _load_reviewed_orders(
    spark: SparkSession, data_dir: str, parts: Collection[str]
) -> DataFrame:
    return load_model_inputs(spark, data_dir, parts).per_order()


def _load_orders_and_model(
    spark: SparkSession, data_dir: str, model_name: str
) -> tuple[DataFrame, RiskModel]:
    scorer = OrderScorer.load(spark, data_dir, model_name)
    return (
        scorer.with_inputs(_load_reviewed_orders(spark, data_dir, scorer.master_parts)),
        scorer.model,
    )
