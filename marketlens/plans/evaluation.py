"""Jobs that evaluate logged model predictions against actual review outcomes."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.expressions import project
from marketlens.models import metrics
from marketlens.plans.inputs import resolve_output_folder
from marketlens.sources.storage import materialize, publish_all
from marketlens.sources.tables import TableFolder

_MODEL = ["model_name"]


def model_evaluation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the logged models by ROC-AUC and publish their curves, confusion matrices and long-format metrics."""
    points_df = metrics.curve_points(_load_outcomes(spark, data_dir), _MODEL)
    summary_df = materialize(metrics.quality_summary(points_df, _MODEL))
    publish_all(
        spark,
        resolve_output_folder(spark, out_dir, "model_evaluation_report"),
        roc_pr_curves=lambda: metrics.roc_pr_curves(points_df, _MODEL),
        confusion_matrices=lambda: metrics.confusion_matrices(points_df, _MODEL),
        model_comparison=lambda: metrics.unpivot_summary(summary_df, _MODEL),
    )
    rank_expr = "row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_name)"
    return project(
        summary_df,
        *_MODEL,
        "pairs",
        "positives",
        *metrics.QUALITY_METRICS,
        model_rank=rank_expr
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return evaluation metrics as one row per logged model and metric, for a grouped bar chart."""
    points_df = metrics.curve_points(_load_outcomes(spark, data_dir), _MODEL)
    return metrics.unpivot_summary(metrics.quality_summary(points_df, _MODEL), _MODEL)


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each model's ROC and precision-recall curves."""
    return metrics.roc_pr_curves(
        metrics.curve_points(_load_outcomes(spark, data_dir), _MODEL), _MODEL
    )


def capture_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's negative review capture rate in the top 10 to 30 percent by predicted risk."""
    return metrics.capture_curve(
        metrics.curve_points(_load_outcomes(spark, data_dir), _MODEL), _MODEL
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, plus accuracy and averages."""
    return metrics.classification_report(_load_outcomes(spark, data_dir), _MODEL)


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class."""
    return metrics.confusion_matrices(_load_outcomes(spark, data_dir), _MODEL)


def approx_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC-AUC and top-20% threshold in a single low-cost pass, for frequent monitoring."""
    return metrics.approximate_summary(_load_outcomes(spark, data_dir), "model_name")


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableFolder(spark, data_dir)
    return metrics.logged_outcomes(tables["score_log"], tables["order_reviews"])
