"""Exact evaluation metrics for predicted probabilities, computed for many models at once.

The input is a table of outcomes: group columns that identify the model, a `probability`, and the number
of samples with that probability labelled 1 (`ones`) and 0 (`zeros`). Label 1 is a negative review.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from marketlens.functions.expressions import (
    aggregate,
    array_of,
    derive,
    project,
    unpivot_numeric,
)
from marketlens.functions.measures import IS_NEGATIVE, IS_SCORED, ratio_or_zero
from marketlens.functions.risk import DECISION_THRESHOLD
from marketlens.operators.joins import BY_INPUT_PARTITION, lookup_join
from marketlens.operators.ordering import running_totals
from marketlens.sources.storage import materialize

QUALITY_METRICS = (
    "roc_auc",
    "pr_auc",
    "f1",
    "precision",
    "recall",
    "capture_rate_top20",
)
FLAG_PERCENTS = (10, 15, 20, 25, 30)
AUC_TOLERANCE = 0.002

_CONFUSION_CELLS = {
    "tp": f"sum(if(probability >= {DECISION_THRESHOLD}, ones, 0))",
    "fp": f"sum(if(probability >= {DECISION_THRESHOLD}, zeros, 0))",
    "fn": f"sum(if(probability < {DECISION_THRESHOLD}, ones, 0))",
    "tn": f"sum(if(probability < {DECISION_THRESHOLD}, zeros, 0))",
}

# Expressions over curve points. Counts are multiplied as doubles to avoid 64-bit integer overflow.
_TOTAL_CASES = "(ones_above_total + zeros_above_total)"
_CASES_BELOW = f"({_TOTAL_CASES} - ones_above - zeros_above)"
_POSITIVE_NEGATIVE_PAIRS = "double(sum(ones)) * sum(zeros)"
ROC_AUC = f"try_divide(sum(ones * (zeros_above_total - zeros_above + zeros / 2)), {_POSITIVE_NEGATIVE_PAIRS})"


def label_outcomes(predictions: DataFrame, label_col: str) -> DataFrame:
    """Convert predictions with a 0/1 label to outcomes."""
    return derive(predictions, ones=label_col, zeros=f"1 - {label_col}")


def logged_outcomes(score_log: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join each logged probability to its order's scored reviews, pre-aggregated to label counts to avoid fan-out."""
    label_counts = aggregate(
        reviews.filter(IS_SCORED),
        "order_id",
        ones=f"count_if({IS_NEGATIVE})",
        zeros=f"count_if(NOT {IS_NEGATIVE})",
    )
    return lookup_join(
        score_log.filter("probability IS NOT NULL"),
        label_counts,
        "order_id",
        how="inner",
    )


def curve_points(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate outcomes by distinct probability, adding cumulative counts at or above it and group totals."""
    counts = aggregate(
        outcomes, *group_cols, "probability", ones="sum(ones)", zeros="sum(zeros)"
    )
    return running_totals(
        counts,
        group_cols,
        [desc("probability")],
        ones_above="ones",
        zeros_above="zeros",
    )


def exact_roc_auc(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's exact `roc_auc` from a boolean `label` and a `probability`, shuffling the input once.

    Each sorted batch is reduced to three segments per group: the lowest probability, the highest, and
    everything in between. Only the outer segments can tie with other batches. A segment's `lead` is its
    internal concordant pair count minus the count it would have if all pairs were tied. No value may be null.
    """

    def summarize_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = [
                batch[name].to_numpy(zero_copy_only=False)
                for name in (*group_cols, "probability")
            ]
            key_changes = np.array(
                [np.append(True, key[1:] != key[:-1]) for key in keys]
            )
            tie_starts = np.flatnonzero(key_changes.any(axis=0))
            positives = np.add.reduceat(
                batch["label"].to_numpy(zero_copy_only=False).astype(float), tie_starts
            )
            negatives = np.diff(tie_starts, append=len(batch)) - positives
            is_group_start = key_changes[:-1, tie_starts].any(axis=0) | (
                tie_starts == 0
            )
            segment_starts = np.flatnonzero(
                is_group_start
                | np.roll(is_group_start, 1)
                | np.roll(is_group_start, -1)
            )
            negatives_below = negatives.cumsum() - negatives
            positives, negatives, concordant = np.add.reduceat(
                [positives, negatives, positives * (negatives_below + negatives / 2)],
                segment_starts,
                axis=1,
            )
            segment_keys = batch.select([*group_cols, "probability"]).take(
                tie_starts[segment_starts]
            )
            excess_concordant = concordant - positives * (
                negatives_below[segment_starts] + negatives / 2
            )
            yield pa.record_batch(
                [*segment_keys.columns, positives, negatives, excess_concordant],
                schema.names,
            )

    schema = project(
        predictions, *group_cols, "probability", ones="0D", zeros="0D", lead="0D"
    ).schema.toNullable()
    partitioned = project(
        predictions, *group_cols, "probability", "label", lane=BY_INPUT_PARTITION
    )
    partitioned = partitioned.repartitionByRange(
        *group_cols, "probability", "lane"
    ).sortWithinPartitions(*group_cols, "probability")
    sum_exprs = {name: f"sum({name})" for name in ("ones", "zeros", "lead")}
    segments = aggregate(
        partitioned.mapInArrow(summarize_segments, schema),
        *group_cols,
        "probability",
        **sum_exprs,
    )
    cumulative = derive(
        segments,
        zeros_so_far=f"sum(zeros) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY probability)",
    )
    concordant_pairs = "sum(ones * (zeros_so_far - zeros / 2) + lead)"
    return aggregate(
        cumulative,
        *group_cols,
        roc_auc=f"try_divide({concordant_pairs}, {_POSITIVE_NEGATIVE_PAIRS})",
    )


def roc_pr_curves(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return every point on the ROC and precision-recall curves."""
    return project(
        points,
        *group_cols,
        threshold="probability",
        tp="ones_above",
        fp="zeros_above",
        tpr="try_divide(ones_above, ones_above_total)",
        fpr="try_divide(zeros_above, zeros_above_total)",
        precision="ones_above / (ones_above + zeros_above)",
        baseline=f"ones_above_total / {_TOTAL_CASES}",
    )


def capture_curve(
    points: DataFrame,
    group_cols: Sequence[str],
    flag_percents: Sequence[int] = FLAG_PERCENTS,
) -> DataFrame:
    """Count the negative reviews captured by flagging each top percentage by risk, including ties at the threshold."""
    exploded = derive(
        points, flag_pct=f"explode({array_of(map(str, flag_percents), 'int')})"
    )
    return project(
        exploded.filter(_is_cut_off("flag_pct")),
        *group_cols,
        "flag_pct",
        threshold="probability",
        flagged="ones_above + zeros_above",
        captured="ones_above",
        capture_pct=f"round({ratio_or_zero('100 * ones_above', 'ones_above_total')}, 1)",
    )


def quality_summary(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per group with `pairs`, `positives`, confusion matrix counts and all `QUALITY_METRICS`."""
    summary = aggregate(
        points,
        *group_cols,
        pairs="sum(ones + zeros)",
        positives="sum(ones)",
        **_CONFUSION_CELLS,
        roc_auc=ROC_AUC,
        pr_auc=ratio_or_zero(
            "sum(ones * (ones_above / (ones_above + zeros_above)))", "sum(ones)"
        ),
        **_top_quintile_metrics(),
    )
    return derive(summary, **_class_metrics(hits="tp", false_alarms="fp", misses="fn"))


def performance_reports(
    outcomes: DataFrame, group_cols: Sequence[str]
) -> dict[str, Callable[[], DataFrame]]:
    """Return builders for the model performance page's tables, keyed by name and sharing the same curve points."""
    points = curve_points(outcomes, group_cols)
    return {
        "model_quality": lambda: quality_summary(points, group_cols),
        "roc_pr_curves": lambda: roc_pr_curves(points, group_cols),
        "capture_curve": lambda: capture_curve(points, group_cols),
    }


def unpivot_summary(summary: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot a quality summary to one row per group and `metric`."""
    return unpivot_numeric(summary, QUALITY_METRICS, "metric", kept=group_cols)


def confusion_matrices(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return all four cells of each group's confusion matrix, including zero counts."""
    stack_expr = (
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, pairs)"
    )
    return aggregate(outcomes, *group_cols, **_CONFUSION_CELLS).selectExpr(
        *group_cols, stack_expr
    )


def classification_report(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro and weighted averages and accuracy."""
    positive_review_metrics = _class_metrics(hits="tn", false_alarms="fn", misses="fp")
    negative_review_metrics = _class_metrics(hits="tp", false_alarms="fp", misses="fn")
    total = "(tp + fp + fn + tn)"
    metric_pairs = list(
        zip(
            positive_review_metrics.values(),
            negative_review_metrics.values(),
            strict=True,
        )
    )
    report_rows = {
        "Positive": (*positive_review_metrics.values(), "tn + fp"),
        "Negative": (*negative_review_metrics.values(), "tp + fn"),
        "accuracy": ("double(NULL)", "double(NULL)", f"(tp + tn) / {total}", total),
        "macro avg": (*(f"({a} + {b}) / 2" for a, b in metric_pairs), total),
        "weighted avg": (
            *(
                f"({a} * (tn + fp) + {b} * (tp + fn)) / {total}"
                for a, b in metric_pairs
            ),
            total,
        ),
    }
    stack_args = ", ".join(
        f"'{row_name}', {', '.join(metric_exprs)}"
        for row_name, metric_exprs in report_rows.items()
    )
    stack_expr = f"stack({len(report_rows)}, {stack_args}) AS (line, precision, recall, f1, support)"
    return aggregate(outcomes, *group_cols, **_CONFUSION_CELLS).selectExpr(
        *group_cols, stack_expr
    )


def approximate_summary(outcomes: DataFrame, group_col: str) -> DataFrame:
    """Estimate ROC-AUC and the top-quintile risk threshold in one pass, without sorting the samples.

    Probabilities are grouped into narrow log-odds bins, at most 57,000 per model. The bins also give
    error bounds for the estimates. A model falls back to exact computation if its AUC error could
    exceed `AUC_TOLERANCE`, or its threshold's rank error could exceed 0.1% of its samples.
    """
    clamped = "least(1D, greatest(0D, probability))"
    bins = aggregate(
        outcomes,
        group_col,
        f"floor(1024 * (ln({clamped} + 1e-12) - ln(1 - {clamped} + 1e-12))) AS cell",
        is_pooled="min(probability) < max(probability)",
        probability="min(probability)",
        ones="sum(ones)",
        zeros="sum(zeros)",
    )
    cumulative_window = f"OVER (PARTITION BY {group_col} ORDER BY cell DESC)"
    group_window = f"OVER (PARTITION BY {group_col})"
    points = derive(
        bins,
        ones_above=f"sum(ones) {cumulative_window}",
        zeros_above=f"sum(zeros) {cumulative_window}",
        ones_above_total=f"sum(ones) {group_window}",
        zeros_above_total=f"sum(zeros) {group_window}",
    )
    auc_error_bound = ratio_or_zero(
        "sum(if(is_pooled, ones * (zeros / 2), 0))", _POSITIVE_NEGATIVE_PAIRS
    )
    exceeds_rank_tolerance = f"{_is_cut_off('20')} AND is_pooled AND {_CASES_BELOW} < floor(0.799 * {_TOTAL_CASES}) - 1"
    metric_exprs = {
        "pairs": "sum(ones + zeros)",
        "positives": "sum(ones)",
        "roc_auc": ROC_AUC,
        **_top_quintile_metrics(),
    }
    within_tolerance = f"{auc_error_bound} <= {AUC_TOLERANCE} AND NOT bool_or({exceeds_rank_tolerance})"
    estimates = materialize(
        aggregate(points, group_col, **metric_exprs, is_close=within_tolerance)
    )

    valid_estimates = estimates.filter("is_close").drop("is_close")
    fallback_groups = estimates.filter("NOT is_close").select(group_col)
    if fallback_groups.isEmpty():
        return valid_estimates
    exact_points = curve_points(
        lookup_join(outcomes, fallback_groups, group_col, how="inner"), [group_col]
    )
    return valid_estimates.unionByName(
        aggregate(exact_points, group_col, **metric_exprs)
    )


def _is_cut_off(flag_percent: str) -> str:
    """Return a SQL predicate matching the curve point that contains the lowest-probability flagged sample."""
    cutoff_rank = f"floor({_TOTAL_CASES} * (1 - {flag_percent} / 100D))"
    return f"({cutoff_rank} - {_CASES_BELOW} BETWEEN 0 AND ones + zeros - 1)"


def _top_quintile_metrics() -> dict[str, str]:
    cutoff_filter = f"FILTER (WHERE {_is_cut_off('20')})"
    return {
        "threshold_top20": f"max(probability) {cutoff_filter}",
        "capture_rate_top20": ratio_or_zero(
            f"max(ones_above) {cutoff_filter}", "sum(ones)"
        ),
    }


def _class_metrics(hits: str, false_alarms: str, misses: str) -> dict[str, str]:
    return {
        "precision": ratio_or_zero(hits, f"{hits} + {false_alarms}"),
        "recall": ratio_or_zero(hits, f"{hits} + {misses}"),
        "f1": ratio_or_zero(f"2 * {hits}", f"2 * {hits} + {false_alarms} + {misses}"),
    }
