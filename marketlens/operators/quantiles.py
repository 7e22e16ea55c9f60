"""Exact quantiles without sorting or shuffling the values.

Spark's `percentile` collects all distinct values of a group in one task. Here a histogram identifies
the bin containing each target position, and the next pass refines only that bin. Each pass narrows
the range by about four orders of magnitude, so a few passes suffice for any data volume. Only the
histograms, whose size is independent of the row count, are collected to the driver.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from marketlens.functions.expressions import (
    aggregate,
    array_of,
    double_array,
    double_literal,
)

_NUM_BINS = 16384
# Maps all doubles monotonically into a fixed range, so the first pass needs no knowledge of the data.
_INITIAL_BIN_EXPR = (
    f"int(signum(value) * (1 - 1 / (1 + sqrt(sqrt(abs(value))))) * {_NUM_BINS})"
)


class Series(NamedTuple):
    """Identifies the non-null values of a column, optionally restricted to one group."""

    column: str
    group: int | None = None


class Histogram(NamedTuple):
    """The row count, minimum and maximum of each non-empty bin, in ascending bin order."""

    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class Quantiles(NamedTuple):
    """The number of values in a series, and its quantiles in the requested order."""

    size: int
    values: tuple[float, ...]


class _SearchRange(NamedTuple):
    """A range [`low`, `high`] with the target value at `offset` among its sorted values."""

    low: float
    high: float
    offset: int


def compute_histograms(
    df: DataFrame, columns: Sequence[str], by: str | None = None, weight: str = "1"
) -> dict[Series, Histogram]:
    """Compute a histogram for each non-empty series, with a relative bin width of a few thousandths."""
    histograms = _collect_histograms(df, columns, _INITIAL_BIN_EXPR, by, weight)
    return {
        Series(columns[index], int(group) if by else None): bins
        for (index, group), bins in histograms.items()
    }


def order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    get_positions: Callable[[int], Sequence[int]],
    by: str | None = None,
    weight: str = "1",
) -> dict[Series, Quantiles]:
    """Return each series' sorted values at the zero-based positions given by `get_positions(size)`.

    Each row counts `weight` times. `by` is a non-null, low-cardinality integer column, such as a label.
    The input is scanned several times and must be deterministic, so it should be materialized.
    """
    histograms = compute_histograms(df, columns, by, weight)
    sizes = {
        series: int(histogram.sizes.sum()) for series, histogram in histograms.items()
    }
    spans = {
        (series, position): _locate_position(histograms[series], position)
        for series, size in sizes.items()
        for position in get_positions(size)
    }
    while unresolved := {
        target: span for target, span in spans.items() if span.low < span.high
    }:
        spans |= _refine_ranges(df, unresolved, by, weight)
    return {
        series: Quantiles(
            size, tuple(spans[series, position].low for position in get_positions(size))
        )
        for series, size in sizes.items()
    }


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: str | None = None,
    weight: str = "1",
) -> dict[Series, Quantiles]:
    """Compute quantiles by linear interpolation between adjacent `order_statistics`."""

    def get_adjacent_positions(size: int) -> list[int]:
        return [
            round_fn(p * (size - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(size: int, values: Sequence[float]) -> Quantiles:
        bounds = zip(probabilities, values[::2], values[1::2], strict=True)
        return Quantiles(
            size,
            tuple(low + (high - low) * (p * (size - 1) % 1) for p, low, high in bounds),
        )

    stats_by_series = order_statistics(df, columns, get_adjacent_positions, by, weight)
    return {series: interpolate(*stats) for series, stats in stats_by_series.items()}


def _locate_position(histogram: Histogram, position: int) -> _SearchRange:
    """Return the range of the bin containing a zero-based position, narrowed to the exact value if known."""
    cumulative_counts = np.cumsum(histogram.sizes)
    bin_index = int(np.searchsorted(cumulative_counts, position, side="right"))
    low = float(histogram.lows[bin_index])
    high = float(histogram.highs[bin_index])
    offset = position - int(cumulative_counts[bin_index] - histogram.sizes[bin_index])
    if offset == 0:
        return _SearchRange(low, low, 0)
    if position == cumulative_counts[bin_index] - 1:
        return _SearchRange(high, high, 0)
    return _SearchRange(low, high, offset)


def _refine_ranges(
    df: DataFrame,
    spans: dict[tuple[Series, int], _SearchRange],
    by: str | None,
    weight: str,
) -> dict[tuple[Series, int], _SearchRange]:
    """Narrow all search ranges in one pass over the few rows that fall within any of them."""
    ranges = sorted(
        {(series, span.low, span.high) for (series, _), span in spans.items()}
    )
    conditions = [
        f"{series.column} BETWEEN {double_literal(low)} AND {double_literal(high)}"
        + (f" AND {by} = {series.group}" if by else "")
        for series, low, high in ranges
    ]
    exprs = [
        f"if({cond}, {series.column}, NULL)"
        for (series, _, _), cond in zip(ranges, conditions, strict=True)
    ]
    lows = double_array(low for _, low, _ in ranges)
    widths = double_array(high - low for _, low, high in ranges)
    bin_expr = f"int((value - {lows}[place]) / {widths}[place] * {_NUM_BINS})"
    histograms = _collect_histograms(
        df.where(" OR ".join(conditions)), exprs, bin_expr, None, weight
    )
    return {
        (series, position): _locate_position(
            histograms[ranges.index((series, span.low, span.high)), 0], span.offset
        )
        for (series, position), span in spans.items()
    }


def _collect_histograms(
    df: DataFrame, exprs: Sequence[str], bin_expr: str, by: str | None, weight: str
) -> dict[tuple[int, int], Histogram]:
    """Collect histograms keyed by (index in `exprs`, group). The group is 0 if `by` is not set."""
    exploded_df = df.selectExpr(
        f"{by or 0} AS part",
        f"{weight} AS weight",
        f"posexplode({array_of(exprs, 'double')}) AS (place, value)",
    )
    bins_df = aggregate(
        exploded_df.where("value IS NOT NULL"),
        "place",
        "part",
        f"{bin_expr} AS cell",
        sizes="sum(weight)",
        lows="min(value)",
        highs="max(value)",
    )
    sorted_bins = bins_df.toArrow().to_pandas().sort_values("cell")
    return {
        key: Histogram(*(bins[field].to_numpy() for field in Histogram._fields))
        for key, bins in sorted_bins.groupby(["place", "part"])
    }
