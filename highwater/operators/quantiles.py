"""Scalable quantiles, computed in one or two passes without sorting.

Spark's `percentile` collects all distinct values of a group in one task. Here, histogram counts
locate the bucket containing each target rank, and only those buckets are refined.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from highwater.operators.buckets import build_adaptive_histogram
from highwater.operators.reshape import melt
from highwater.runtime import create_small_df

MEDIAN = Fraction(1, 2)

Quantiles = Sequence[Fraction | float]


def evenly_spaced_quantiles(num_intervals: int) -> list[Fraction]:
    """Return the probabilities 0, 1/num_intervals, ..., 1."""
    return [Fraction(step, num_intervals) for step in range(num_intervals + 1)]


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], probabilities: Quantiles
) -> dict[tuple, list[float]]:
    """Compute linearly interpolated quantiles of `value` per group. Values must be finite and `keys` low-cardinality."""

    def get_target_ranks(buckets: pd.DataFrame) -> list[Fraction]:
        max_rank = int(buckets.n.sum()) - 1
        return [Fraction(str(probability)) * max_rank for probability in probabilities]

    def find_target_buckets(buckets: pd.DataFrame) -> np.ndarray:
        return _find_rank_buckets(
            buckets,
            [(math.floor(rank), math.ceil(rank)) for rank in get_target_ranks(buckets)],
        )

    def interpolate(buckets: pd.DataFrame) -> list[float]:
        bounds = (
            map(Fraction, pair)
            for pair in buckets.low.to_numpy()[find_target_buckets(buckets)]
        )
        return [
            float(lower + (upper - lower) * (rank % 1))
            for (lower, upper), rank in zip(bounds, get_target_ranks(buckets))
        ]

    histograms = build_adaptive_histogram(
        df,
        keys,
        lambda buckets: np.isin(np.arange(len(buckets)), find_target_buckets(buckets)),
    )
    return {group: interpolate(buckets) for group, buckets in histograms.items()}


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Quantiles
) -> dict[str, list[float | None]]:
    """Exact quantiles of each column's non-missing values; None where it has none."""
    quantiles = exact_quantiles(melt(df, columns), ["position"], probabilities)
    return {
        column: quantiles.get((position,), [None] * len(probabilities))
        for position, column in enumerate(columns)
    }


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    return {
        column: median
        for column, (median,) in column_quantiles(df, columns, [MEDIAN]).items()
    }


def approx_percentiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int], rank_error: float
) -> DataFrame:
    """Estimate each percentile per `feature` as an observed value within `rank_error * n` of the target rank."""

    def find_target_buckets(buckets: pd.DataFrame) -> np.ndarray:
        count = int(buckets.n.sum())
        return _find_rank_buckets(
            buckets,
            [
                max(math.ceil(Fraction(percent * count, 100)) - 1, 0)
                for percent in percents
            ],
        )

    def needs_refinement(buckets: pd.DataFrame) -> np.ndarray:
        return np.isin(np.arange(len(buckets)), find_target_buckets(buckets)) & (
            buckets.n > rank_error * buckets.n.sum()
        )

    histograms = build_adaptive_histogram(
        melt(df, columns), ["position"], needs_refinement
    )
    rows = []
    for position, column in enumerate(columns):
        count, estimates = 0, [None] * len(percents)
        if (buckets := histograms.get((position,))) is not None:
            count, estimates = (
                buckets.n.sum(),
                buckets.low.iloc[find_target_buckets(buckets)],
            )
        rows += [
            (column, percent, count, estimate)
            for percent, estimate in zip(percents, estimates)
        ]
    return create_small_df(
        df.sparkSession, rows, "feature string, percent int, n bigint, estimate double"
    )


def _find_rank_buckets(buckets: pd.DataFrame, ranks: Sequence) -> np.ndarray:
    """Return the index of the bucket containing each rank. Indices and ranks are both 0-based."""
    return np.searchsorted(buckets.n.to_numpy().cumsum(), ranks, side="right")
