"""Detect data drift by comparing column distributions between a reference and a live DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from highwater.functions.sql import (
    aggregate,
    alias_exprs,
    array,
    number,
    numbers,
    over,
    sum_exprs,
    with_columns,
)
from highwater.functions.tails import kolmogorov_p_value
from highwater.operators.buckets import build_adaptive_histogram
from highwater.operators.joins import salted_join
from highwater.operators.ordering import with_running_totals
from highwater.operators.quantiles import column_quantiles, evenly_spaced_quantiles
from highwater.operators.reshape import reindex_by_columns, melt, column_name_at
from highwater.runtime import create_small_df

# Drift is flagged above these thresholds. A KS distance needs at least MIN_SAMPLES values in each sample.
KS_THRESHOLD = 0.20
PSI_THRESHOLD = 0.10
MIN_SAMPLES = 20

PSI_BUCKETS = 10
PSI_SMOOTHING = 1e-6

_HAS_MIN_SAMPLES = f"(least(n_reference, n_live) >= {MIN_SAMPLES})"
_SAMPLE_COUNT_EXPRS = {"past": "count_if(NOT is_live)", "live": "count_if(is_live)"}
_ZERO_FILLED_COUNTS = {
    "n_reference": "coalesce(n_reference, 0)",
    "n_live": "coalesce(n_live, 0)",
}


def shared_numeric_columns(reference_df: DataFrame, live_df: DataFrame) -> list[str]:
    """Return the numeric columns common to both DataFrames, in reference schema order."""
    reference_cols, live_cols = (
        [f.name for f in df.schema if isinstance(f.dataType, NumericType)]
        for df in (reference_df, live_df)
    )
    return [name for name in reference_cols if name in live_cols]


def union_reference_and_live(
    reference_df: DataFrame, live_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union the given columns of both DataFrames with an `is_live` flag, as input for the KS functions."""
    return reference_df.selectExpr(*columns, "false AS is_live").union(
        live_df.selectExpr(*columns, "true AS is_live")
    )


def ks_test(
    samples_df: DataFrame, columns: Sequence[str], limit: float = KS_THRESHOLD
) -> DataFrame:
    """Compute each column's exact two-sample Kolmogorov-Smirnov (KS) distance and its asymptotic p-value."""
    distances_df = with_columns(
        reindex_by_columns(
            _compute_ks_distances(samples_df, columns, [], limit), columns, "factor"
        ),
        _ZERO_FILLED_COUNTS,
    )
    masked_df = with_columns(
        distances_df, {"ks_stat": f"IF({_HAS_MIN_SAMPLES}, ks_stat, NULL)"}
    )
    effective_size = "try_divide(double(n_reference) * n_live, n_reference + n_live)"
    scaled_df = masked_df.selectExpr("*", f"ks_stat * sqrt({effective_size}) AS scaled")
    return scaled_df.selectExpr(
        "factor",
        "n_reference",
        "n_live",
        "ks_stat",
        f"{kolmogorov_p_value('scaled')} AS p_value",
        f"{_HAS_MIN_SAMPLES} AND drifted AS drifted",
        f"IF({_HAS_MIN_SAMPLES}, NULL, 'Insufficient samples') AS note",
    )


def ks_by_group(
    samples_df: DataFrame,
    columns: Sequence[str],
    group_col: str,
    salt: str,
    limit: float = KS_THRESHOLD,
) -> DataFrame:
    """Compute the exact KS distance per group and column, where both samples have enough values.

    Groups with too few rows are filtered out before their values are counted. `salt` is the column
    used to salt the join and should vary within a group.
    """
    keyed_df = samples_df.where(f"{group_col} IS NOT NULL")
    eligible_groups_df = (
        aggregate(keyed_df, [group_col], _SAMPLE_COUNT_EXPRS)
        .where(f"least(past, live) >= {MIN_SAMPLES}")
        .select(group_col)
    )
    distances_df = _compute_ks_distances(
        salted_join(keyed_df, eligible_groups_df, group_col, salt),
        columns,
        [group_col],
        limit,
    ).where(_HAS_MIN_SAMPLES)
    return distances_df.selectExpr(
        group_col,
        f"{column_name_at(columns)} AS factor",
        "n_reference",
        "n_live",
        "ks_stat",
        "drifted",
    )


def approx_ks_distances(
    samples_df: DataFrame,
    columns: Sequence[str],
    tolerance: float,
    limit: float = KS_THRESHOLD,
) -> DataFrame:
    """Estimate each column's KS distance to within `tolerance`, in one or two passes and without sorting.

    The difference between the empirical CDFs is exact at each bucket's upper edge. A bucket is only
    split if the difference inside it could exceed the largest known one by more than the tolerance.
    """

    def needs_split(buckets: pd.DataFrame) -> np.ndarray:
        reference_shares, live_shares = _shares(buckets)
        cdf_diffs = np.cumsum(live_shares - reference_shares)
        return (
            np.maximum(cdf_diffs + reference_shares, live_shares - cdf_diffs)
            > np.abs(cdf_diffs).max() + tolerance
        )

    histograms = build_adaptive_histogram(
        melt(samples_df, columns, ["is_live"]),
        ["position"],
        needs_split,
        _SAMPLE_COUNT_EXPRS,
    )
    rows = []
    for position, column in enumerate(columns):
        sample_sizes, estimate = (0, 0), None
        if (buckets := histograms.get((position,))) is not None:
            sample_sizes, (reference_shares, live_shares) = (
                buckets.past.sum(),
                buckets.live.sum(),
            ), _shares(buckets)
            estimate = (
                min(1.0, np.abs(np.cumsum(live_shares - reference_shares)).max())
                if min(sample_sizes) >= MIN_SAMPLES
                else None
            )
        rows.append(
            (column, *sample_sizes, estimate, estimate is not None and estimate > limit)
        )
    schema = "feature string, n_reference bigint, n_live bigint, ks_estimate double, drifted boolean"
    return create_small_df(samples_df.sparkSession, rows, schema)


def with_drift_count(distances_df: DataFrame, group_col: str) -> DataFrame:
    """Add the number of drifted columns in each row's group."""
    return distances_df.selectExpr(
        "*", f"int(sum(int(drifted)) {over([group_col])}) AS drifted_factors"
    )


@dataclass(frozen=True)
class PsiBaseline:
    """Reference distribution for PSI: each column's quantile edges and the share of values in each bucket."""

    columns: Sequence[str]
    edges: list[list[float | None]]
    shares: list[list[float | None]]

    @classmethod
    def fit(
        cls,
        reference_df: DataFrame,
        columns: Sequence[str],
        num_buckets: int = PSI_BUCKETS,
    ) -> PsiBaseline:
        edges = list(
            column_quantiles(
                reference_df, columns, evenly_spaced_quantiles(num_buckets)
            ).values()
        )
        shares = [[None] * num_buckets for _ in columns]
        for position, total, *counts in _count_by_bucket(
            reference_df, columns, edges, []
        ).collect():
            shares[position] = [count / total for count in counts]
        return cls(columns, edges, shares)

    def compare(
        self, live_df: DataFrame, keys: Sequence[str] = (), limit: float = PSI_THRESHOLD
    ) -> DataFrame:
        """Compute the population stability index (PSI) per group and column.

        Uses a single aggregation, so `live_df` may be a streaming DataFrame. Values outside the
        reference range fall in no bucket; `outside_share` reports their proportion.
        """
        buckets = range(len(self.shares[0]))
        counts_df = _count_by_bucket(live_df, self.columns, self.edges, keys)
        smoothing = number(PSI_SMOOTHING)
        share_pairs = [
            (f"(n_{bucket} / n + {smoothing})", f"(shares[{bucket}] + {smoothing})")
            for bucket in buckets
        ]
        outside_share = f"(n - {sum_exprs(f'n_{bucket}' for bucket in buckets)}) / n"
        metric_exprs = {
            "factor": column_name_at(self.columns),
            "n_live": "n",
            "psi": sum_exprs(
                f"({actual} - {expected}) * ln({actual} / {expected})"
                for actual, expected in share_pairs
            ),
            "outside_share": f"IF(shares[0] IS NULL, NULL, {outside_share})",
        }
        with_baseline_df = counts_df.selectExpr(
            "*", f"{array(map(numbers, self.shares))}[position] AS shares"
        )
        psi_df = with_baseline_df.selectExpr(
            *keys, "position", *alias_exprs(metric_exprs)
        )
        return psi_df.selectExpr("*", f"(psi > {number(limit)}) IS TRUE AS alert")


def compute_psi(
    reference_df: DataFrame,
    live_df: DataFrame,
    columns: Sequence[str],
    limit: float = PSI_THRESHOLD,
) -> DataFrame:
    """Compute each column's population stability index, which is null if either sample has no values."""
    psi_df = (
        PsiBaseline.fit(reference_df, columns)
        .compare(live_df, limit=limit)
        .drop("factor")
    )
    reindexed_df = reindex_by_columns(psi_df, columns, "factor")
    return reindexed_df.selectExpr(
        "factor", "psi", "outside_share", "alert IS TRUE AS alert"
    )


def _count_by_bucket(
    df: DataFrame, columns: Sequence[str], edges: list[list], keys: Sequence[str]
) -> DataFrame:
    """Count the values in each bucket. Buckets include their lower edge; the last also includes its upper edge."""
    num_buckets = len(edges[0]) - 1
    edge_exprs = [
        f"{numbers(column_edges[i] for column_edges in edges)}[position]"
        for i in range(num_buckets + 1)
    ]
    bucket_index = sum_exprs(
        f"int(value >= {inner_edge})" for inner_edge in edge_exprs[1:num_buckets]
    )
    bucket_expr = f"IF(value >= {edge_exprs[0]} AND value <= {edge_exprs[num_buckets]}, {bucket_index}, -1)"
    bucketed_df = melt(df, columns, keys).selectExpr(
        *keys, "position", f"{bucket_expr} AS bucket"
    )
    count_exprs = {f"n_{i}": f"sum(int(bucket = {i}))" for i in range(num_buckets)}
    return aggregate(bucketed_df, [*keys, "position"], {"n": "count(*)"} | count_exprs)


def _compute_ks_distances(
    samples_df: DataFrame, columns: Sequence[str], keys: Sequence[str], limit: float
) -> DataFrame:
    """Compute the exact KS distance per group and column.

    The CDFs are compared as integers over a common denominator, so `limit` is applied without rounding error.
    """
    group_keys = [*keys, "position"]
    counts_df = aggregate(
        melt(samples_df, columns, [*keys, "is_live"]),
        [*group_keys, "value"],
        _SAMPLE_COUNT_EXPRS,
    )
    cumulative_df = with_running_totals(
        counts_df, group_keys, ["value"], list(_SAMPLE_COUNT_EXPRS)
    )
    diff_expr = f"abs({_decimal_product('running_past', 'total_live')} - {_decimal_product('running_live', 'total_past')})"
    size_exprs = {"n_reference": "max(total_past)", "n_live": "max(total_live)"}
    max_diff_df = aggregate(
        cumulative_df, group_keys, size_exprs | {"gap": f"max({diff_expr})"}
    )
    common_denominator = _decimal_product("n_reference", "n_live")
    limit_fraction = Fraction(str(limit))
    return max_diff_df.selectExpr(
        *group_keys,
        "n_reference",
        "n_live",
        f"try_divide(double(gap), double({common_denominator})) AS ks_stat",
        f"gap * {limit_fraction.denominator} > {common_denominator} * {limit_fraction.numerator} AS drifted",
    )


def _shares(buckets: pd.DataFrame) -> list[np.ndarray]:
    """Return each bucket's share of the reference values and of the live values."""
    return [
        buckets[count_col].to_numpy() / max(buckets[count_col].sum(), 1)
        for count_col in _SAMPLE_COUNT_EXPRS
    ]


def _decimal_product(left: str, right: str) -> str:
    return f"(CAST({left} AS decimal(15)) * CAST({right} AS decimal(15)))"
