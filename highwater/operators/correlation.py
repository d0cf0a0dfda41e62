"""Pearson correlation operators: significance tests, target leakage checks, correlation matrix and VIF."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from highwater.domain import LEAKAGE_THRESHOLD, SIGNIFICANCE_LEVEL
from highwater.errors import LeakageError
from highwater.functions.ratings import finite_or_null, is_present
from highwater.functions.sql import aggregate, case_when, number, over, with_columns
from highwater.functions.tails import correlation_p_value
from highwater.operators.reshape import reindex_by_columns, melt, column_name_at
from highwater.runtime import create_small_df

# Variance inflation factor (VIF) thresholds. A VIF above PERFECT_FIT_VIF is treated as perfect collinearity.
SEVERE_VIF_THRESHOLD = 10
MODERATE_VIF_THRESHOLD = 5
PERFECT_FIT_VIF = 1e10

_MOMENT_COLUMNS = (
    "n",
    "mean_a",
    "mean_b",
    "squares_a",
    "squares_b",
    "products",
    "min_a",
    "max_a",
    "min_b",
    "max_b",
)


def pearson(x: str, y: str) -> str:
    """Return a SQL aggregate for the Pearson correlation, which is null if either column is constant.

    Both columns must be null in the same rows.
    """
    corr_expr = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"IF(min({x}) < max({x}) AND min({y}) < max({y}), {_snap_correlation(corr_expr)}, NULL)"


def correlate_with_target(
    df: DataFrame, columns: Sequence[str], target: str, name_col: str
) -> DataFrame:
    """Compute each column's `correlation` with the target over the `n` rows where both are present."""
    labeled_df = df.filter(is_present(target)).selectExpr(
        *columns, f"double({target}) AS _target"
    )
    long_df = melt(labeled_df, columns, ["_target"])
    corr_df = aggregate(
        long_df,
        ["position"],
        {"n": "count(*)", "correlation": pearson("value", "_target")},
    )
    return reindex_by_columns(corr_df, columns, name_col).selectExpr(
        name_col, "coalesce(n, 0) AS n", "correlation"
    )


def with_p_value(corr_df: DataFrame) -> DataFrame:
    """Add the `p_value` for a test of zero correlation. Correlations with fewer than three pairs are set to null."""
    testable_df = with_columns(
        corr_df, {"correlation": "IF(n >= 3, correlation, NULL)"}
    )
    return testable_df.withColumn("p_value", correlation_p_value("correlation", "n"))


def correlation_tests(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    tested_df = with_p_value(correlate_with_target(df, columns, target, "factor"))
    return tested_df.selectExpr(
        "*", f"(p_value < {number(alpha)}) IS TRUE AS significant"
    )


def leaks(correlation: str, threshold: float = LEAKAGE_THRESHOLD) -> str:
    return f"((abs({correlation}) >= {number(threshold)}) IS TRUE)"


def leakage_report(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
    threshold: float = LEAKAGE_THRESHOLD,
) -> DataFrame:
    """Flag target leakage: columns whose absolute correlation with the target is at least `threshold`."""
    corr_df = correlate_with_target(df, columns, target, "feature")
    flagged_df = with_columns(corr_df, {"leaks": leaks("correlation", threshold)})
    return flagged_df.selectExpr("*", f"NOT bool_or(leaks) {over()} AS gate_passed")


def require_no_leakage(report_df: DataFrame) -> None:
    """Raise a `LeakageError` listing the flagged columns if the leakage report has any."""
    if (
        leaking_rows := report_df.filter("leaks")
        .select("feature", "correlation")
        .collect()
    ):
        details = ", ".join(f"{name} (r = {r:.3f})" for name, r in sorted(leaking_rows))
        raise LeakageError(f"Stand-ins for the target: {details}")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of each column pair (`earlier`, `later`) over the `n` rows where both are present."""
    corr_expr = "try_divide(products, sqrt(squares_a) * sqrt(squares_b))"
    return (
        _compute_pairwise_moments(df, columns)
        .filter("a < b")
        .selectExpr(
            f"{column_name_at(columns, 'a')} AS earlier",
            f"{column_name_at(columns, 'b')} AS later",
            "bigint(n) AS n",
            f"IF(min_a < max_a AND min_b < max_b, {_snap_correlation(corr_expr)}, NULL) AS correlation",
        )
    )


def variance_inflation(
    df: DataFrame, columns: Sequence[str], centred: bool = False
) -> DataFrame:
    """Compute each column's variance inflation factor over the rows with no missing values.

    All the least-squares regressions are solved from one small Gram matrix. They have no
    intercept unless `centred` is set. Constant columns are excluded.
    """
    complete_df = df.filter(" AND ".join(map(is_present, columns)))
    gram, nonconstant_indices, row_count = np.zeros((len(columns), len(columns))), [], 0
    for pair in (
        _compute_pairwise_moments(complete_df, columns).filter("n > 0").collect()
    ):
        offset = 0 if centred else pair.n * pair.mean_a * pair.mean_b
        gram[pair.a, pair.b] = gram[pair.b, pair.a] = pair.products + offset
        row_count = int(pair.n)
        if pair.a == pair.b and pair.min_a < pair.max_a:
            nonconstant_indices.append(pair.a)
    nonconstant_indices = (
        sorted(nonconstant_indices) if len(nonconstant_indices) > 1 else []
    )
    vifs = _compute_vifs(gram[np.ix_(nonconstant_indices, nonconstant_indices)])
    rows = [
        (columns[position], row_count, vif)
        for position, vif in zip(nonconstant_indices, vifs)
    ]
    concern_cases = [
        (f"vif IS NULL OR vif > {SEVERE_VIF_THRESHOLD}", "'SEVERE'"),
        (f"vif > {MODERATE_VIF_THRESHOLD}", "'MODERATE'"),
    ]
    report_df = create_small_df(
        df.sparkSession, rows, "factor string, n bigint, vif double"
    )
    return with_columns(report_df, {"concern": case_when(concern_cases, "'LOW'")})


def _compute_vifs(gram: np.ndarray) -> Iterator[float | None]:
    norms = np.sqrt(np.diag(gram))
    normalized = gram / np.outer(norms, norms)
    for position in range(len(normalized)):
        others = np.arange(len(normalized)) != position
        cross_products = normalized[others, position]
        unexplained = (
            1
            - cross_products
            @ np.linalg.lstsq(
                normalized[np.ix_(others, others)], cross_products, rcond=1e-13
            )[0]
        )
        yield (
            max(1.0, float(1 / unexplained))
            if unexplained * PERFECT_FIT_VIF >= 1
            else None
        )


def _snap_correlation(corr_expr: str) -> str:
    """Snap a correlation to 1 or -1 when it differs only by floating-point error."""
    return f"IF(abs({corr_expr}) > 1 - 1e-14D, signum({corr_expr}), {corr_expr})"


def _compute_pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute centred sums for each pair of column positions `a <= b`, over the rows where both are present.

    Each partition is reduced with matrix products, which avoids over a thousand separate aggregates.
    """
    values_df = df.selectExpr(
        *(
            f"double({finite_or_null(column)}) AS c{i}"
            for i, column in enumerate(columns)
        )
    )
    num_columns = len(columns)
    schema = "a int, b int, " + ", ".join(
        f"{moment} double" for moment in _MOMENT_COLUMNS
    )
    partials_df = values_df.mapInArrow(
        lambda batches: _compute_partition_moments(batches, num_columns), schema
    )
    pair_window = over(["a", "b"])
    offset_exprs = {
        f"off_{side}": f"mean_{side} - try_divide(sum(n * mean_{side}) {pair_window}, sum(n) {pair_window})"
        for side in "ab"
    }
    agg_exprs = {"n": "sum(n)", "products": "sum(products + n * off_a * off_b)"}
    for side in "ab":
        agg_exprs[f"mean_{side}"] = f"try_divide(sum(n * mean_{side}), sum(n))"
        agg_exprs[f"squares_{side}"] = (
            f"sum(squares_{side} + n * off_{side} * off_{side})"
        )
        agg_exprs[f"min_{side}"] = f"min(min_{side})"
        agg_exprs[f"max_{side}"] = f"max(max_{side})"
    return aggregate(with_columns(partials_df, offset_exprs), ["a", "b"], agg_exprs)


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], num_columns: int
) -> Iterator[pa.RecordBatch]:
    """Compute the pairwise moments of one partition.

    Entry [a, b] of each matrix describes column a over the rows where column b is also present.
    """
    n, sums, squares, products = np.zeros((4, num_columns, num_columns))
    mins = np.full((num_columns, num_columns), np.inf)
    maxs = np.full((num_columns, num_columns), -np.inf)
    shift = np.zeros(num_columns)
    for batch in batches:
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        present = ~np.isnan(values)
        # Shift each column by the mean of its first batch with values to avoid catastrophic cancellation.
        shift = np.where(
            n.diagonal() > 0,
            shift,
            np.nansum(values, axis=1) / np.maximum(present.sum(axis=1), 1),
        )
        shifted = np.where(present, values - shift[:, None], 0.0)
        weights = present.astype(float)
        n += weights @ weights.T
        sums += shifted @ weights.T
        squares += shifted**2 @ weights.T
        products += shifted @ shifted.T
        for b in range(num_columns):
            paired_values = values.compress(present[b], axis=1)
            mins[:, b] = np.fmin(
                mins[:, b], np.fmin.reduce(paired_values, axis=1, initial=np.inf)
            )
            maxs[:, b] = np.fmax(
                maxs[:, b], np.fmax.reduce(paired_values, axis=1, initial=-np.inf)
            )
    offsets = sums / np.maximum(n, 1)
    means = shift[:, None] + offsets
    squares = squares - sums * offsets
    products = products - sums * offsets.T
    a, b = np.triu_indices(num_columns)
    matrices = (
        n,
        means,
        means.T,
        squares,
        squares.T,
        products,
        mins,
        maxs,
        mins.T,
        maxs.T,
    )
    columns = [
        a.astype("int32"),
        b.astype("int32"),
        *(matrix[a, b] for matrix in matrices),
    ]
    yield pa.record_batch(columns, ["a", "b", *_MOMENT_COLUMNS])
