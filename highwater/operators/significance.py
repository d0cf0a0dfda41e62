"""Statistical tests of the association between feature columns and the risk level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from highwater.domain import RISK_LEVELS, SIGNIFICANCE_LEVEL
from highwater.functions.levels import encode_level
from highwater.functions.ratings import finite_or_null
from highwater.functions.sql import (
    aggregate,
    array,
    number,
    numbers,
    over,
    text,
    sum_exprs,
    with_columns,
)
from highwater.functions.tails import chi_square_p_value, f_p_value
from highwater.operators.quantiles import column_quantiles, evenly_spaced_quantiles
from highwater.operators.reshape import (
    reindex_by_columns,
    melt,
    melt_all,
    column_name_at,
)
from highwater.runtime import add_codegen_barrier

LEVEL_COUNT_COLUMNS = tuple(f"n_{level.lower()}" for level in RISK_LEVELS)


def compute_anova_stats(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Compute `n`, `mean`, population `deviation` and the one-way ANOVA `f_statistic` per column position.

    `levels` is the number of risk levels in the input, and `all_vary` is true if the column has at
    least two distinct values within every level. F is null where it is undefined or infinite.
    """
    agg_functions = {
        "n": "count",
        "mean": "avg",
        "variance": "var_pop",
        "low": "min",
        "high": "max",
    }
    agg_exprs = {
        name: f"{function}({finite_or_null('value')})"
        for name, function in agg_functions.items()
    }
    long_df = melt_all(
        add_codegen_barrier(_with_level_code(df, columns, label_col)),
        columns,
        ["_code"],
    )
    group_stats_df = aggregate(long_df, ["position", "_code"], agg_exprs)
    column_window = over(["position"])
    sum_squares_df = aggregate(
        group_stats_df.selectExpr(
            "*",
            f"try_divide(sum(n * mean) {column_window}, sum(n) {column_window}) AS overall",
        ),
        ["position"],
        {
            "n": "sum(n)",
            "levels": "count(*)",
            "groups": "count_if(n > 0)",
            "all_vary": "bool_and((low < high) IS TRUE)",
            "mean": "IF(min(low) < max(high), max(overall), min(low))",
            "between": "IF(min(low) < max(high), sum(n * pow(mean - overall, 2)), 0D)",
            "inside": "sum(IF(low < high, n * variance, 0D))",
        },
    )
    return sum_squares_df.selectExpr(
        "position",
        "n",
        "levels",
        "all_vary",
        "mean",
        "sqrt(try_divide(`between` + inside, n)) AS deviation",
        f"{finite_or_null('try_divide(`between` * (n - groups), inside * (groups - 1))')} AS f_statistic",
    )


def rank_features(
    df: DataFrame, columns: Sequence[str], label_col: str, top_k: int
) -> DataFrame:
    """Rank columns by F-statistic, mark the `top_k` as `selected`, and return their `centre` and `spread` for scaling."""
    ranked_df = reindex_by_columns(
        compute_anova_stats(df, columns, label_col), columns, "feature"
    ).selectExpr(
        "feature",
        "mean AS centre",
        "IF(deviation = 0, 1D, deviation) AS spread",
        "f_statistic",
        f"{_rank_by('f_statistic')} AS rank",
    )
    return ranked_df.selectExpr("*", f"rank <= {top_k} AS selected")


def anova(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run a one-way ANOVA on each column to test whether its mean differs between risk levels."""
    stats_df = reindex_by_columns(
        compute_anova_stats(df, columns, label_col), columns, "factor"
    )
    masked_df = with_columns(
        stats_df,
        {"n": "coalesce(n, 0)", "f_statistic": "IF(all_vary, f_statistic, NULL)"},
    )
    result_df = masked_df.withColumn(
        "p_value", f_p_value("f_statistic", "levels - 1", "n - levels")
    )
    result_exprs = _test_result_exprs(
        "f_statistic", alpha, "Insufficient data or zero variance"
    )
    return result_df.selectExpr("factor", "n", "f_statistic", "p_value", *result_exprs)


def quantile_contingency(
    df: DataFrame, columns: Sequence[str], label_col: str, bins: int = 3
) -> DataFrame:
    """Bin each column by quantile and count the rows per bin and risk level.

    Bins include their upper edge. Duplicate edges are dropped, so a constant column has no bins.
    """
    quantiles = column_quantiles(df, columns, evenly_spaced_quantiles(bins))
    edges = [sorted(set(quantiles[column]) - {None}) for column in columns]
    edges_expr = f"{array(map(numbers, edges))}[position]"
    bin_expr = sum_exprs(
        f"int((value > get({edges_expr}, {edge_index})) IS TRUE)"
        for edge_index in range(1, bins)
    )
    binned_df = melt(
        _with_level_code(df, columns, label_col), columns, ["_code"]
    ).selectExpr("position", "_code", f"{bin_expr} AS bin")
    count_exprs = {
        name: f"count_if(_code = {code})"
        for code, name in enumerate(LEVEL_COUNT_COLUMNS)
    }
    counts_df = aggregate(binned_df, ["position", "bin"], count_exprs)
    return counts_df.filter(f"size({edges_expr}) > 1").selectExpr(
        "position",
        f"{column_name_at(columns)} AS factor",
        "bin",
        f"get({edges_expr}, bin) AS edge_low",
        f"get({edges_expr}, bin + 1) AS edge_high",
        *LEVEL_COUNT_COLUMNS,
    )


def chi_square(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    bins: int = 3,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Test each quantile-binned column for independence from the risk level, with Yates' correction for 2 x 2 tables."""
    cells_df = quantile_contingency(df, columns, label_col, bins).selectExpr(
        "position",
        "bin",
        f"{sum_exprs(LEVEL_COUNT_COLUMNS)} AS in_bin",
        f"posexplode({array(LEVEL_COUNT_COLUMNS)}) AS (code, observed)",
    )
    column_window = over(["position"])
    expected_expr = f"double(in_bin) * sum(observed) {over(['position', 'code'])} / sum(observed) {column_window}"
    cells_df = (
        cells_df.repartition("position")
        .selectExpr("*", f"{expected_expr} AS expected")
        .filter("expected > 0")
    )
    sums_df = aggregate(
        cells_df,
        ["position"],
        {
            "dof": "(size(collect_set(bin)) - 1) * (size(collect_set(code)) - 1)",
            "plain": "sum(pow(observed - expected, 2) / expected)",
            "corrected": "sum(pow(greatest(abs(observed - expected) - 0.5D, 0D), 2) / expected)",
        },
    )
    statistic_exprs = {
        "chi2": "CASE WHEN dof = 1 THEN corrected WHEN dof > 1 THEN plain END",
        "dof": "IF(dof > 0, dof, NULL)",
    }
    stats_df = with_columns(
        reindex_by_columns(sums_df, columns, "factor"), statistic_exprs
    )
    result_df = stats_df.withColumn("p_value", chi_square_p_value("chi2", "dof"))
    return result_df.selectExpr(
        "factor",
        "chi2",
        "dof",
        "p_value",
        *_test_result_exprs("chi2", alpha, "Insufficient bins"),
    )


def _with_level_code(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    return df.selectExpr(*columns, f"{encode_level(label_col)} AS _code")


def _rank_by(statistic_col: str) -> str:
    """Build a descending rank expression that ignores floating-point error and breaks ties by column position."""
    return f"row_number() {over(order=f'round({statistic_col}, 9) DESC NULLS LAST, position')}"


def _test_result_exprs(statistic_col: str, alpha: float, note: str) -> list[str]:
    return [
        f"(p_value < {number(alpha)}) IS TRUE AS significant",
        f"IF({statistic_col} IS NULL, {text(note)}, NULL) AS note",
        f"{_rank_by(statistic_col)} AS rank",
    ]
