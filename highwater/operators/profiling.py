"""Column profiling, overall and per risk level: summary statistics and data for distribution plots.

Two-pass operations broadcast their first-pass results, which have only one row per column and level.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highwater.domain import RISK_LEVELS
from highwater.functions.levels import encode_level
from highwater.functions.ratings import finite_or_null, is_present
from highwater.functions.sql import (
    aggregate,
    array,
    number,
    numbers,
    over,
    struct,
    text,
    sum_exprs,
    explode_variants,
)
from highwater.operators.quantiles import column_medians, exact_quantiles
from highwater.operators.reshape import (
    reindex_by_columns,
    melt,
    melt_all,
    column_name_at,
)
from highwater.runtime import create_small_df

HISTOGRAM_BINS = 25
DENSITY_POINTS = 200
WHISKER_IQR_MULTIPLIER = 1.5

# Values within this tolerance of a bin edge or an outlier fence are treated as equal to it.
_EDGE_TOLERANCE = "1e-9D"
_GROUP_KEYS = ["position", "code"]


def count_invalid_values(
    df: DataFrame, ranges: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Count each column's null, NaN and infinite values, and the finite ones outside its range."""
    lower_bound, upper_bound = (
        f"{numbers(bounds)}[position]" for bounds in zip(*ranges.values())
    )
    agg_exprs = {
        "n_rows": "count(*)",
        "n_null": "count_if(value IS NULL)",
        "n_nan": "count_if(isnan(value))",
        "n_infinite": "count_if(abs(value) = double('inf'))",
        "n_out_of_range": f"count_if({is_present('value')} AND (value < {lower_bound} OR value > {upper_bound}))",
    }
    counts_df = reindex_by_columns(
        aggregate(melt_all(df, ranges), ["position"], agg_exprs), ranges, "column_name"
    )
    zero_filled_df = counts_df.selectExpr(
        "column_name", *(f"coalesce({name}, 0) AS {name}" for name in agg_exprs)
    )
    return zero_filled_df.selectExpr("*", "n_null + n_nan + n_infinite = 0 AS complete")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, minimum, exact median and maximum of each column."""
    agg_exprs = {
        "n": "count(*)",
        "mean": "avg(value)",
        "std": "stddev_samp(value)",
        "low": "min(value)",
        "high": "max(value)",
    }
    stats_df = reindex_by_columns(
        aggregate(melt(df, columns), ["position"], agg_exprs), columns, "factor"
    )
    median = f"{numbers(column_medians(df, columns).values())}[position]"
    return stats_df.selectExpr(
        "factor",
        "coalesce(n, 0) AS n",
        "mean",
        "std",
        "low AS min_value",
        f"{median} AS median",
        "high AS max_value",
    )


def class_balance(df: DataFrame, label_col: str) -> DataFrame:
    """Return each level's count, percentage and balanced class weight."""
    counts_df = aggregate(
        df,
        [],
        {level: f"count_if({label_col} = {text(level)})" for level in RISK_LEVELS},
    )
    total = f"double({' + '.join(RISK_LEVELS)})"
    return explode_variants(
        counts_df, ({"level": text(level), "n": level} for level in RISK_LEVELS)
    ).selectExpr(
        "level",
        "n",
        f"try_divide(100D * n, {total}) AS percent",
        f"try_divide({total}, {len(RISK_LEVELS)} * n) AS weight",
        "IF(Low > 0, try_divide(Low, High), NULL) AS high_to_low",
    )


def histograms(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    num_bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute density histograms per column and level, each over its own range and including empty bins."""
    long_df = _melt_by_level(df, columns, label_col)
    margin = "IF(min(value) = max(value), 0.5D, 0D)"
    ranges_df = aggregate(
        long_df,
        _GROUP_KEYS,
        {"range_low": f"min(value) - {margin}", "range_high": f"max(value) + {margin}"},
    )
    scaled_value = (
        f"try_divide({num_bins} * (value - range_low), range_high - range_low)"
    )
    bin_index = f"int(least(floor({scaled_value} + {_EDGE_TOLERANCE}), {num_bins - 1}))"
    binned_df = long_df.join(F.broadcast(ranges_df), _GROUP_KEYS).selectExpr(
        *ranges_df.columns, f"{bin_index} AS bin"
    )
    counts_df = aggregate(binned_df, binned_df.columns, {"n": "count(*)"})
    agg_exprs = {
        "counts": "map_from_entries(collect_list(struct(bin, n)))",
        "size": "sum(n)",
    }
    histograms_df = aggregate(counts_df, ranges_df.columns, agg_exprs)
    bin_count = "coalesce(try_element_at(counts, bin), 0)"
    return histograms_df.selectExpr(
        "*", f"explode(sequence(0, {num_bins - 1})) AS bin"
    ).selectExpr(
        *_group_name_exprs(columns),
        "bin",
        "range_low",
        "range_high",
        f"{bin_count} AS n",
        f"try_divide({bin_count} / size, (range_high - range_low) / {num_bins}) AS density",
    )


def box_plots(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per column and level."""
    long_df = _melt_by_level(df, columns, label_col)
    rows = [
        (*group, *quartiles)
        for group, quartiles in exact_quantiles(
            long_df, _GROUP_KEYS, [0.25, 0.5, 0.75]
        ).items()
    ]
    quartiles_df = create_small_df(
        df.sparkSession,
        rows,
        "position int, code int, q1 double, median double, q3 double",
    )
    fence_offset = f"{number(WHISKER_IQR_MULTIPLIER)} * (q3 - q1)"
    is_inlier = f"value >= q1 - {fence_offset} - {_EDGE_TOLERANCE} AND value <= q3 + {fence_offset} + {_EDGE_TOLERANCE}"
    masked_df = long_df.join(F.broadcast(quartiles_df), _GROUP_KEYS).selectExpr(
        "*", f"IF({is_inlier}, value, NULL) AS inlier"
    )
    agg_exprs = {
        "n": "count(*)",
        "inliers": "count(inlier)",
        "low": "min(inlier)",
        "high": "max(inlier)",
    }
    return aggregate(masked_df, quartiles_df.columns, agg_exprs).selectExpr(
        *_group_name_exprs(columns),
        "n",
        "q1",
        "median",
        "q3",
        "least(low, q1) AS whisker_low",
        "greatest(high, q3) AS whisker_high",
        "n - inliers AS outliers",
    )


def density_curves(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    num_points: int = DENSITY_POINTS,
) -> DataFrame:
    """Compute Gaussian KDEs using Scott's rule, normalised so that each column's curves have a total area of one.

    The kernel is evaluated once per distinct value, weighted by that value's frequency.
    """
    long_df = _melt_by_level(df, columns, label_col)
    bandwidth = "stddev_samp(value) * pow(count(*), -0.2D)"
    agg_exprs = {"n": "count(*)", "low": "min(value)", "high": "max(value)"}
    stats_df = aggregate(long_df, _GROUP_KEYS, agg_exprs | {"bandwidth": bandwidth})
    stats_df = stats_df.selectExpr(
        "*", f"sum(n) {over(['position'])} AS overall"
    ).filter("low < high AND bandwidth > 0")
    grid_df = (
        aggregate(long_df, [*_GROUP_KEYS, "value"], {"copies": "count(*)"})
        .join(F.broadcast(stats_df), _GROUP_KEYS)
        .selectExpr("*", f"explode(sequence(0, {num_points - 1})) AS point")
        .selectExpr(
            "*",
            f"low - 3 * bandwidth + point * (high - low + 6 * bandwidth) / {num_points - 1} AS x",
        )
    )
    kernel = "copies * exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()) * overall)"
    curves_df = aggregate(
        grid_df,
        [*_GROUP_KEYS, "point", "bandwidth", "x"],
        {"density": f"sum({kernel})"},
    )
    return curves_df.selectExpr(
        *_group_name_exprs(columns),
        "point",
        "bandwidth",
        "x",
        "IF(density < 1e-12D, 0D, density) AS density",
    )


def top_values_per_row(
    df: DataFrame, key: str, columns: Sequence[str], top_n: int
) -> DataFrame:
    """Return each row's `top_n` highest values as `ratings`, and their column names as `factors`."""
    entries = (
        struct(
            {
                "rating": finite_or_null(column),
                "precedence": -position,
                "factor": text(column),
            }
        )
        for position, column in enumerate(columns)
    )
    num_present = sum_exprs(f"int({is_present(column)} IS TRUE)" for column in columns)
    top_entries = (
        f"slice(sort_array({array(entries)}, false), 1, least({top_n}, {num_present}))"
    )
    return df.selectExpr(key, f"{top_entries} AS best").selectExpr(
        key, "best.factor AS factors", "best.rating AS ratings"
    )


def _melt_by_level(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    return melt(
        df.selectExpr(*columns, f"{encode_level(label_col)} AS code"), columns, ["code"]
    )


def _group_name_exprs(columns: Sequence[str]) -> list[str]:
    return [
        f"{column_name_at(columns)} AS feature",
        f"{column_name_at(RISK_LEVELS, 'code')} AS level",
    ]
