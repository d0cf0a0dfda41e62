"""Stratified train/test splitting and data quality checks on the result."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

from pyspark.sql import DataFrame

from highwater.domain import FACTORS, RISK_LEVELS, ROW_AGGREGATE_COLUMNS, SEED, TARGET
from highwater.errors import SchemaError
from highwater.functions.levels import to_risk_level
from highwater.functions.ratings import filled, is_missing, is_present
from highwater.functions.sql import (
    aggregate,
    alias_exprs,
    array,
    number,
    struct,
    text,
    sum_exprs,
)
from highwater.operators.joins import salted_join
from highwater.operators.quantiles import (
    MEDIAN,
    column_quantiles,
    evenly_spaced_quantiles,
)
from highwater.operators.reshape import melt
from highwater.operators.sampling import HOLDOUT_FRACTION, with_holdout

# Target quantiles used as the upper bounds of the Low and Medium levels.
TERTILES = (0.33333, 0.66667)

# Quality check thresholds: the allowed error in the test fraction, and the expected statistics of unscaled ratings.
TEST_FRACTION_TOLERANCE = Fraction(1, 100)
RAW_MEAN_RANGE = (3.0, 7.0)
RAW_MIN_STDDEV = 1.5


@dataclass(frozen=True)
class Split:
    """Train and test rows, imputed and assigned a `risk_level` using medians and cut points from the training set."""

    rows: DataFrame
    medians: dict[str, float | None]
    cuts: list[float | None]

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split = 'test'")


def stratified_split(
    df: DataFrame,
    key_col: str,
    factors: Sequence[str] = FACTORS,
    target_col: str = TARGET,
    test_share: Fraction | float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> Split:
    """Hold out `test_share` of each target decile as the test set. Rows with a missing target are dropped."""
    labelled_df = df.filter(is_present(target_col))
    min_target, *deciles = column_quantiles(
        labelled_df, [target_col], evenly_spaced_quantiles(10)
    )[target_col]
    stratum_expr = sum_exprs(
        f"int({target_col} > {number(edge)})"
        for edge in sorted(set(deciles) - {min_target})
    )
    assigned_df = with_holdout(
        labelled_df.selectExpr("*", f"{stratum_expr} AS stratum"),
        key_col,
        "stratum",
        test_share,
        seed,
    )

    train_quantiles = column_quantiles(
        assigned_df.filter("NOT holdout"), [*factors, target_col], [MEDIAN, *TERTILES]
    )
    medians = {factor: train_quantiles[factor][0] for factor in factors}
    cuts = _round_cuts(train_quantiles[target_col][1:])
    split_df = assigned_df.selectExpr(
        key_col,
        "stratum",
        "IF(holdout, 'test', 'train') AS split",
        *alias_exprs(
            {factor: filled(factor, median) for factor, median in medians.items()}
        ),
        target_col,
        f"{to_risk_level(target_col, cuts)} AS risk_level",
    )
    return Split(split_df, medians, cuts)


def compute_tertile_cuts(df: DataFrame, target_col: str = TARGET) -> list[float | None]:
    """Return the two cut points that divide the target into three levels of roughly equal size."""
    return _round_cuts(column_quantiles(df, [target_col], TERTILES)[target_col])


def require_model_columns(
    columns: Sequence[str], factors: Sequence[str] = FACTORS
) -> None:
    """Raise `SchemaError` if a factor column is missing or a row-level aggregate column is present."""
    missing_cols = [factor for factor in factors if factor not in columns]
    forbidden_cols = [
        column for column in columns if column.lower() in ROW_AGGREGATE_COLUMNS
    ]
    if missing_cols or forbidden_cols:
        raise SchemaError(
            f"Absent factors: {missing_cols}; forbidden columns: {forbidden_cols}"
        )


def find_overlapping_rows(
    split: Split, key_col: str, match_cols: Sequence[str] = (*FACTORS, TARGET)
) -> DataFrame:
    """Return the test rows that match a training row on `match_cols`, with `train_matches` and `first_train_id`.

    The training set is first aggregated to one row per join key, so duplicates do not fan out in the join.
    """
    join_key_expr = f"{array(match_cols)} AS content"
    agg_exprs = {"train_matches": "count(*)", "first_train_id": f"min({key_col})"}
    train_counts_df = aggregate(
        split.train.selectExpr(key_col, join_key_expr), ["content"], agg_exprs
    )
    return salted_join(
        split.test.selectExpr(key_col, "risk_level", join_key_expr),
        train_counts_df,
        "content",
        salt=key_col,
    ).drop("content")


def run_quality_checks(
    split: Split,
    factors: Sequence[str] = FACTORS,
    target_col: str = TARGET,
    test_share: Fraction | float = HOLDOUT_FRACTION,
) -> DataFrame:
    """Return one row per check with its `observed` value and `passed` flag, which is null for class proportions."""
    value_cols = [*factors, target_col]
    count_checks_df = _check_counts(split, value_cols, Fraction(str(test_share)))
    return count_checks_df.union(_check_overlap(split, value_cols)).union(
        _check_scale(split, factors)
    )


def _check_counts(
    split: Split, value_cols: Sequence[str], test_share: Fraction
) -> DataFrame:
    class_share_exprs = {
        f"{split_name}_{level}": f"coalesce(avg(IF(split = '{split_name}', int(risk_level <=> '{level}'), NULL)), 0D)"
        for split_name in ("train", "test")
        for level in RISK_LEVELS
    }
    missing_count_expr = sum_exprs(
        f"int({is_missing(column)})" for column in value_cols
    )
    summary_exprs = {
        "missing_cells": f"coalesce(sum({missing_count_expr}), 0)",
        "test_share": "avg(int(split = 'test'))",
    }
    min_share = number(test_share - TEST_FRACTION_TOLERANCE)
    max_share = number(test_share + TEST_FRACTION_TOLERANCE)
    cut_gap_expr = f"({number(split.cuts[1])} - {number(split.cuts[0])})"
    checks = [
        _check_result_struct("missing_cells", "missing_cells", "missing_cells = 0"),
        _check_result_struct(
            "test_share",
            "test_share",
            f"(test_share >= {min_share} AND test_share <= {max_share}) IS TRUE",
        ),
        _check_result_struct("cut_gap", cut_gap_expr, f"({cut_gap_expr} > 0) IS TRUE"),
        *(
            _check_result_struct(name, name, "boolean(NULL)")
            for name in class_share_exprs
        ),
    ]
    return aggregate(split.rows, [], summary_exprs | class_share_exprs).selectExpr(
        f"inline({array(checks)})"
    )


def _check_overlap(split: Split, match_cols: Sequence[str]) -> DataFrame:
    pair_counts_df = aggregate(
        split.rows,
        match_cols,
        {"pairs": "double(count_if(split = 'train')) * count_if(split = 'test')"},
    )
    overlap_df = aggregate(pair_counts_df, [], {"pairs": "coalesce(sum(pairs), 0D)"})
    return overlap_df.selectExpr(
        f"inline(array({_check_result_struct('shared_rows', 'pairs', 'pairs = 0')}))"
    )


def _check_scale(split: Split, factors: Sequence[str]) -> DataFrame:
    min_mean, max_mean = map(number, RAW_MEAN_RANGE)
    mean_expr = "round(avg(value), 9)"
    stddev_expr = "round(stddev_samp(value), 9)"
    is_raw = f"{mean_expr} > {min_mean} AND {mean_expr} < {max_mean} AND {stddev_expr} > {number(RAW_MIN_STDDEV)}"
    scale_flags_df = aggregate(
        melt(split.train, factors), ["position"], {"is_raw": is_raw}
    )
    rescaled_count_df = aggregate(
        scale_flags_df, [], {"n": f"{len(factors)} - count_if(is_raw)"}
    )
    return rescaled_count_df.selectExpr(
        f"inline(array({_check_result_struct('rescaled_factors', 'n', 'n = 0')}))"
    )


def _check_result_struct(name: str, observed_expr: str, passed_expr: str) -> str:
    return struct(
        {
            "check_name": text(name),
            "observed": f"double({observed_expr})",
            "passed": passed_expr,
        }
    )


def _round_cuts(cuts: Sequence[float | None]) -> list[float | None]:
    half_up = Context(prec=400, rounding=ROUND_HALF_UP)
    return [
        (
            None
            if cut is None
            else float(half_up.quantize(Decimal(repr(cut)), Decimal("0.0001")))
        )
        for cut in cuts
    ]
