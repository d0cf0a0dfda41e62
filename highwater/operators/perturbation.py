"""Perturbed copies of profiles for stress tests. Random values are hashes of the row key, so reruns are deterministic."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from highwater.domain import FACTORS, SEED
from highwater.functions.draws import distinct_random_ints, normal
from highwater.functions.ratings import clip
from highwater.functions.sql import (
    aggregate,
    names_where,
    number,
    with_columns,
    explode_variants,
)
from highwater.operators.quantiles import MEDIAN, column_medians, column_quantiles
from highwater.operators.reshape import melt
from highwater.runtime import run_concurrently

STRESS_PERCENTS = (10, 20)


@dataclass(frozen=True)
class FactorStats:
    """Summary statistics for one factor; `low` and `high` are its 1st and 99th percentiles."""

    minimum: float | None
    low: float | None
    median: float | None
    high: float | None
    maximum: float | None
    deviation: float


def compute_factor_stats(
    profiles_df: DataFrame, factors: Sequence[str] = FACTORS
) -> dict[str, FactorStats]:
    """Compute exact quantiles and the sample standard deviation (0 if undefined) of each factor."""
    stddev_df = aggregate(
        melt(profiles_df, factors), ["position"], {"deviation": "stddev_samp(value)"}
    )
    quantiles, stddevs = run_concurrently(
        profiles_df.sparkSession,
        lambda: column_quantiles(profiles_df, factors, [0, 0.01, MEDIAN, 0.99, 1]),
        lambda: dict(stddev_df.collect()),
    )
    # Round to eight significant digits so floating-point summation error does not make the noise depend on row order.
    return {
        factor: FactorStats(
            *quantiles[factor], deviation=float(f"{stddevs.get(position) or 0:.7e}")
        )
        for position, factor in enumerate(factors)
    }


def noisy_factor_exprs(
    factor_stats: Mapping[str, FactorStats],
    percent_expr: str,
    hash_inputs: Sequence[object],
    to_percentiles: bool = False,
) -> dict[str, str]:
    """Build expressions that add Gaussian noise to each factor, scaled to a percentage of its standard deviation.

    Results are clipped to the factor's range, or to its 1st and 99th percentiles if `to_percentiles` is set.
    """
    exprs = {}
    for position, (factor, stats) in enumerate(factor_stats.items()):
        bounds = (
            (stats.low, stats.high)
            if to_percentiles
            else (stats.minimum, stats.maximum)
        )
        noise = f"{number(stats.deviation / 100)} * {percent_expr} * {normal(position, *hash_inputs, percent_expr)}"
        exprs[factor] = clip(f"{factor} + {noise}", *bounds)
    return exprs


def with_dropout_mask(
    profiles_df: DataFrame,
    count_expr: str,
    hash_inputs: Sequence[object],
    num_factors: int = len(FACTORS),
) -> DataFrame:
    """Append `lost`, a boolean mask that selects `count_expr` factors uniformly at random for each row."""
    draws_df = profiles_df.selectExpr(
        "*", f"{distinct_random_ints(num_factors, *hash_inputs, count_expr)} AS _draws"
    )
    cutoff_df = draws_df.selectExpr(
        "*", f"get(sort_array(_draws), {count_expr} - 1) AS _last"
    )
    flags = ", ".join(
        f"(_draws[{position}] <= _last) IS TRUE" for position in range(num_factors)
    )
    return cutoff_df.selectExpr("* EXCEPT (_draws, _last)", f"array({flags}) AS lost")


def imputed_factor_exprs(medians: Mapping[str, float | None]) -> dict[str, str]:
    """Build expressions that impute each factor with its median where the `lost` mask is true."""
    return {
        name: f"IF(lost[{i}], {number(median)}, {name})"
        for i, (name, median) in enumerate(medians.items())
    }


def generate_noisy_copies(
    profiles_df: DataFrame,
    key: str,
    percents: Sequence[int] = STRESS_PERCENTS,
    seed: int = SEED,
) -> DataFrame:
    """Return one noisy copy of each complete profile per `noise_percent`."""
    copies_df = explode_variants(
        profiles_df, ({"noise_percent": percent} for percent in percents)
    )
    return with_columns(
        copies_df,
        noisy_factor_exprs(
            compute_factor_stats(profiles_df), "noise_percent", [key, seed]
        ),
    )


def generate_dropout_copies(
    profiles_df: DataFrame,
    key: str,
    percents: Sequence[int] = STRESS_PERCENTS,
    seed: int = SEED,
) -> DataFrame:
    """Return one copy of each complete profile per `drop_percent`, with that percentage of factors median-imputed."""
    variants = (
        {"drop_percent": percent, "n_dropped": len(FACTORS) * percent // 100}
        for percent in percents
    )
    copies_df = with_dropout_mask(
        explode_variants(profiles_df, variants), "n_dropped", [key, seed]
    )
    dropped_expr = names_where(
        {factor: f"lost[{position}]" for position, factor in enumerate(FACTORS)}
    )
    return with_columns(
        copies_df,
        {"dropped": dropped_expr}
        | imputed_factor_exprs(column_medians(profiles_df, FACTORS)),
    ).drop("lost")


def sample_half_of_factors(
    factors: Sequence[str] = FACTORS, seed: int = SEED
) -> list[str]:
    """Deterministically sample half of the factors, preserving their order."""
    shuffled = sorted(
        factors, key=lambda factor: hashlib.sha256(f"{factor}|{seed}".encode()).digest()
    )
    return [factor for factor in factors if factor in shuffled[: len(factors) // 2]]
