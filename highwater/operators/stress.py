"""Stress tests that measure model performance under input perturbations.

All variants of a row are generated, scored and partially aggregated in the task that reads the row. Only
the confusion counts per variant are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highwater.domain import FACTORS, FEATURES, PROBABILITY_COLUMNS, SEED
from highwater.functions.features import derived_features
from highwater.functions.sql import (
    aggregate,
    alias_exprs,
    case_when,
    number,
    over,
    text,
    texts,
    with_columns,
    explode_variants,
)
from highwater.ml.ablation import with_feature_override, seen_factors
from highwater.operators import perturbation
from highwater.operators.metrics import compute_accuracy_and_f1
from highwater.operators.perturbation import STRESS_PERCENTS, FactorStats
from highwater.operators.quantiles import column_medians
from highwater.operators.reshape import column_name_at
from highwater.runtime import materialize_report

SCALE_SHIFTS = (1.2, 1.5)
NOISE_PERCENTS = (5, 10, 15, 20)
NOISE_TRIALS = 5

# Maps each metric to the column that holds its drop from the baseline.
METRIC_DROP_COLUMNS = {"accuracy": "accuracy_drop", "f1_weighted": "f1_drop"}

# A model is rated FRAGILE or MODERATE if any metric drops by more than the corresponding threshold.
VERDICT_DROP_THRESHOLDS = {"FRAGILE": 0.15, "MODERATE": 0.05}
ROBUST = "ROBUST"
BASELINE = "baseline"
EDGE_CASES = "edge_cases"


def evaluate_robustness(
    profiles_df: DataFrame,
    key_col: str,
    label_col: str,
    model: Transformer,
    seed: int = SEED,
    percents: Sequence[int] = STRESS_PERCENTS,
    scale_shifts: Sequence[float] = SCALE_SHIFTS,
) -> DataFrame:
    """Compute accuracy and F1 under noise, feature dropout, scale shift and extreme profiles, with an overall verdict."""
    shifted_factors = perturbation.sample_half_of_factors(seed=seed)
    factor_stats = perturbation.compute_factor_stats(profiles_df)
    variant_dfs = _build_robustness_variants(
        profiles_df,
        key_col,
        factor_stats,
        shifted_factors,
        seed,
        percents,
        scale_shifts,
    )
    combined_df = reduce(
        DataFrame.union,
        (
            variant_df.selectExpr("variant", label_col, *FACTORS)
            for variant_df in variant_dfs
        ),
    )
    scored_df = model.transform(combined_df).select(
        "variant", label_col, *PROBABILITY_COLUMNS
    )
    metrics_df = compute_accuracy_and_f1(
        scored_df.unionByName(
            _score_extreme_profiles(profiles_df, label_col, model, factor_stats)
        ),
        label_col,
        ["variant"],
    )
    drop_exprs = {
        name: f"IF(variant = {text(EDGE_CASES)}, NULL, {expr})"
        for name, expr in _metric_drop_exprs("variant").items()
    }
    max_drop_expr = f"max(greatest(accuracy_drop, f1_drop)) {over()}"
    verdict_cases = (
        (f"{max_drop_expr} > {number(threshold)}", text(name))
        for name, threshold in VERDICT_DROP_THRESHOLDS.items()
    )
    summary_exprs = {
        "shifted": f"IF(startswith(variant, 'scale_'), {texts(shifted_factors)}, array())",
        "verdict": case_when(verdict_cases, text(ROBUST)),
    }
    return with_columns(with_columns(metrics_df, drop_exprs), summary_exprs)


def noise_stress(
    profiles_df: DataFrame,
    key_col: str,
    label_col: str,
    model: Transformer,
    percents: Sequence[int] = NOISE_PERCENTS,
    num_trials: int = NOISE_TRIALS,
    seed: int = SEED,
) -> DataFrame:
    """Summarise weighted F1 over repeated trials per noise level, with its degradation from the lowest noise level."""
    trial_params = (
        {"noise_percent": percent, "trial": trial}
        for percent in percents
        for trial in range(num_trials)
    )
    trials_df = explode_variants(profiles_df, trial_params)
    factor_stats = perturbation.compute_factor_stats(profiles_df)
    noisy_exprs = perturbation.noisy_factor_exprs(
        factor_stats, "noise_percent", [key_col, seed, "trial"], to_percentiles=True
    )
    metrics_df = compute_accuracy_and_f1(
        model.transform(with_columns(trials_df, noisy_exprs)),
        label_col,
        ["noise_percent", "trial"],
    )
    agg_functions = {"mean": "avg", "std": "stddev_pop", "min": "min", "max": "max"}
    agg_exprs = {"n": "max(n)"} | {
        f"f1_{name}": f"{function}(f1_weighted)"
        for name, function in agg_functions.items()
    }
    summary_df = aggregate(metrics_df, ["noise_percent"], agg_exprs)
    return summary_df.selectExpr(
        "*", f"min_by(f1_mean, noise_percent) {over()} - f1_mean AS degradation"
    )


def compute_preprocessed_medians(
    profiles_df: DataFrame, model: Transformer, features: Sequence[str] = FEATURES
) -> dict[str, float | None]:
    """Return the median of each feature after the model's imputation and outlier capping."""
    derived_exprs = derived_features(
        {factor: factor for factor in FACTORS}, complete=True
    )
    return column_medians(
        seen_factors(profiles_df, model).selectExpr(
            *FACTORS, *alias_exprs(derived_exprs)
        ),
        features,
    )


def ablation(
    profiles_df: DataFrame,
    label_col: str,
    model: Transformer,
    medians: Mapping[str, float | None],
    metric: str = "f1_weighted",
) -> DataFrame:
    """Compute any model's accuracy and F1 with each feature in turn set to its median, ranked by the drop in `metric`.

    Ablating a raw factor also affects the features derived from it; any other feature is ablated in isolation.
    """
    variant_names = [BASELINE, *medians]

    def ablate_features(feature_exprs: Mapping[str, str]) -> dict[str, str]:
        return {
            name: (
                f"IF(position = {variant_names.index(name)}, {number(medians[name])}, {expr})"
                if name in medians
                else expr
            )
            for name, expr in feature_exprs.items()
        }

    exploded_df = profiles_df.selectExpr(
        label_col, *FACTORS, f"explode(sequence(0, {len(medians)})) AS position"
    )
    variants_df = with_columns(
        exploded_df, ablate_features({factor: factor for factor in FACTORS})
    )
    ablated_model = (
        model
        if medians.keys() <= set(FACTORS)
        else with_feature_override(model, ablate_features)
    )
    position_metrics_df = compute_accuracy_and_f1(
        ablated_model.transform(variants_df), label_col, ["position"]
    )
    metrics_df = position_metrics_df.selectExpr(
        f"{column_name_at(variant_names)} AS ablated", "n", *METRIC_DROP_COLUMNS
    )
    metric_drops_df = with_columns(metrics_df, _metric_drop_exprs("ablated"))
    return metric_drops_df.selectExpr(
        "*",
        f"row_number() {over(order=f'{METRIC_DROP_COLUMNS[metric]} DESC, ablated')} AS rank",
    )


def _metric_drop_exprs(variant_col: str) -> dict[str, str]:
    return {
        drop_col: f"max(IF({variant_col} = {text(BASELINE)}, {metric}, NULL)) {over()} - {metric}"
        for metric, drop_col in METRIC_DROP_COLUMNS.items()
    }


def _score_extreme_profiles(
    profiles_df: DataFrame,
    label_col: str,
    model: Transformer,
    factor_stats: Mapping[str, FactorStats],
) -> DataFrame:
    """Score the maximum, minimum and median profiles once and cross join their probabilities with every row's label."""
    extreme_profiles = (
        {"variant": text(EDGE_CASES)}
        | {
            name: number(getattr(stats, stat_name))
            for name, stats in factor_stats.items()
        }
        for stat_name in ("maximum", "minimum", "median")
    )
    labels_df = profiles_df.select(label_col)
    scored_df = model.transform(
        explode_variants(labels_df.limit(1), extreme_profiles)
    ).select("variant", *PROBABILITY_COLUMNS)
    return labels_df.crossJoin(F.broadcast(materialize_report(scored_df)))


def _build_robustness_variants(
    profiles_df: DataFrame,
    key_col: str,
    factor_stats: Mapping[str, FactorStats],
    shifted_factors: Sequence[str],
    seed: int,
    percents: Sequence[int],
    scale_shifts: Sequence[float],
) -> list[DataFrame]:
    def explode_by_percent(prefix: str) -> DataFrame:
        variants = (
            {"variant": text(f"{prefix}_{percent / 100}"), "percent": percent}
            for percent in percents
        )
        return explode_variants(profiles_df, variants)

    noisy_df = with_columns(
        explode_by_percent("noise"),
        perturbation.noisy_factor_exprs(factor_stats, "percent", [key_col, seed]),
    )
    dropout_df = perturbation.with_dropout_mask(
        explode_by_percent("drop"),
        f"int({len(FACTORS)} * percent DIV 100)",
        [key_col, seed],
    )
    imputed_df = with_columns(
        dropout_df,
        perturbation.imputed_factor_exprs(
            {name: stats.median for name, stats in factor_stats.items()}
        ),
    )

    scales = {BASELINE: 1.0, EDGE_CASES: 1.0} | {
        f"scale_{shift}": shift for shift in scale_shifts
    }
    scale_variants = (
        {"variant": text(name), "scale": number(scale)}
        for name, scale in scales.items()
    )
    scale_variants_df = explode_variants(profiles_df, scale_variants)
    return [
        noisy_df,
        imputed_df,
        with_columns(
            scale_variants_df,
            {factor: f"{factor} * scale" for factor in shifted_factors},
        ),
    ]
