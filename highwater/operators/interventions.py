"""Apply intervention templates to district profiles.

Templates are small configuration data with a few deltas each. They are inlined as literals in
the query plan, so applying them to any number of districts needs no join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from highwater.domain import CONFIDENCE_THRESHOLD, FACTORS, MAX_RATING, MIN_RATING
from highwater.functions.ratings import clip, fill_default_ratings
from highwater.functions.sql import (
    aggregate,
    alias_exprs,
    array,
    numbers,
    text,
    with_columns,
    with_columns_no_inline,
)
from highwater.operators.scenarios import risk_change_exprs, with_risk_prediction
from highwater.runtime import collect_settings

Templates = Mapping[str, Mapping[str, float]]


def parse_templates(interventions_df: DataFrame) -> Templates:
    """Collect rows of `intervention`, `feature` and `delta` into a mapping of each intervention's deltas by feature."""
    templates = defaultdict(dict)
    for name, feature, delta in sorted(
        collect_settings(interventions_df.select("intervention", "feature", "delta"))
    ):
        templates[name][feature] = delta
    return dict(templates)


def simulate_interventions(
    districts_df: DataFrame,
    templates: Templates,
    model: Transformer,
    min_confidence: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Return one row per district and intervention, comparing the new predicted risk with the baseline."""
    baseline_df = with_risk_prediction(
        districts_df.selectExpr("district_id", *alias_exprs(fill_default_ratings())),
        model,
        "baseline",
        min_confidence,
    )
    exploded_df = baseline_df.selectExpr(
        "*", f"explode({_deltas_map_expr(templates)}) AS (intervention, deltas)"
    )
    adjusted_df = with_columns(
        exploded_df,
        {
            factor: _apply_delta(factor, f"deltas[{i}]")
            for i, factor in enumerate(FACTORS)
        },
    )
    comparison_exprs = alias_exprs(risk_change_exprs("baseline", "new"))
    return with_risk_prediction(adjusted_df, model, "new", min_confidence).selectExpr(
        "district_id", "intervention", *comparison_exprs
    )


def select_most_effective(impacts_df: DataFrame) -> DataFrame:
    """Select the intervention that most reduces each district's High-risk probability, if any reduces it."""
    best_df = aggregate(
        impacts_df,
        ["district_id", "baseline_high"],
        {"best": "min(struct(new_high, intervention))"},
    )
    flattened_df = best_df.selectExpr(
        "district_id", "best.intervention", "baseline_high", "best.new_high"
    )
    return flattened_df.filter("new_high < baseline_high")


def apply_interventions_in_order(
    districts_df: DataFrame, templates: Templates
) -> DataFrame:
    """Apply each district's `planned` interventions in order, clipping ratings to the valid range after each one."""
    lookup_expr = f"try_element_at({_deltas_map_expr(templates)}, name)"
    matched_deltas = (
        f"array_compact(transform(coalesce(planned, array()), name -> {lookup_expr}))"
    )
    steps_df = districts_df.selectExpr("*", f"{matched_deltas} AS steps")
    step_expr = f"zip_with(profile, deltas, (rating, delta) -> {_apply_delta('rating', 'delta')})"
    final_profile = f"aggregate(steps, {array(fill_default_ratings().values())}, (profile, deltas) -> {step_expr})"
    return with_columns_no_inline(steps_df, {"final": final_profile}).selectExpr(
        "district_id",
        "size(steps) AS applied",
        "coalesce(array_size(planned), 0) - size(steps) AS skipped",
        *(f"final[{i}] AS {factor}" for i, factor in enumerate(FACTORS)),
    )


def _deltas_map_expr(templates: Templates) -> str:
    entries = (
        f"{text(name)}, {numbers(deltas.get(factor, 0.0) for factor in FACTORS)}"
        for name, deltas in templates.items()
    )
    return f"CAST(map({', '.join(entries)}) AS map<string, array<double>>)"


def _apply_delta(rating: str, delta: str) -> str:
    return clip(f"{rating} + {delta}", MIN_RATING, MAX_RATING)
