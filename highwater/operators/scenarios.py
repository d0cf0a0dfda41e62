"""Comparison of saved scenarios with their district's baseline profile."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import starmap

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from highwater.domain import (
    CONFIDENCE_THRESHOLD,
    DOMAIN_FEATURES,
    FACTORS,
    PROBABILITY_COLUMNS,
)
from highwater.functions.features import derived_features
from highwater.functions.levels import served_class, display_probability
from highwater.functions.ratings import fill_default_ratings, all_in_range
from highwater.functions.sql import (
    alias_exprs,
    array,
    case_when,
    names_where,
    number,
    round_half_up,
    struct,
    with_columns,
)
from highwater.ml.stage import with_probabilities
from highwater.operators.joins import salted_join
from highwater.operators.reshape import column_name_at

# Factor changes must exceed MIN_FACTOR_CHANGE to be listed; an intervention matches if every delta is within MATCH_TOLERANCE.
MIN_FACTOR_CHANGE = 0.01
MATCH_TOLERANCE = 0.5
MAX_LISTED_CHANGES = 10


def with_risk_prediction(
    profiles_df: DataFrame,
    model: Transformer,
    prefix: str,
    confidence_threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Append `<prefix>_class` and `<prefix>_high`: the served class and the displayed probability of High."""
    prediction_exprs = {
        f"{prefix}_class": served_class(confidence_threshold),
        f"{prefix}_high": display_probability("p_high"),
    }
    return with_columns(with_probabilities(model, profiles_df), prediction_exprs).drop(
        *PROBABILITY_COLUMNS
    )


def risk_change_exprs(before_prefix: str, after_prefix: str) -> dict[str, str]:
    """Build expressions for both predictions, the change between them in percentage points, and its direction."""
    delta_points = round_half_up(
        f"100 * ({after_prefix}_high - {before_prefix}_high)", 2
    )
    impact = case_when(
        [(f"{delta_points} > 0", "'INCREASE'"), (f"{delta_points} < 0", "'REDUCTION'")],
        "'NO CHANGE'",
    )
    prediction_cols = [
        f"{prefix}_{suffix}"
        for suffix in ("class", "high")
        for prefix in (before_prefix, after_prefix)
    ]
    return {name: name for name in prediction_cols} | {
        "delta_points": delta_points,
        "impact": impact,
    }


def what_if(
    scenarios_df: DataFrame,
    districts_df: DataFrame,
    model: Transformer,
    confidence_threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Compute how each scenario changes its district's risk. Both sides are scored before the join."""

    def validate_and_score(profiles_df: DataFrame, prefix: str) -> DataFrame:
        validated_df = profiles_df.selectExpr(
            "*", f"{all_in_range()} AS {prefix}_valid"
        )
        return with_risk_prediction(
            validated_df, model, prefix, confidence_threshold
        ).drop(*FACTORS)

    scored_scenarios_df = validate_and_score(
        scenarios_df.selectExpr("scenario_id", "district_id", *FACTORS), "scenario"
    )
    scored_baselines_df = validate_and_score(
        districts_df.selectExpr("district_id", *FACTORS), "baseline"
    )
    error_cases = [
        ("baseline_valid IS NULL", "'NO_DISTRICT'"),
        ("NOT (baseline_valid AND scenario_valid)", "'OUT_OF_RANGE'"),
    ]
    joined_df = salted_join(
        scored_scenarios_df,
        scored_baselines_df,
        "district_id",
        salt="scenario_id",
        how="left",
    )
    comparison_exprs = {
        name: f"IF(status = 'OK', {expr}, NULL)"
        for name, expr in risk_change_exprs("baseline", "scenario").items()
    }
    status_df = with_columns(joined_df, {"status": case_when(error_cases, "'OK'")})
    return status_df.selectExpr(
        "scenario_id", "district_id", "status", *alias_exprs(comparison_exprs)
    )


def factor_changes(
    scenarios_df: DataFrame, districts_df: DataFrame, top_n: int = MAX_LISTED_CHANGES
) -> DataFrame:
    """Return each scenario's `top_n` largest absolute factor changes that exceed `MIN_FACTOR_CHANGE`."""
    changes_df = _rank_changes(
        scenarios_df, districts_df, fill_default_ratings(), "factor"
    )
    return changes_df.filter(
        f"abs(delta) > {number(MIN_FACTOR_CHANGE)} AND rank <= {top_n}"
    )


def feature_changes(scenarios_df: DataFrame, districts_df: DataFrame) -> DataFrame:
    """Return each scenario's domain feature changes, treating floating-point rounding differences as zero."""
    derived_exprs = derived_features(fill_default_ratings(), complete=True)
    feature_exprs = {name: derived_exprs[name] for name in DOMAIN_FEATURES}
    changes_df = _rank_changes(
        scenarios_df, districts_df, feature_exprs, "feature", decimals=9
    )
    return with_columns(changes_df, {"delta": "IF(abs(delta) < 1e-9D, 0D, delta)"})


def match_interventions(
    scenarios_df: DataFrame,
    districts_df: DataFrame,
    templates: Mapping[str, Mapping[str, float]],
) -> DataFrame:
    """Find the interventions whose deltas all match a scenario. Features other than factors are treated as unchanged."""
    delta_exprs = {
        factor: f"scenario[{i}] - baseline[{i}]" for i, factor in enumerate(FACTORS)
    }

    def matches_delta(feature: str, delta: float) -> str:
        return f"abs({delta_exprs.get(feature, 0)} - {number(delta)}) <= {number(MATCH_TOLERANCE)}"

    match_conditions = {
        name: " AND ".join(starmap(matches_delta, deltas.items()))
        for name, deltas in sorted(templates.items())
    }
    joined_df = _join_with_baseline(scenarios_df, districts_df, fill_default_ratings())
    detected_df = joined_df.selectExpr(
        "scenario_id", f"{names_where(match_conditions)} AS detected"
    )
    return detected_df.selectExpr("*", "size(detected) = 0 AS is_custom")


def _join_with_baseline(
    scenarios_df: DataFrame, districts_df: DataFrame, value_exprs: Mapping[str, str]
) -> DataFrame:
    """Return `value_exprs` as the arrays `scenario` and `baseline`, where both profiles exist and are in range."""
    array_expr = array(value_exprs.values())
    valid_scenarios_df = scenarios_df.filter(all_in_range()).selectExpr(
        "scenario_id", "district_id", f"{array_expr} AS scenario"
    )
    valid_baselines_df = districts_df.filter(all_in_range()).selectExpr(
        "district_id", f"{array_expr} AS baseline"
    )
    return salted_join(
        valid_scenarios_df, valid_baselines_df, "district_id", salt="scenario_id"
    )


def _rank_changes(
    scenarios_df: DataFrame,
    districts_df: DataFrame,
    value_exprs: Mapping[str, str],
    name_col: str,
    decimals: int | None = None,
) -> DataFrame:
    """Return one row per scenario and value, ranked per scenario by absolute change, rounded to `decimals` if given."""
    abs_deltas = (
        f"abs(scenario[{i}] - baseline[{i}])" for i in range(len(value_exprs))
    )
    sort_keys = (
        abs_deltas
        if decimals is None
        else (round_half_up(abs_delta, decimals) for abs_delta in abs_deltas)
    )
    entries = array(
        struct({"size": f"-{sort_key}", "position": i})
        for i, sort_key in enumerate(sort_keys)
    )
    sorted_positions = f"sort_array({entries}).position"
    ranked_df = _join_with_baseline(scenarios_df, districts_df, value_exprs).selectExpr(
        "*", f"posexplode({sorted_positions}) AS (place, position)"
    )
    return ranked_df.selectExpr(
        "scenario_id",
        f"{column_name_at(value_exprs)} AS {name_col}",
        "baseline[position] AS baseline_value",
        "scenario[position] AS scenario_value",
        "scenario[position] - baseline[position] AS delta",
        "place + 1 AS rank",
    )
