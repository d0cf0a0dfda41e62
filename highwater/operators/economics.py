"""Flood loss estimates and cost-benefit analysis of an early-warning system for each district."""

from __future__ import annotations

import itertools
import math
from decimal import Decimal

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highwater.functions.levels import display_probability
from highwater.functions.ratings import filled, finite_or_null
from highwater.functions.sql import (
    alias_exprs,
    names_where,
    number,
    with_columns,
    explode_variants,
)
from highwater.operators.ordering import with_global_rank

# Defaults for inputs that a district does not provide.
DEFAULT_INPUTS = {
    "population": 50_000,
    "property_value": 75_000,
    "flood_frequency": 0.3,
    "vulnerability": 0.15,
    "mitigation": 0.4,
    "discount_rate": 0.05,
    "horizon_years": 10,
    "system_cost": 500_000,
}

# Parameter grid for the sensitivity analysis, which considers every combination.
SENSITIVITY_GRID = {
    "flood_frequency": (0.1, 0.3, 0.5, 1.0),
    "vulnerability": (0.10, 0.15, 0.25),
    "mitigation": (0.30, 0.40, 0.50),
}
MAX_SENSITIVITY_CASES = 20

_EXPOSURE = "population * property_value * vulnerability * flood_frequency"
_ANNUAL_LOSS = f"{_EXPOSURE} * (1 + p_high)"

# Present value of 1 paid at the end of each year of the horizon.
_ANNUITY_FACTOR = """IF(discount_rate = 0, horizon_years,
                 try_divide(-expm1(-horizon_years * log1p(discount_rate)), discount_rate))"""


def build_economic_inputs(districts_df: DataFrame, model: Transformer) -> DataFrame:
    """Return each district's inputs with defaults filled in, and `p_high` from the planner's override or else the model."""
    p_high_expr = f"coalesce({finite_or_null('high_override')}, {display_probability('p_high')}) AS p_high"
    return model.transform(districts_df).selectExpr(
        "district_id", p_high_expr, *_inputs_with_defaults()
    )


def compute_business_case(inputs_df: DataFrame) -> DataFrame:
    """Compute expected loss, savings, present value, payback period, ROI and any `reasons` not to deploy."""
    loss_exprs = {
        "annual_loss": _ANNUAL_LOSS,
        "mitigated_loss": f"{_ANNUAL_LOSS} * (1 - mitigation)",
    }
    roi_numerator = "100 * (annual_savings * horizon_years - system_cost)"
    return_exprs = {
        "payback_years": "IF(annual_savings > 0, try_divide(system_cost, annual_savings), NULL)",
        "roi_percent": f"IF(annual_savings > 0, try_divide({roi_numerator}, system_cost), NULL)",
    }
    reasons_expr = names_where(
        {
            "NPV": "npv <= system_cost",
            "PAYBACK": "(payback_years <= horizon_years) IS NOT TRUE",
        }
    )
    evaluated_df = with_columns(
        with_columns(_with_savings(inputs_df), loss_exprs | return_exprs),
        {"reasons": reasons_expr},
    )
    return evaluated_df.selectExpr(
        "district_id",
        "p_high",
        *loss_exprs,
        "annual_savings",
        "npv",
        *return_exprs,
        "reasons",
        "size(reasons) = 0 AS deploy",
    )


def run_sensitivity_analysis(
    inputs_df: DataFrame, top_n: int = MAX_SENSITIVITY_CASES
) -> DataFrame:
    """Return the `top_n` sensitivity grid cases with the highest savings for each district.

    Savings are proportional to the product of a case's three parameters, so one ranking applies to all districts.
    """
    cases = itertools.product(*SENSITIVITY_GRID.values())
    top_cases = sorted(
        cases,
        key=lambda case: (-math.prod(Decimal(str(value)) for value in case), case),
    )[:top_n]
    variants = (
        {"rank": rank, **dict(zip(SENSITIVITY_GRID, map(number, case)))}
        for rank, case in enumerate(top_cases, 1)
    )
    variants_df = _with_savings(
        explode_variants(inputs_df.drop(*SENSITIVITY_GRID), variants)
    )
    return variants_df.selectExpr(
        "district_id", "rank", *SENSITIVITY_GRID, "annual_savings", "npv"
    )


def with_avoided_loss(
    interventions_df: DataFrame, districts_df: DataFrame
) -> DataFrame:
    """Add the annual loss avoided by going from `baseline_high` to `new_high`."""
    inputs_df = districts_df.selectExpr("district_id", *_inputs_with_defaults())
    exposures_df = inputs_df.selectExpr("district_id", f"{_EXPOSURE} AS exposure")
    avoided_loss_expr = "exposure * (baseline_high - new_high) AS avoided_loss"
    return interventions_df.join(exposures_df, "district_id").selectExpr(
        "* EXCEPT (exposure)", avoided_loss_expr
    )


def rank_by_avoided_loss(
    interventions_df: DataFrame, districts_df: DataFrame
) -> DataFrame:
    """Add `avoided_loss` and a `priority` rank, with the largest avoided loss first."""
    return with_global_rank(
        with_avoided_loss(interventions_df, districts_df),
        "priority",
        [F.desc("avoided_loss"), "district_id"],
    )


def _inputs_with_defaults() -> list[str]:
    return alias_exprs(
        {
            name: filled(f"double({name})", default)
            for name, default in DEFAULT_INPUTS.items()
        }
    )


def _with_savings(inputs_df: DataFrame) -> DataFrame:
    savings_expr = f"{_ANNUAL_LOSS} * mitigation"
    return with_columns(
        inputs_df,
        {"annual_savings": savings_expr, "npv": f"{savings_expr} * {_ANNUITY_FACTOR}"},
    )
