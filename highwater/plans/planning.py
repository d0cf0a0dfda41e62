"""Planning jobs: district risk scoring, what-if scenarios, interventions and cost-benefit analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highwater.functions.features import derived_features
from highwater.functions.levels import (
    risk_band,
    risk_score,
    served_class,
    display_probability,
)
from highwater.functions.ratings import (
    fill_default_ratings,
    all_in_range,
    quarantine_reason_columns,
)
from highwater.functions.sql import alias_exprs, with_columns
from highwater.ml.stage import with_probabilities
from highwater.operators import economics, interventions, scenarios
from highwater.runtime import run_concurrently
from highwater.settings import DEFAULT_SETTINGS, Settings
from highwater.sources.registry import load_current_model
from highwater.sources.tables import read_table, read_valid_districts
from highwater.sources.workspace import Workspace

WHAT_IF_REPORT_PATH = "planning/what_if.parquet"
BUSINESS_REPORT_PATH = "planning/business_impact.parquet"
DISTRICT_QUARANTINE_PATH = "planning/out_of_range_districts.parquet"
HEADLINE_INDICES = (
    "environmental_risk",
    "infrastructure_vulnerability",
    "anthropogenic_pressure",
)


def district_risk_gauge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the served class, 0-100 risk score, risk band and three headline indices for each in-range district.

    The score is a probability-weighted sum, with High worth 100 points, Medium 50 and Low 10.
    """
    scored_df = load_current_model(spark, data_dir, settings).transform(
        read_valid_districts(spark, data_dir)
    )
    feature_exprs = derived_features(fill_default_ratings(), complete=True)
    return with_columns(scored_df, {"risk_score": risk_score()}).selectExpr(
        "district_id",
        "district_name",
        f"{served_class(settings.confidence_floor)} AS served_class",
        "risk_score",
        f"{risk_band('risk_score')} AS band",
        *alias_exprs({name: feature_exprs[name] for name in HEADLINE_INDICES}),
    )


def what_if_analysis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare each saved scenario with its district baseline by class and probability of High, in percentage points.

    Scenarios that cannot be compared are retained with status NO_DISTRICT or OUT_OF_RANGE.
    """
    model = load_current_model(spark, data_dir, settings)
    comparison_df = scenarios.what_if(
        *_load_scenarios_and_districts(spark, data_dir),
        model,
        settings.confidence_floor,
    )
    return Workspace(spark, out_dir).publish(WHAT_IF_REPORT_PATH, comparison_df)


def scenario_factor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scenario's ten largest factor changes relative to its district baseline.

    Excludes changes of 0.01 or less and scenarios without an in-range baseline.
    """
    return scenarios.factor_changes(*_load_scenarios_and_districts(spark, data_dir))


def scenario_feature_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scenario's changes to the nine domain features, largest first.

    These features are model inputs, so they explain why a small change in one factor can have a large effect.
    """
    return scenarios.feature_changes(*_load_scenarios_and_districts(spark, data_dir))


def detect_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each scenario against the intervention templates. Scenarios with no match are classified as custom.

    A template matches if each of its deltas is within 0.5 of the scenario's change.
    """
    return scenarios.match_interventions(
        *_load_scenarios_and_districts(spark, data_dir),
        _load_templates(spark, data_dir),
    )


def intervention_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Simulate every intervention template on every in-range district and report the change in risk.

    Each template is applied to the baseline independently. `delta_points` is the change in the probability of High.
    """
    districts_df = read_valid_districts(spark, data_dir, "district_id")
    model = load_current_model(spark, data_dir, settings)
    return interventions.simulate_interventions(
        districts_df, _load_templates(spark, data_dir), model, settings.confidence_floor
    )


def apply_planned_interventions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply each district's planned interventions in order, skipping unknown ones, and score the result.

    Ratings are clipped to the valid range after every step, so the order can matter.
    """
    adjusted_df = interventions.apply_interventions_in_order(
        read_valid_districts(spark, data_dir), _load_templates(spark, data_dir)
    )
    prediction_exprs = {
        "served_class": served_class(settings.confidence_floor),
        "p_high": display_probability("p_high"),
    }
    scored_df = with_probabilities(
        load_current_model(spark, data_dir, settings), adjusted_df
    )
    return scored_df.selectExpr(*adjusted_df.columns, *alias_exprs(prediction_exprs))


def best_intervention_by_loss(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select each district's most effective intervention and rank districts by avoided annual loss.

    `priority` 1 has the largest avoided loss. Districts where no template reduces risk are excluded.
    """
    best_interventions_df = interventions.select_most_effective(
        intervention_impact(spark, data_dir, settings)
    )
    return economics.rank_by_avoided_loss(
        best_interventions_df, read_table(spark, data_dir, "districts")
    )


def business_impact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the business case and deployment decision for an early-warning system in each in-range district.

    Expected annual loss is exposed value times vulnerability times flood frequency, scaled up by the probability
    of High. The `reasons` for not deploying are NPV (discounted savings do not exceed the cost) and PAYBACK
    (no payback within the horizon).
    """
    workspace = Workspace(spark, out_dir)
    invalid_df = read_table(spark, data_dir, "districts").filter(
        f"NOT {all_in_range()}"
    )
    business_case_df = economics.compute_business_case(
        _load_economic_inputs(spark, data_dir, settings)
    )
    report_df, _ = run_concurrently(
        spark,
        lambda: workspace.publish(BUSINESS_REPORT_PATH, business_case_df),
        lambda: workspace.write(
            DISTRICT_QUARANTINE_PATH,
            invalid_df.selectExpr("*", *alias_exprs(quarantine_reason_columns())),
        ),
    )
    return report_df


def sensitivity_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sweep flood frequency, vulnerability and mitigation per district and return the twenty highest-value cases.

    These three are the most uncertain inputs to the business case.
    """
    return economics.run_sensitivity_analysis(
        _load_economic_inputs(spark, data_dir, settings)
    )


def _load_scenarios_and_districts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "scenarios", "scenario_id"), read_table(
        spark, data_dir, "districts"
    )


def _load_templates(spark: SparkSession, data_dir: str) -> interventions.Templates:
    return interventions.parse_templates(read_table(spark, data_dir, "interventions"))


def _load_economic_inputs(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return economics.build_economic_inputs(
        read_valid_districts(spark, data_dir),
        load_current_model(spark, data_dir, settings),
    )
