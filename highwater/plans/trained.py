"""Model-agnostic jobs that apply newly trained models.

They load the verified models that `train_and_register` wrote to `out_dir` or `settings.model_dir`,
and run training first only if none exist.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from highwater.domain import DOMAIN_FEATURES, LABEL, PROBABILITY_COLUMNS
from highwater.functions.levels import risk_score, served_class
from highwater.functions.sql import aggregate, over, text, explode_variants
from highwater.operators import economics, interventions, scenarios, stress
from highwater.plans.audit import publish_audit
from highwater.plans.explanation import publish_explanations
from highwater.plans.planning import WHAT_IF_REPORT_PATH
from highwater.plans.training import trained_workspace
from highwater.runtime import (
    run_concurrently,
    durable,
    map_concurrently,
    materialize_report,
)
from highwater.settings import DEFAULT_SETTINGS, Settings
from highwater.sources.model_store import load_model
from highwater.sources.registry import (
    FINAL_MODEL,
    get_active_entry,
    get_final_model_entry,
)
from highwater.sources.splits import read_subset, materialize_subset
from highwater.sources.tables import read_table, read_valid_districts
from highwater.sources.workspace import Workspace

BRIEFING_PATH = "planning/briefing.parquet"

_DISTRICT_KEY = "district_id"


def district_briefing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Summarize each in-range district's risk, top five factors, scenarios, best intervention and business case.

    `n_reducing` counts the saved scenarios that lower the probability of High. The intervention columns
    are null if no intervention reduces risk. `settings.model_name` selects a candidate instead of the active model.
    """
    model_workspace = trained_workspace(
        spark, data_dir, out_dir, settings, with_candidates=bool(settings.model_name)
    )
    workspace = Workspace(spark, out_dir)
    active_entry = get_active_entry(model_workspace)
    model = load_model(model_workspace, settings.model_name or active_entry.stored_as)
    confidence_floor = settings.confidence_floor
    all_districts_df = read_table(spark, data_dir, "districts")
    valid_districts_df = read_valid_districts(spark, data_dir, _DISTRICT_KEY)

    def build_risk_scores() -> DataFrame:
        prediction_exprs = [
            f"{served_class(confidence_floor)} AS served_class",
            f"{risk_score()} AS risk_score",
        ]
        model_name_expr = (
            f"{text(settings.model_name or active_entry.model_name)} AS model_name"
        )
        return model.transform(valid_districts_df).selectExpr(
            _DISTRICT_KEY, model_name_expr, *PROBABILITY_COLUMNS, *prediction_exprs
        )

    def build_top_factors() -> DataFrame:
        ranked_expr = "sort_array(collect_list(struct(rank, factor, phi)))"
        top_factors_df = publish_explanations(workspace, data_dir, model)
        return aggregate(
            top_factors_df,
            [_DISTRICT_KEY],
            {"top_factors": f"{ranked_expr}.factor", "top_phi": f"{ranked_expr}.phi"},
        )

    def build_scenario_counts() -> DataFrame:
        comparison_df = scenarios.what_if(
            read_table(spark, data_dir, "scenarios", "scenario_id"),
            all_districts_df,
            model,
            confidence_floor,
        )
        count_exprs = {
            "n_scenarios": "count(*)",
            "n_reducing": "count_if(impact = 'REDUCTION')",
        }
        return aggregate(
            workspace.publish(WHAT_IF_REPORT_PATH, comparison_df).filter(
                "status = 'OK'"
            ),
            [_DISTRICT_KEY],
            count_exprs,
        )

    def build_best_intervention() -> DataFrame:
        templates = interventions.parse_templates(
            read_table(spark, data_dir, "interventions")
        )
        best_interventions_df = interventions.select_most_effective(
            interventions.simulate_interventions(valid_districts_df, templates, model)
        )
        return economics.with_avoided_loss(
            best_interventions_df, all_districts_df
        ).drop("baseline_high")

    def build_business_case() -> DataFrame:
        return economics.compute_business_case(
            economics.build_economic_inputs(valid_districts_df, model)
        ).select(_DISTRICT_KEY, "npv", "deploy")

    section_builders = [
        build_risk_scores,
        build_top_factors,
        build_scenario_counts,
        build_best_intervention,
        build_business_case,
    ]
    section_dfs = map_concurrently(
        spark, lambda build_section: durable(build_section()), section_builders
    )
    briefing_df = reduce(
        lambda acc, df: acc.join(df, _DISTRICT_KEY, "left"), section_dfs
    )
    return workspace.publish(
        BRIEFING_PATH, briefing_df.fillna(0, ["n_scenarios", "n_reducing"])
    )


def audit_trained_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rank domain features by each trained model's accuracy and F1 drop under ablation, and audit the final model.

    Each feature is replaced with its median over the capped train rows, without refitting. The final
    model's full statistical audit is written, with its ablation ranked by `settings.ablation_metric`.
    """
    model_workspace = trained_workspace(
        spark, data_dir, out_dir, settings, with_candidates=True
    )
    model_names = [*get_final_model_entry(model_workspace).candidates, FINAL_MODEL]
    models = dict(
        zip(
            model_names,
            map_concurrently(
                spark, lambda name: load_model(model_workspace, name), model_names
            ),
        )
    )
    test_df = materialize_subset(model_workspace, "test")
    medians = stress.compute_preprocessed_medians(
        read_subset(model_workspace, "train"), models[FINAL_MODEL], DOMAIN_FEATURES
    )
    metric_drop_cols = stress.METRIC_DROP_COLUMNS.items()
    metric_variants = [
        {"metric": text(metric), "score": metric, "score_drop": drop_col}
        for metric, drop_col in metric_drop_cols
    ]
    rank_expr = f"row_number() {over(['metric'], 'score_drop DESC, ablated')} AS rank"

    def run_ablation(model_name: str) -> DataFrame:
        ablation_df = explode_variants(
            stress.ablation(test_df, LABEL, models[model_name], medians),
            metric_variants,
        )
        select_exprs = [
            f"{text(model_name)} AS model_name",
            "metric",
            "ablated",
            "n",
            "score",
            "score_drop",
            rank_expr,
        ]
        return materialize_report(ablation_df.selectExpr(*select_exprs))

    report_dfs, _ = run_concurrently(
        spark,
        lambda: map_concurrently(spark, run_ablation, model_names),
        lambda: publish_audit(
            Workspace(spark, out_dir), model_workspace, models[FINAL_MODEL], settings
        ),
    )
    return reduce(DataFrame.union, report_dfs)
