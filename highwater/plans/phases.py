"""End-to-end pipeline that trains a model on the raw surveys and uses it to score the districts."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from highwater.domain import KEY, LABEL, PROBABILITY_COLUMNS
from highwater.errors import PhaseError
from highwater.functions.levels import served_class
from highwater.functions.sql import alias_exprs, number, text
from highwater.operators import attribution, metrics
from highwater.plans.evaluation import publish_comparison, build_registry_fields
from highwater.plans.explanation import build_median_background
from highwater.plans.exploration import explore
from highwater.plans.preparation import prepare
from highwater.plans.stress import publish_robustness
from highwater.plans.training import default_candidates, train
from highwater.runtime import run_concurrently, durable, map_concurrently
from highwater.settings import DEFAULT_SETTINGS, Settings
from highwater.sources.model_store import load_model
from highwater.sources.registry import FINAL_MODEL, get_active_version, upsert_entries
from highwater.sources.splits import read_subset, materialize_subset
from highwater.sources.tables import read_valid_districts
from highwater.sources.workspace import Workspace

log = logging.getLogger(__name__)

PHASES = ("prepare", "explore", "train", "evaluate", "score")
RUN_REPORT_PATH = "phases.json"
CANDIDATES_PATH = "training/candidates.csv"
SUMMARY_PATH = "evaluation/summary.json"
DISTRICT_SCORES_PATH = "district_scores.parquet"


def run_all_phases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start_at: str = PHASES[0],
    classifiers: Mapping[str, Estimator] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Prepare, explore, train and evaluate, then score the in-range districts with the new model.

    Phases share state only through `out_dir`, so a run can be resumed with `start_at`. The run stops
    at the first failure. Each phase's outcome and duration are recorded in `phases.json`.
    """
    workspace, classifiers = Workspace(
        spark, out_dir
    ), classifiers or default_candidates(settings)
    phase_fns = {
        "prepare": lambda: prepare(workspace, data_dir, settings),
        "explore": lambda: explore(workspace),
        "train": lambda: workspace.write(
            CANDIDATES_PATH, train(workspace, classifiers, settings).coalesce(1)
        ),
        "evaluate": lambda: evaluate(workspace, list(classifiers), settings),
        "score": lambda: score_districts(
            workspace, read_valid_districts(spark, data_dir), settings
        ),
    }
    start_index = PHASES.index(start_at)
    previous_report = (
        workspace.read_document(RUN_REPORT_PATH)
        if workspace.has_document(RUN_REPORT_PATH)
        else {}
    )
    report = {
        phase: previous_report[phase]
        for phase in PHASES[:start_index]
        if phase in previous_report
    }
    for phase in PHASES[start_index:]:
        _run_phase(workspace, report, phase, phase_fns[phase])
    return workspace.read(DISTRICT_SCORES_PATH)


def evaluate(
    workspace: Workspace,
    candidate_names: list[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Compare the saved models on the test set, then write detailed reports and register metrics for the final model."""
    spark = workspace.spark
    model_names = [*candidate_names, FINAL_MODEL]
    test_df = materialize_subset(workspace, "test")
    models = dict(
        zip(
            model_names,
            map_concurrently(
                spark, lambda name: load_model(workspace, name), model_names
            ),
        )
    )

    def predict(name: str) -> DataFrame:
        return durable(
            models[name]
            .transform(test_df)
            .selectExpr(f"{text(name)} AS model", LABEL, *PROBABILITY_COLUMNS)
        )

    def publish_importance() -> None:
        background = build_median_background(read_subset(workspace, "train"))
        attributions_df = attribution.shapley_values(
            test_df, KEY, models[FINAL_MODEL], background
        )
        workspace.write(
            "evaluation/importance.csv", attribution.feature_importance(attributions_df)
        )

    predictions_by_model = dict(
        zip(model_names, map_concurrently(spark, predict, model_names))
    )
    confusion_stats_df = metrics.aggregate_confusion_stats(
        predictions_by_model[FINAL_MODEL], LABEL
    )
    report_dfs = {
        "evaluation/per_level.csv": metrics.classification_report(confusion_stats_df),
        "evaluation/miss_cost.csv": metrics.miss_cost(confusion_stats_df),
        "evaluation/high_thresholds.csv": metrics.threshold_sweep(
            predictions_by_model[FINAL_MODEL], LABEL
        ),
    }
    leaderboard_df, *_ = run_concurrently(
        spark,
        lambda: publish_comparison(
            workspace,
            reduce(DataFrame.union, predictions_by_model.values()),
            LABEL,
            "model",
            model_names,
        ),
        lambda: publish_robustness(
            workspace, test_df, LABEL, models[FINAL_MODEL], settings
        ),
        lambda: workspace.write_all(report_dfs),
        publish_importance,
    )
    _write_evaluation_summary(
        workspace, leaderboard_df.filter(f"model = {text(FINAL_MODEL)}")
    )


def score_districts(
    workspace: Workspace, districts_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Score districts with the verified final model, adding the model's name and evaluation results to each row."""
    summary = workspace.read_document(SUMMARY_PATH)
    provenance_exprs = {
        "model_name": text(summary["model_name"]),
        "train_rows": f"{summary['train_rows']}L",
        "test_rows": f"{summary['test_rows']}L",
        "test_f1": number(summary["test_f1"]),
    }
    scored_df = load_model(workspace, FINAL_MODEL).transform(districts_df)
    served_expr = f"{served_class(settings.confidence_floor)} AS served_class"
    predictions_df = scored_df.selectExpr(
        "district_id", *alias_exprs(provenance_exprs), *PROBABILITY_COLUMNS, served_expr
    )
    workspace.write(DISTRICT_SCORES_PATH, predictions_df)


def _write_evaluation_summary(
    workspace: Workspace, final_metrics_df: DataFrame
) -> None:
    version = get_active_version(workspace)
    registry_df = upsert_entries(
        workspace, build_registry_fields(final_metrics_df, version)
    )
    registry_entry = registry_df.filter(f"model_version = {text(version)}").first()
    test_metrics = final_metrics_df.first()
    row_counts = {
        "train_rows": registry_entry.training_samples,
        "test_rows": test_metrics.n,
    }
    model_info = {"model_version": version, "model_name": registry_entry.model_name}
    workspace.write_document(
        SUMMARY_PATH, model_info | row_counts | {"test_f1": test_metrics.f1_weighted}
    )


def _run_phase(
    workspace: Workspace, report: dict, phase: str, phase_fn: Callable[[], object]
) -> None:
    start_time, outcome = time.monotonic(), "failed"
    try:
        phase_fn()
        outcome = "completed"
    except Exception as error:
        raise PhaseError(
            f"Phase {phase} failed in {workspace.root}: {error}"
        ) from error
    finally:
        report[phase] = {
            "outcome": outcome,
            "seconds": round(time.monotonic() - start_time, 3),
        }
        log.info("Phase %s %s after %.1f s", phase, outcome, report[phase]["seconds"])
        workspace.write_document(RUN_REPORT_PATH, report)
