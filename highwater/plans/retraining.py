"""Retrain on reported outcomes and promote the new model if it outperforms the current one."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from highwater.domain import (
    FACTORS,
    KEY,
    LABEL,
    RISK_LEVEL_THRESHOLDS,
    PROBABILITY_COLUMNS,
    TARGET,
)
from highwater.functions.levels import to_risk_level, top_level
from highwater.functions.ratings import all_in_range
from highwater.functions.sql import alias_exprs, number, text
from highwater.ml.stage import with_probabilities
from highwater.ml.transforms import MedianImputer
from highwater.operators import metrics
from highwater.operators.ordering import with_running_totals
from highwater.operators.outcomes import get_latest_outcomes
from highwater.plans import training
from highwater.plans.monitoring import retraining_decision, retraining_trigger
from highwater.runtime import durable, create_small_df
from highwater.settings import DEFAULT_SETTINGS, Settings
from highwater.sources.model_store import load_model, save_models
from highwater.sources.registry import (
    load_current_model,
    read_registry_entries,
    upsert_entries,
)
from highwater.sources.tables import REQUEST_TIME, read_table, requests
from highwater.sources.workspace import Workspace

REASONS_PATH = "retraining/reasons.json"
NEW_MODEL_DECISION_PATH = "retraining/new_model_decision.json"

_MIN_OUTCOMES_PER_FOLD = 4
_OUTPUT_SCHEMA = (
    "request_id bigint, actual string, old_level string, new_level string, p_low double, p_medium double, "
    "p_high double, model_name string, training_samples bigint, old_f1 double, new_f1 double, promoted boolean"
)


def retrain_on_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    classifiers: Mapping[str, Estimator] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """If retraining is triggered, train on requests with an outcome and evaluate the best model on the latest 20%.

    The best model is added to a copy of the registry in `out_dir` and promoted only if its weighted F1
    exceeds the current model's. Jobs whose `model_dir` points to that directory then use it. The version is
    a hash of the data and settings, so a rerun does not train or register anything new.

    Returns the holdout requests with both models' predicted levels. The result is empty if retraining
    is not triggered or there are fewer than four outcomes per fold.
    """
    workspace = Workspace(spark, out_dir)
    classifiers = classifiers or training.default_candidates(settings)
    decision = retraining_trigger(spark, data_dir, settings).first()
    workspace.write_document(REASONS_PATH, decision.asDict())
    upsert_entries(workspace, read_table(spark, data_dir, "model_registry"))
    if (
        not decision.retrain
        or decision.monitored < _MIN_OUTCOMES_PER_FOLD * settings.folds
    ):
        return create_small_df(spark, [], _OUTPUT_SCHEMA)

    labelled_df = _load_labelled_requests(spark, data_dir)
    train_df = labelled_df.filter("NOT held_out")
    holdout_df = labelled_df.filter("held_out")
    version = _compute_model_version(labelled_df, classifiers, settings)
    old_model = load_current_model(spark, data_dir, settings)
    old_f1 = metrics.measure(old_model.transform(holdout_df), LABEL)
    registry_entry = {
        entry.model_version: entry for entry in read_registry_entries(workspace)
    }.get(version)
    if not registry_entry:
        best_candidate = training.compete(
            durable(MedianImputer().fit(train_df).transform(train_df)),
            classifiers,
            settings,
        )
        save_models(workspace, {version: best_candidate.model})
    new_model = load_model(workspace, version)
    old_prob_cols = [f"old_{name}" for name in PROBABILITY_COLUMNS]
    scored_df = durable(
        with_probabilities(
            new_model, with_probabilities(old_model, holdout_df, old_prob_cols)
        ).drop(*FACTORS)
    )
    new_f1 = metrics.measure(scored_df, LABEL)
    if not registry_entry:
        registry_entry = training.register(
            workspace,
            best_candidate,
            version,
            version,
            RISK_LEVEL_THRESHOLDS,
            promoted=new_f1 > old_f1,
        )
    next_decision_df = retraining_decision(
        train_df, holdout_df, train_df, holdout_df, new_model, version, settings
    )
    workspace.write_document(NEW_MODEL_DECISION_PATH, next_decision_df.first().asDict())

    level_exprs = {
        "request_id": KEY,
        "actual": LABEL,
        "old_level": top_level(old_prob_cols),
        "new_level": top_level(),
    }
    summary_exprs = {
        "model_name": text(registry_entry.model_name),
        "training_samples": f"{registry_entry.training_samples}L",
        "old_f1": number(old_f1),
        "new_f1": number(new_f1),
        "promoted": new_f1 > old_f1,
    }
    return scored_df.selectExpr(
        *alias_exprs(level_exprs), *PROBABILITY_COLUMNS, *alias_exprs(summary_exprs)
    )


def _load_labelled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load in-range requests with an outcome in the labelled survey schema, flagging the latest 20% as `held_out`."""
    outcomes_df = get_latest_outcomes(read_table(spark, data_dir, "outcomes"))
    joined_df = (
        requests(spark, data_dir).filter(all_in_range()).join(outcomes_df, "request_id")
    )
    column_exprs = {
        KEY: "request_id",
        LABEL: to_risk_level(),
        "time": REQUEST_TIME,
        "rows": "1L",
    }
    numbered_df = with_running_totals(
        joined_df.selectExpr(*FACTORS, TARGET, *alias_exprs(column_exprs)),
        [],
        ["time", KEY],
        ["rows"],
    )
    holdout_expr = "running_rows > total_rows - (total_rows + 2) DIV 5 AS held_out"
    return durable(numbered_df.selectExpr(KEY, *FACTORS, TARGET, LABEL, holdout_expr))


def _compute_model_version(
    df: DataFrame, classifiers: Mapping[str, Estimator], settings: Settings
) -> str:
    data_fingerprint = tuple(
        df.selectExpr("count(*)", "bit_xor(xxhash64(to_json(struct(*))))").first()
    )
    classifier_params = [
        (name, training.settings_of(classifier))
        for name, classifier in classifiers.items()
    ]
    hash_input = repr(
        (
            data_fingerprint,
            classifier_params,
            settings.folds,
            settings.kept_features,
            settings.seed,
        )
    )
    return f"retrained-{hashlib.sha256(hash_input.encode()).hexdigest()[:12]}"
