"""Jobs that evaluate the stored models on the labelled surveys, none of which were used to train them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from highwater.domain import KEY
from highwater.functions.sql import alias_exprs, case_when, text, texts, with_columns
from highwater.ml.stored import StoredModel, score_with_models
from highwater.operators import metrics
from highwater.runtime import run_concurrently, durable, materialize_report
from highwater.settings import DEFAULT_SETTINGS, Settings
from highwater.sources.registry import (
    load_current_model,
    get_active_version,
    read_stored_models,
    upsert_entries,
)
from highwater.sources.tables import read_labelled_surveys, read_table
from highwater.sources.workspace import Workspace

MODEL_COMPARISON_PATH = "evaluation/model_comparison.csv"
CONFUSION_MATRIX_PATH = "evaluation/confusion.csv"
ROC_POINTS_PATH = "evaluation/roc_points.parquet"

_MODEL_KEY = ["model_version"]
_METRIC_NAMES = ("accuracy", "f1_weighted", "f1_macro", "roc_auc", "brier")
_REGISTRY_METRIC_EXPRS = {
    f"test_{name}": f"round({name}, 4)" for name in _METRIC_NAMES if name != "f1_macro"
}


def evaluate_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank all stored models by weighted F1 and publish the comparison.

    For the current model, also write the confusion counts and ROC points, and upsert
    its metrics into the workspace's copy of the registry.
    """
    workspace = Workspace(spark, out_dir)
    models = read_stored_models(spark, data_dir)
    scored_df = durable(_score_with_models(spark, data_dir, models))
    versions = [model.version for model in models]
    leaderboard_df = publish_comparison(
        workspace, scored_df, "level", "model_version", versions
    )
    _register_metrics(workspace, data_dir, models, leaderboard_df)
    return leaderboard_df


def publish_comparison(
    workspace: Workspace,
    scored_df: DataFrame,
    label_col: str,
    model_col: str,
    model_names: Sequence[str],
) -> DataFrame:
    """Write and return the model leaderboard, and write confusion counts and ROC points for the last of `model_names`."""
    confusion_stats_df = materialize_report(
        metrics.aggregate_confusion_stats_by_key(
            scored_df, label_col, model_col, model_names
        )
    )
    is_current = f"{model_col} = {text(model_names[-1])}"
    leaderboard_df, *_ = run_concurrently(
        workspace.spark,
        lambda: materialize_report(
            metrics.build_leaderboard(
                confusion_stats_df,
                metrics.compute_roc_auc(scored_df, label_col, [model_col]),
                model_col,
            )
        ),
        lambda: workspace.write(
            CONFUSION_MATRIX_PATH,
            metrics.unpivot_confusion_counts(confusion_stats_df.filter(is_current)),
        ),
        lambda: workspace.write(
            ROC_POINTS_PATH, metrics.roc_points(scored_df.filter(is_current), label_col)
        ),
    )
    rounded_df = with_columns(
        leaderboard_df, {name: f"round({name}, 4)" for name in _METRIC_NAMES}
    )
    workspace.write(
        MODEL_COMPARISON_PATH, rounded_df.coalesce(1).sortWithinPartitions("rank")
    )
    return leaderboard_df


def build_registry_fields(leaderboard_df: DataFrame, version: str) -> DataFrame:
    """Convert a leaderboard row to registry fields for `version`, with the current UTC time as `evaluated_at`."""
    evaluated_at_expr = "convert_timezone('UTC', localtimestamp()) AS evaluated_at"
    return leaderboard_df.selectExpr(
        f"{text(version)} AS model_version",
        *alias_exprs(_REGISTRY_METRIC_EXPRS),
        evaluated_at_expr,
    )


def upsert_registry_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the current model's test metrics into the workspace's registry, and return the updated registry.

    Other entries and fields are unchanged, so the job is safe to rerun after each new batch of surveys.
    """
    workspace = Workspace(spark, out_dir)
    models = read_stored_models(spark, data_dir)
    scored_df, confusion_stats_df = _score_and_aggregate(spark, data_dir, models[-1:])
    leaderboard_df = metrics.build_leaderboard(
        confusion_stats_df,
        metrics.compute_roc_auc(scored_df, "level", _MODEL_KEY),
        "model_version",
    )
    registry_df = _register_metrics(workspace, data_dir, models, leaderboard_df)
    is_current = f"model_version = {text(get_active_version(workspace))} AS is_current"
    return registry_df.selectExpr(
        "model_version",
        "model_name",
        "trained_at",
        is_current,
        "features_used",
        *_REGISTRY_METRIC_EXPRS,
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each combination of true and predicted risk level for every stored model.

    Each model has nine rows, including zero counts. The prediction is the most probable level, never UNCERTAIN.
    """
    _, confusion_stats_df = _score_and_aggregate(
        spark, data_dir, read_stored_models(spark, data_dir)
    )
    return metrics.unpivot_confusion_counts(confusion_stats_df, _MODEL_KEY)


def per_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1, ROC AUC and Brier score for every stored model and risk level.

    Each level is evaluated one-vs-rest, which reveals weaknesses that averaged metrics hide.
    """
    scored_df, confusion_stats_df = _score_and_aggregate(
        spark, data_dir, read_stored_models(spark, data_dir)
    )
    report_df = metrics.classification_report(confusion_stats_df, _MODEL_KEY)
    joined_df = report_df.join(
        metrics.compute_roc_auc(scored_df, "level", _MODEL_KEY),
        [*_MODEL_KEY, "level"],
        "left",
    )
    return joined_df.selectExpr("* EXCEPT (brier)", "brier")


def roc_curves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the current model's full one-vs-rest ROC curve for each risk level.

    There is one candidate operating point per distinct `score_ppm`, the probability in parts per million.
    """
    return metrics.roc_points(
        _score_with_current_model(spark, data_dir, settings), "level"
    )


def high_threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sweep thresholds from 10% to 85% on the current model's probability of High, and mark the one with the best F1.

    A warning service may want to flag High well before it becomes the most probable level.
    """
    return metrics.threshold_sweep(
        _score_with_current_model(spark, data_dir, settings), "level"
    )


def confidence_floor_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the current model's coverage and accuracy across a range of confidence thresholds for UNCERTAIN."""
    return metrics.floor_sweep(
        _score_with_current_model(spark, data_dir, settings), "level"
    )


def high_miss_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's misclassification cost, weighting a false negative for High as five false positives.

    A `normalised_cost` of 1 equals the cost of never predicting High.
    """
    _, confusion_stats_df = _score_and_aggregate(
        spark, data_dir, read_stored_models(spark, data_dir)
    )
    return metrics.miss_cost(confusion_stats_df, _MODEL_KEY)


def _score_with_current_model(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return load_current_model(spark, data_dir, settings).transform(
        read_labelled_surveys(spark, data_dir)
    )


def _score_with_models(
    spark: SparkSession, data_dir: str, models: Sequence[StoredModel]
) -> DataFrame:
    return score_with_models(
        read_labelled_surveys(spark, data_dir, KEY), models, ["level"]
    )


def _score_and_aggregate(
    spark: SparkSession, data_dir: str, models: Sequence[StoredModel]
) -> tuple[DataFrame, DataFrame]:
    """Return the labelled surveys scored by each model, and the confusion statistics per model."""
    scored_df = _score_with_models(spark, data_dir, models)
    return scored_df, metrics.aggregate_confusion_stats_by_key(
        scored_df, "level", "model_version", [model.version for model in models]
    )


def _register_metrics(
    workspace: Workspace,
    data_dir: str,
    models: Sequence[StoredModel],
    leaderboard_df: DataFrame,
) -> DataFrame:
    features_used_expr = case_when(
        (f"model_version = {text(model.version)}", texts(model.features_used))
        for model in models
    )
    entries_df = with_columns(
        read_table(workspace.spark, data_dir, "model_registry"),
        {"features_used": features_used_expr},
    )
    current_version = models[-1].version
    metrics_df = build_registry_fields(
        leaderboard_df.filter(f"model_version = {text(current_version)}"),
        current_version,
    )
    return upsert_entries(workspace, entries_df.join(metrics_df, _MODEL_KEY, "left"))
