"""Jobs that perturb the surveys to measure the robustness of the current model."""

from __future__ import annotations

import logging
from collections import defaultdict

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from highwater.domain import FACTORS, KEY
from highwater.functions.ratings import fill_default_ratings
from highwater.functions.sql import with_columns
from highwater.operators import perturbation, stress
from highwater.runtime import create_small_df
from highwater.settings import DEFAULT_SETTINGS, Settings
from highwater.sources.registry import load_current_model
from highwater.sources.tables import read_labelled_surveys, read_table
from highwater.sources.workspace import Workspace

log = logging.getLogger(__name__)

ROBUSTNESS_REPORT_PATH = "evaluation/robustness.json"

# Maps a variant prefix to its report section. Any other variant gets its own section.
_REPORT_SECTIONS = {"noise": "noise", "drop": "lost_values", "scale": "scale_shift"}


def inject_noise(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Copy each survey with Gaussian noise at 10% and 20% of each factor's standard deviation, clipped to its range."""
    surveys_df = with_columns(
        read_table(spark, data_dir, "surveys", KEY), fill_default_ratings()
    )
    noisy_df = perturbation.generate_noisy_copies(
        surveys_df, KEY, settings.stress_percents, settings.seed
    )
    return noisy_df.selectExpr(KEY, "noise_percent", *FACTORS)


def dropout_and_refill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Copy each survey with a random 10% and 20% of its factors dropped and imputed with their medians."""
    surveys_df = with_columns(
        read_table(spark, data_dir, "surveys", KEY), fill_default_ratings()
    )
    dropout_df = perturbation.generate_dropout_copies(
        surveys_df, KEY, settings.stress_percents, settings.seed
    )
    return dropout_df.selectExpr(KEY, "drop_percent", "n_dropped", "dropped", *FACTORS)


def noise_stress_test(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the current model's weighted F1 at four noise levels, with five trials each."""
    surveys_df = _load_imputed_surveys(spark, data_dir)
    model = load_current_model(spark, data_dir, settings)
    return stress.noise_stress(
        surveys_df, KEY, "level", model, settings.noise_percents, seed=settings.seed
    )


def feature_ablation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank all features by the drop in the current model's score when each is replaced with its median."""
    surveys_df = read_labelled_surveys(spark, data_dir, KEY)
    model = load_current_model(spark, data_dir, settings)
    medians = stress.compute_preprocessed_medians(surveys_df, model)
    return stress.ablation(
        surveys_df, "level", model, medians, settings.ablation_metric
    ).drop("n")


def robustness_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Evaluate the current model under noise, missing values, scale shift and extreme profiles, and report a verdict."""
    surveys_df = _load_imputed_surveys(spark, data_dir)
    model = load_current_model(spark, data_dir, settings)
    return publish_robustness(
        Workspace(spark, out_dir), surveys_df, "level", model, settings
    )


def publish_robustness(
    workspace: Workspace,
    surveys_df: DataFrame,
    label_col: str,
    model: Transformer,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write a model's robustness report as JSON and return its rows. Log a warning if the verdict is not ROBUST."""
    perturbation_levels = (settings.stress_percents, settings.scale_shifts)
    report_df = stress.evaluate_robustness(
        surveys_df, KEY, label_col, model, settings.seed, *perturbation_levels
    )
    rows = sorted(report_df.collect())
    sections = defaultdict(dict)
    for row in rows:
        sections[_REPORT_SECTIONS.get(row.variant.partition("_")[0], row.variant)][
            row.variant
        ] = row.asDict()
    workspace.write_document(ROBUSTNESS_REPORT_PATH, sections)
    if rows and rows[0].verdict != stress.ROBUST:
        log.warning(
            "The model is %s under disturbed inputs; see %s",
            rows[0].verdict,
            workspace.path(ROBUSTNESS_REPORT_PATH),
        )
    return create_small_df(workspace.spark, rows, report_df.schema)


def _load_imputed_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_columns(
        read_labelled_surveys(spark, data_dir, KEY), fill_default_ratings()
    )
