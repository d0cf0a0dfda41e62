"""Jobs that build and validate labelled train and test sets from raw surveys."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from highwater.domain import (
    FACTORS,
    KEY,
    LABEL,
    RISK_LEVELS,
    SIGNIFICANCE_LEVEL,
    TARGET,
)
from highwater.functions.levels import encode_level, to_risk_level
from highwater.functions.ratings import is_missing
from highwater.functions.sql import aggregate, number, text
from highwater.operators import splitting
from highwater.operators.drift import ks_test
from highwater.operators.profiling import class_balance
from highwater.operators.sampling import with_folds, with_holdout
from highwater.operators.splitting import Split
from highwater.runtime import run_concurrently, durable, spread
from highwater.settings import DEFAULT_SETTINGS, Settings
from highwater.sources.splits import read_split, write_split
from highwater.sources.tables import read_labelled_surveys, read_table
from highwater.sources.workspace import Workspace

log = logging.getLogger(__name__)

UNLABELLED_PATH = "splits/unlabelled.parquet"


def build_survey_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> Split:
    """Build the standard train/test split of the surveys without materializing it."""
    surveys_df = read_table(spark, data_dir, "surveys")
    return splitting.stratified_split(
        surveys_df, KEY, test_share=settings.test_share, seed=settings.seed
    )


def materialize_survey_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> Split:
    """Materialize the standard split for jobs that scan it several times."""
    split = build_survey_split(spark, data_dir, settings)
    return replace(split, rows=durable(spread(split.rows, KEY)))


def prepare(
    workspace: Workspace, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Write the standard split with its medians and cut points, and write unlabelled surveys separately."""
    spark = workspace.spark
    surveys_df = read_table(spark, data_dir, "surveys")
    *_, all_factors_present = run_concurrently(
        spark,
        lambda: write_split(workspace, build_survey_split(spark, data_dir, settings)),
        lambda: workspace.write(UNLABELLED_PATH, surveys_df.filter(is_missing(TARGET))),
        surveys_df.filter(" OR ".join(map(is_missing, FACTORS))).isEmpty,
    )
    if not all_factors_present:
        log.warning(
            "The raw factors hold missing values; they are filled with the medians of the train rows"
        )


def get_split_workspace(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    settings: Settings = DEFAULT_SETTINGS,
) -> Workspace:
    """Return a workspace with a stored split. `out_dir` must already contain one; if None, a new split is prepared."""
    workspace = Workspace(spark, out_dir)
    if out_dir is None:
        prepare(workspace, data_dir, settings)
    return workspace


def prepare_splits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Split the labelled surveys 80/20, stratified by target decile, then write and return both sets.

    Missing factors are imputed with medians, and `risk_level` bins the target at its tertiles.
    Both are fitted on the train set only. Ratings are not rescaled.
    """
    workspace = Workspace(spark, out_dir)
    prepare(workspace, data_dir, settings)
    return read_split(workspace).rows


def split_quality_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Check the stored split for missing values, size, overlap, raw scale and cut point order; report class shares.

    Each check reports its `observed` value and whether it `passed`. A failed check does not stop the others.
    """
    split = read_split(get_split_workspace(spark, data_dir, out_dir, settings))
    return splitting.run_quality_checks(split, test_share=settings.test_share)


def split_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return test surveys whose factors and target also occur in the train set. Such leakage inflates test metrics."""
    return splitting.find_overlapping_rows(
        build_survey_split(spark, data_dir, settings), KEY
    )


def split_ks_test(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each factor's train and test distributions with a two-sample Kolmogorov-Smirnov test.

    Test metrics are unreliable if the distributions differ. A p-value below 0.05 is flagged.
    """
    return compare_train_test_distributions(
        build_survey_split(spark, data_dir, settings)
    )


def compare_train_test_distributions(split: Split) -> DataFrame:
    return ks_test(
        split.rows.selectExpr("*", "split = 'test' AS is_live"), FACTORS
    ).selectExpr(
        "factor",
        "n_reference AS n_train",
        "n_live AS n_test",
        "ks_stat",
        "p_value",
        f"(p_value < {number(SIGNIFICANCE_LEVEL)}) IS TRUE AS drift_detected",
        "note",
    )


def encode_tertile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the target at its tertiles and return each survey's label as a string, integer codes and one-hot columns.

    `appearance_code` indexes the levels in order of first occurrence by survey id.
    """
    surveys_df = read_table(spark, data_dir, "surveys")
    cuts = splitting.compute_tertile_cuts(surveys_df)
    cut_low, cut_high = map(number, cuts)
    labelled_df = surveys_df.selectExpr(
        KEY,
        f"{cut_low} AS cut_low",
        f"{cut_high} AS cut_high",
        f"{to_risk_level(cuts=cuts)} AS {LABEL}",
    )
    first_id_by_level = dict(
        aggregate(
            labelled_df.filter(f"{LABEL} IS NOT NULL"),
            [LABEL],
            {"first": f"min({KEY})"},
        ).collect()
    )
    return labelled_df.selectExpr(
        "*",
        f"{encode_level(LABEL)} AS code",
        *(
            f"int({LABEL} = {text(level)}) AS is_{level.lower()}"
            for level in RISK_LEVELS
        ),
        f"int({encode_level(LABEL, sorted(first_id_by_level, key=first_id_by_level.get))}) AS appearance_code",
    )


def balanced_level_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the labelled surveys and the balanced class weights.

    These weights give every observed level the same total weight in training.
    """
    return class_balance(read_labelled_surveys(spark, data_dir), "level")


def stratified_folds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each labelled survey to one of five folds and, independently, 20% of each level to a holdout set.

    Both assignments hash the survey id, so they do not depend on partitioning or row order.
    """
    surveys_df = read_labelled_surveys(spark, data_dir).select(KEY, "level")
    folds_df = with_folds(
        surveys_df, KEY, "level", settings.folds, f"fold{settings.seed}"
    )
    return with_holdout(folds_df, KEY, "level", seed=f"holdout{settings.seed}")
