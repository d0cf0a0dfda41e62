"""Running jobs with the user's own settings, and showing what these change."""

from __future__ import annotations

import dataclasses
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from highwater.domain import UNCERTAIN
from highwater.functions.sql import text
from highwater.plans.monitoring import drift_check
from highwater.plans.preparation import prepare_splits
from highwater.plans.serving import score_requests
from highwater.plans.stress import robustness_report
from highwater.plans.training import cross_validate_logistic
from highwater.runtime import map_concurrently, create_small_df
from highwater.settings import DEFAULT_SETTINGS, Settings
from highwater.sources.workspace import Workspace

SETTINGS_PATH = "settings.json"

# The jobs of a trial run, each with the settings that it shows and what is measured on its result.
_TRIAL_JOBS = [
    (
        score_requests,
        ["confidence_floor"],
        {"uncertain_share": f"avg(int(decision = {text(UNCERTAIN)}))"},
    ),
    (drift_check, ["drift_threshold"], {"drifted_factors": "count_if(drifted)"}),
    (prepare_splits, ["test_share", "seed"], {"test_rows": "count_if(split = 'test')"}),
    (
        cross_validate_logistic,
        ["folds", "kept_features", "seed"],
        {"cv_mean": "max(cv_mean)", "cv_std": "max(cv_std)"},
    ),
    (
        robustness_report,
        ["stress_percents", "scale_shifts", "seed"],
        {"worst_f1_drop": "max(f1_drop)"},
    ),
]


def run_with_settings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    job: Callable[..., DataFrame] | None = None,
    **options: object,
) -> DataFrame:
    """Run a job with the given settings, or try them out on scoring, drift, splitting, training and stress.

    The settings are recorded in `out_dir`. `job` gets those of `options` that it takes. A trial run
    returns one line per measure, with the `settings` that bear on it.
    """
    Workspace(spark, out_dir).write_document(
        SETTINGS_PATH, dataclasses.asdict(settings)
    )
    offered = {"out_dir": out_dir, "settings": settings} | options

    def run(chosen: Callable[..., DataFrame]) -> DataFrame:
        accepted = inspect.signature(chosen).parameters
        return chosen(
            spark,
            data_dir,
            **{name: value for name, value in offered.items() if name in accepted},
        )

    def try_out(trial: tuple) -> list[tuple]:
        chosen, names, measures = trial
        shown = ", ".join(f"{name}={getattr(settings, name)}" for name in names)
        values = (
            run(chosen)
            .selectExpr(*(f"double({measure})" for measure in measures.values()))
            .first()
        )
        return [
            (chosen.__name__, shown, *measured) for measured in zip(measures, values)
        ]

    if job:
        return run(job)
    lines = [
        line for own in map_concurrently(spark, try_out, _TRIAL_JOBS) for line in own
    ]
    return create_small_df(
        spark, lines, "job string, settings string, measure string, value double"
    )
