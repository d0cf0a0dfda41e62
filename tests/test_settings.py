"""Tests that settings from config files and the command line are applied to jobs."""

import pytest

from highwater import cli
from highwater.errors import SettingsError
from highwater.plans.configured import SETTINGS_PATH, run_with_settings
from highwater.settings import Settings
from tests import brute_force
from tests.support import to_sorted_pandas


@pytest.mark.parametrize(
    "values",
    [
        {"floor": 0.5},
        {"folds": 1},
        {"test_share": 1},
        {"seed": "x"},
        {"stress_percents": []},
    ],
)
def test_rejects_unknown_and_invalid_settings(values):
    with pytest.raises(SettingsError, match=next(iter(values))):
        Settings().changed(values)


def test_cli_overrides_settings_file(awkward, workspace, tmp_path):
    (tmp_path / "run.toml").write_text("stress_percents = [5, 30, 50]\nseed = 1\n")
    cli_args = [
        "--data",
        awkward,
        "--out",
        workspace.root,
        "--settings",
        str(tmp_path / "run.toml"),
        "--set",
        "seed=7",
    ]
    assert cli.main(["inject_noise", *cli_args]) == 0
    assert set(
        to_sorted_pandas(workspace.read("results/inject_noise.parquet")).noise_percent
    ) == {5, 30, 50}
    assert workspace.read_document(SETTINGS_PATH)["seed"] == 7
    assert Settings.from_file(workspace.path(SETTINGS_PATH)) == Settings(
        seed=7, stress_percents=(5, 30, 50)
    )


def test_run_metrics_reflect_custom_settings(spark, awkward):
    no_stress = {"stress_percents": [0], "scale_shifts": [1]}
    settings = Settings(
        confidence_floor=0, drift_threshold=0, test_share=0.5, folds=2, **no_stress
    )
    metrics = (
        to_sorted_pandas(run_with_settings(spark, awkward, settings=settings))
        .set_index("measure")
        .value
    )
    assert (
        metrics["uncertain_share"],
        metrics["drifted_factors"],
        metrics["worst_f1_drop"],
    ) == (0, 20, 0)
    assert metrics["test_rows"] == pytest.approx(
        len(brute_force.read_labelled_surveys(awkward)) / 2, abs=5
    )
