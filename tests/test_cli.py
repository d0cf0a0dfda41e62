"""Tests for the command-line interface."""

import inspect

import pytest

from highwater import cli


def test_help_lists_every_job_with_description(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    for name, job in cli.discover_jobs().items():
        assert name in help_text and inspect.getdoc(job)


def test_job_writes_result(awkward, workspace):
    assert (
        cli.main(
            [
                "balanced_level_weights",
                "--data",
                awkward,
                "--out",
                workspace.root,
                "--format",
                "json",
            ]
        )
        == 0
    )
    assert workspace.read("results/balanced_level_weights.json").count() == 3


def test_job_error_is_logged_with_nonzero_exit_code(awkward, workspace, caplog):
    assert (
        cli.main(
            [
                "run_all_phases",
                "--data",
                awkward,
                "--out",
                workspace.root,
                "--start-at",
                "score",
            ]
        )
        == 1
    )
    assert "has not been written" in caplog.text
