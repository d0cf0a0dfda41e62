"""Tests for persisted splits, model selection and the pipeline from raw surveys to scored districts."""

import pytest

from highwater.domain import KEY, RISK_LEVELS
from highwater.plans import preparation
from highwater.sources import splits
from tests import brute_force, samples
from tests.support import to_sorted_pandas


def test_rerunning_preparation_overwrites_stored_split(
    spark, awkward, tables, workspace, caplog
):
    preparation.prepare(
        workspace, tables(surveys=samples.default_rows()["surveys"][:200])
    )
    result = to_sorted_pandas(
        preparation.prepare_splits(spark, awkward, workspace.root), KEY
    )
    assert list(result[KEY]) == list(brute_force.read_labelled_surveys(awkward).index)
    assert workspace.read(preparation.UNLABELLED_PATH).count() == 3
    assert workspace.read_document(splits.CUT_POINTS_PATH)["levels"] == list(
        RISK_LEVELS
    )
    assert "missing values" in caplog.text
