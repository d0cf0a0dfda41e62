"""Tests for serving, explaining, auditing and replacing a newly trained non-linear champion model."""

import subprocess
import sys

import numpy as np
import pytest

from highwater.domain import KEY, LABEL, PROBABILITY_COLUMNS, TARGET
from highwater.ml.trees import BoostedTrees
from highwater.plans import retraining, serving, trained
from highwater.plans.preparation import prepare
from highwater.settings import Settings
from highwater.sources.registry import read_registry_entries
from highwater.streaming.scoring import stream_score_requests
from tests import samples
from tests.support import to_sorted_pandas, profile

SHARES = list(PROBABILITY_COLUMNS)
RELEVANT_FACTORS = (
    "monsoon_intensity",
    "urbanization",
    "siltation",
    "drainage_systems",
    "landslides",
)
BOOSTED_TREES = BoostedTrees(
    KEY, LABEL, max_depth=4, balanced=True, iterations=25, learning_rate=0.3
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write surveys in which only five factors vary, so that exact attributions can be computed."""
    ratings = (
        np.random.default_rng(8)
        .poisson(5, (900, len(RELEVANT_FACTORS)))
        .astype(float)
        .tolist()
    )
    surveys = [
        {KEY: i, TARGET: sum(row) / 50} | profile(**dict(zip(RELEVANT_FACTORS, row)))
        for i, row in enumerate(ratings)
    ]
    return samples.write_tables(tmp_path_factory.mktemp("trained"), surveys=surveys)


@pytest.mark.parametrize("learnable", [True, False])
def test_retrained_model_is_promoted_only_if_f1_improves(
    spark, tables, awkward, workspace, learnable
):
    requests = [
        samples.make_request(i, -i, siltation=float(i % 15), monsoon_intensity=14.0)
        for i in range(152)
    ]
    # The 30 most recent requests form the holdout set. If not learnable, their labels contradict the training data.
    flood_labels = [3 < i % 15 < 11 if learnable else i < 30 for i in range(152)]
    outcomes = [
        samples.make_outcome(i, 1, 0.9 if flooded else 0.1)
        for i, flooded in enumerate(flood_labels)
    ]
    data_dir = tables(live_inputs=requests * 2, outcomes=outcomes)
    options = {
        "out_dir": workspace.root,
        "classifiers": {"boosted": BOOSTED_TREES},
        "settings": Settings(folds=2),
    }
    result = to_sorted_pandas(
        retraining.retrain_on_outcomes(spark, data_dir, **options), "request_id"
    )
    assert list(result.request_id) == list(range(30)) and set(
        result.training_samples
    ) == {122}
    assert set(result.promoted) == set(result.new_f1 > result.old_f1) == {learnable}
    assert "KS" in workspace.read_document(retraining.REASONS_PATH)["reasons"]

    assert to_sorted_pandas(
        retraining.retrain_on_outcomes(spark, data_dir, **options), "request_id"
    ).equals(result)
    (new_version,) = {entry.stored_as for entry in read_registry_entries(workspace)} - {
        None
    }
    assert (
        workspace.read_document(retraining.NEW_MODEL_DECISION_PATH)["model_version"]
        == new_version
    )
    served_version = (
        serving.score_requests(spark, awkward, workspace.root, trained=True)
        .first()
        .model_version
    )
    assert served_version == (new_version if learnable else "1.10")
