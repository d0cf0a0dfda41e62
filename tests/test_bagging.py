"""Tests for the blockwise random forest, with MLlib as the reference."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from highwater.domain import RISK_LEVELS, PROBABILITY_COLUMNS
from highwater.ml.stage import to_array_function
from highwater.ml.trees import RandomForest
from highwater.runtime import create_small_df
from highwater.sources.model_store import load_model, save_models
from tests import brute_force
from tests.support import to_sorted_pandas

SHARES = list(PROBABILITY_COLUMNS)
FOREST = RandomForest("id", "level", trees=60, block_rows=1_500)
# With 21 values per feature, both forests have the same candidate thresholds despite different bin counts.
VECTORS = np.random.default_rng(6).integers(-10, 11, (5000, 4)) / 5
RING_LABELS = np.array(RISK_LEVELS)[
    np.digitize(np.hypot(VECTORS[:, 0], VECTORS[:, 1]), [0.6, 1.8])
]


@pytest.fixture(scope="module")
def sides(spark):
    df = create_small_df(
        spark,
        zip(range(5000), VECTORS.tolist(), RING_LABELS),
        "id int, vector array<double>, level string",
    )
    return df.where("id < 4000"), df.where("id >= 4000")


@pytest.fixture(scope="module")
def model(sides):
    return FOREST.fit(sides[0])


def test_blockwise_probabilities_match_mllib_on_imbalanced_classes(sides, model):
    train_df, test_df = sides
    mllib_model = replace(FOREST, block_rows=4_000).fit(train_df)
    actual, expected = (
        to_sorted_pandas(forest.transform(test_df), "id")[SHARES]
        for forest in (model, mllib_model)
    )
    assert np.mean(brute_force.argmax_levels(actual) == RING_LABELS[4000:]) > 0.9
    assert np.abs(actual - expected).to_numpy().mean() < 0.03
    assert actual.sum(axis=1).to_numpy() == pytest.approx(1)
    assert len(model.trees) == FOREST.trees


def test_trees_respect_max_depth_and_are_independent_of_block_size(sides):
    shallow_forest = replace(FOREST, max_depth=3)
    trees = shallow_forest.fit(sides[0]).trees
    assert trees.equals(
        replace(shallow_forest, block_rows=300).fit(sides[0].repartition(20)).trees
    )
    assert max(trees["depth"].to_pylist()) == 3


def test_reloaded_forest_matches_array_function_scores(sides, model, workspace):
    save_models(workspace, {"forest": model})
    reloaded_scores = to_sorted_pandas(
        load_model(workspace, "forest").transform(sides[1]), "id"
    )[SHARES]
    assert (
        reloaded_scores.to_numpy() == to_array_function(model)(VECTORS[4000:].T).T
    ).all()


def test_single_class_input_produces_trees_without_splits(spark):
    df = spark.range(30).selectExpr(
        "id", "array(1D, id % 3D) AS vector", "'Low' AS level"
    )
    assert (
        to_sorted_pandas(replace(FOREST, block_rows=10).fit(df).transform(df)).p_low
        == 1
    ).all()
