"""Tests for scoring batches of similar profiles with a tree model."""

import numpy as np

from highwater.functions.matrices import softmax
from highwater.ml import trees


def test_profiles_with_identical_bins_are_scored_once(monkeypatch):
    batch_sizes = []
    monkeypatch.setattr(
        trees,
        "leaf_adder",
        lambda _: lambda bins: batch_sizes.append(bins.shape[1]) or bins.astype(float),
    )
    profiles = np.random.default_rng(2).random((3, 500))
    probabilities = trees.BoostedModel([[0.5]] * 3, None).on_arrays()(profiles)
    assert batch_sizes == [8]
    assert np.array_equal(probabilities, softmax((profiles > 0.5).astype(float)))
