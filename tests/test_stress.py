"""Tests for perturbed survey data and the robustness reports built from it."""

import numpy as np
import pytest
from pyspark.ml import Transformer

from highwater.domain import FACTORS
from highwater.operators.stress import EDGE_CASES, evaluate_robustness


def add_gaussian_noise(values, noise_ratio: float, seed: int):
    return values + np.random.default_rng(seed).normal(
        0, noise_ratio * values.std(), values.shape
    )


class SiltationThresholdModel(Transformer):
    def __init__(self):
        super().__init__()
        self.edge_rows = 0

    def _transform(self, df):
        self.edge_rows += df.filter(df.variant == EDGE_CASES).count()
        return df.selectExpr(
            "*",
            "double(siltation <= 5) p_low",
            "0D p_medium",
            "double(siltation > 5) p_high",
        )


def test_edge_case_profiles_are_scored_once_and_evaluated_against_all_labels(spark):
    rating_exprs = (f"id % 10D AS {factor}" for factor in FACTORS)
    model = SiltationThresholdModel()
    df = spark.range(100).selectExpr(
        "id", "IF(id < 70, 'Low', 'High') AS level", *rating_exprs
    )
    metrics = (
        evaluate_robustness(df, "id", "level", model)
        .filter(f"variant = '{EDGE_CASES}'")
        .first()
    )
    correct_counts = {"unchanged": 54, "maximum": 30, "minimum": 70, "median": 70}
    assert (metrics.n, metrics.accuracy) == (400, sum(correct_counts.values()) / 400)
    assert model.edge_rows == 100 + 3
