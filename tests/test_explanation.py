"""Tests for Shapley attributions and the background samples used as their baseline."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from highwater.domain import FACTORS, RISK_LEVELS
from highwater.operators import attribution
from highwater.operators.clustering import fit_kmeans
from highwater.sources.registry import load_current_model
from tests import brute_force, samples
from tests.support import assert_same_rows

USED_FEATURES = (
    "environmental_risk",
    "infrastructure_vulnerability",
    "eco_damage",
    "watersheds",
)
RELEVANT_FACTORS = (
    "monsoon_intensity",
    "landslides",
    "deteriorating_infrastructure",
    "siltation",
    "drainage_systems",
    "deforestation",
    "climate_change",
    "watersheds",
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write tables whose models depend on only eight factors, so every subset can be enumerated."""
    rows = samples.default_rows()
    zero_weights = dict.fromkeys(["weight_low", "weight_medium", "weight_high"], 0.0)
    terms = [
        term if term["feature"] in USED_FEATURES else term | zero_weights
        for term in rows["model_terms"]
    ]
    return samples.write_tables(
        tmp_path_factory.mktemp("explained"),
        model_terms=terms,
        surveys=rows["surveys"][-220:],
    )


def compute_exact_shapley(
    data_dir: str, profiles: pd.DataFrame, background=None
) -> pd.Series:
    """Return exact Shapley values (`phi`) by row, factor and level. The background defaults to the median survey."""
    scorer = brute_force.load_current_scorer(data_dir)
    background = background or [
        (brute_force.ratings(brute_force.read(data_dir, "surveys")).median(), 1.0)
    ]
    values = [
        sum(
            weight
            * brute_force.compute_shapley_values(
                scorer, row, baseline, RELEVANT_FACTORS
            )
            for baseline, weight in background
        )
        for row in brute_force.filled(profiles).to_numpy()
    ]
    index = pd.MultiIndex.from_product(
        [profiles.index, FACTORS, RISK_LEVELS], names=["row", "factor", "level"]
    )
    return pd.Series(np.ravel(values), index).sort_index()


def read_valid_districts(data_dir: str) -> pd.DataFrame:
    return brute_force.filter_in_range(brute_force.read(data_dir, "districts"))


def root_mean_square(differences) -> float:
    return float(np.sqrt(np.mean(np.square(differences))))


def test_shapley_values_match_for_generic_transformer_and_stored_model(spark, awkward):
    profiles_df = spark.createDataFrame(
        brute_force.filled(read_valid_districts(awkward)).reset_index()
    )
    background = [
        attribution.BackgroundSample([4.0] * 20, 0.25),
        attribution.BackgroundSample([6.0] * 20, 0.75),
    ]
    model = load_current_model(spark, awkward)
    wrapped_model = PipelineModel(
        [SQLTransformer(statement="SELECT * FROM __THIS__"), model]
    )
    array_based_df, row_based_df = (
        attribution.shapley_values(profiles_df, "district_id", transformer, background)
        for transformer in (model, wrapped_model)
    )
    assert_same_rows(array_based_df.toArrow(), row_based_df.toArrow())


def test_kmeans_assigns_centroids_to_rare_profiles(spark):
    df = spark.range(1000).selectExpr("id", "double(IF(id < 3, id + 1, 0)) AS x")
    centroids = fit_kmeans(df, "id", ["x"])
    assert [(centroid.profile, centroid.members) for centroid in centroids] == [
        ([0], 997),
        ([1], 1),
        ([2], 1),
        ([3], 1),
    ]
