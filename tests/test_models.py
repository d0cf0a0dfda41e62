"""Tests for feature stages and classifiers, checked against exact solutions and held-out accuracy."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import DecisionTreeClassifier

from highwater.domain import FACTORS, RISK_LEVELS, PROBABILITY_COLUMNS
from highwater.ml.transforms import DomainFeatureTransformer, OutlierCapper
from highwater.ml.trees import BoostedTrees, RandomForest
from highwater.operators.attribution import BackgroundSample, shapley_values
from highwater.operators.metrics import ACCURACY
from highwater.plans import custom_stages, features
from highwater.runtime import create_small_df
from tests import brute_force
from tests.support import INF, NAN, to_sorted_pandas, profile

SHARES = list(PROBABILITY_COLUMNS)
ENSEMBLES = [
    RandomForest("id", "level", trees=30),
    BoostedTrees(
        "id", "level", max_depth=6, balanced=True, iterations=60, learning_rate=0.2
    ),
]


def test_derived_features_respect_settings_and_available_columns(spark):
    schema = "siltation double, river_management double, aggregate_hazard_index double"
    df = create_small_df(spark, [(4.0, 2.0, 9.0), (INF, -1e-6, 9.0)], schema)
    indices = {
        "mix": ("siltation", "river_management", "absent"),
        "nothing": ("absent",),
    }
    result_df = DomainFeatureTransformer(
        indices, [("siltation", "siltation"), ("siltation", "absent")]
    ).transform(df)
    assert result_df.columns == [
        "siltation",
        "river_management",
        "mix",
        "siltation_x_siltation",
        "siltation_pressure",
    ]
    assert [row[2:] for row in result_df.collect()] == [
        (3.0, 16.0, 4 / (2 + 1e-6)),
        (-1e-6, None, None),
    ]


def test_outlier_capping_is_idempotent(spark):
    values = [*map(float, range(101)), INF, NAN, None]
    df = create_small_df(
        spark, [(value, -INF) for value in values], "a double, b double"
    )
    capper_model = OutlierCapper(["a", "b"]).fit(df)
    capped_df = capper_model.transform(df)
    assert [tuple(row) for row in capped_df.tail(4)] == [
        (99, -INF),
        (99, -INF),
        (None, -INF),
        (None, -INF),
    ]
    assert capper_model.transform(capped_df).collect() == capped_df.collect()


@pytest.mark.parametrize("learner", ENSEMBLES, ids=["forest", "boosted"])
def test_ensembles_learn_concentric_classes_regardless_of_partitioning(spark, learner):
    vectors = np.random.default_rng(6).normal(size=(5000, 4))
    levels = np.array(RISK_LEVELS)[
        np.digitize(np.hypot(vectors[:, 0], vectors[:, 1]), [0.9, 1.5])
    ]
    df = create_small_df(
        spark,
        zip(range(5000), vectors.tolist(), levels),
        "id int, vector array<double>, level string",
    )
    train_df = df.where("id < 4000")
    test_df = df.where("id >= 4000")
    probs, repartitioned_probs = (
        to_sorted_pandas(learner.fit(fit_df).transform(test_df), "id")[SHARES]
        for fit_df in (train_df, train_df.repartition(5))
    )
    assert np.mean(brute_force.argmax_levels(probs) == levels[4000:]) > 0.9
    assert probs.equals(repartitioned_probs)


@pytest.mark.parametrize("learner", ENSEMBLES, ids=["forest", "boosted"])
def test_ensembles_learn_rare_class(spark, learner):
    df = spark.range(40_000).selectExpr(
        "id",
        "array(id % 20D, id DIV 20 % 10D, id DIV 200 % 10D) AS vector",
        "CASE WHEN id % 2000 = 1999 THEN 'High' WHEN id % 20 < 10 THEN 'Low' ELSE 'Medium' END AS level",
    )
    predictions = to_sorted_pandas(
        learner.fit(df).transform(df.where("id < 2000")), "id"
    )
    assert (brute_force.argmax_levels(predictions[SHARES]) == predictions.level).all()


def test_boosting_subsamples_only_above_max_fit_rows(spark):
    df = spark.range(300).selectExpr(
        "id", "array(id % 7D) AS vector", "IF(id % 7 < 3, 'Low', 'High') AS level"
    )
    learners = (
        BoostedTrees("id", "level", 2, False, iterations=3, max_fit_rows=limit)
        for limit in (10**6, 300, 200)
    )
    below_limit, at_limit, above_limit = (learner.fit(df).trees for learner in learners)
    assert below_limit.equals(at_limit) and not below_limit.equals(above_limit)


def test_boosted_trees_are_independent_of_block_size(spark):
    level_expr = "CASE WHEN id % 7 < 3 THEN 'Low' WHEN id % 11 < 4 THEN 'Medium' ELSE 'High' END AS level"
    df = spark.range(900).selectExpr(
        "id", "array(id % 7D, id % 11D, id % 13D) AS vector", level_expr
    )
    learner = BoostedTrees("id", "level", max_depth=2, balanced=True, iterations=22)
    assert (
        replace(learner, block_rows=300).fit(df).trees.to_pylist()
        == learner.fit(df).trees.to_pylist()
    )


def test_boosting_caps_task_count_at_parallelism_without_changing_trees(spark):
    sc = spark.sparkContext
    num_cores = spark.sparkContext.defaultParallelism
    level_expr = "CASE WHEN id % 7 < 3 THEN 'Low' WHEN id % 11 < 4 THEN 'Medium' ELSE 'High' END AS level"
    df = spark.range(200 * num_cores).selectExpr(
        "id", "array(id % 7D, id % 11D, id % 13D) AS vector", level_expr
    )
    learner = BoostedTrees("id", "level", max_depth=2, balanced=True, iterations=3)
    multi_block_model = replace(learner, block_rows=100).fit(df)
    tracker = sc.statusTracker()
    last_job = tracker.getJobInfo(max(tracker.getJobIdsForGroup()))
    assert tracker.getStageInfo(max(last_job.stageIds)).numTasks == max(num_cores, 2)
    assert multi_block_model.trees.to_pylist() == learner.fit(df).trees.to_pylist()


class AddColumn(Transformer):
    def __init__(self, expression):
        super().__init__()
        self.expression = expression

    def _transform(self, df):
        return df.selectExpr("*", self.expression)


class CentreBurden(Estimator):
    def __init__(self):
        super().__init__()
        self.sizes = []

    def _fit(self, df):
        row_count, mean = df.selectExpr("count(*)", "avg(burden)").first()
        self.sizes.append(row_count)
        return AddColumn(f"burden - {mean}D AS excess")


def test_cross_validation_fits_custom_pipeline_per_fold_with_custom_metric(
    spark, supplied, workspace, caplog
):
    centring_stage = CentreBurden()
    row_count = len(brute_force.read_labelled_surveys(supplied))
    ranking_df = custom_stages.fit_with_user_stages(
        spark,
        supplied,
        workspace.root,
        stages=[AddColumn(f"{' + '.join(FACTORS)} AS burden"), centring_stage],
        new_features=["excess"],
        classifier=DecisionTreeClassifier(maxDepth=3),
        rule=f"100 * {ACCURACY}",
    )
    assert 80 < ranking_df.first().cv_mean <= 100
    assert len(centring_stage.sizes) == 6 and sum(centring_stage.sizes) == 5 * row_count
    assert "not stored" in caplog.text and not workspace.find("models/custom")
