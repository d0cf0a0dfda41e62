"""Tests that physical plans keep the properties the jobs need to scale to large tables."""

import re

import pytest

from highwater.operators.copies import drop_exact_duplicates
from highwater.operators.significance import compute_anova_stats
from highwater.plans import (
    evaluation,
    explanation,
    features,
    planning,
    preparation,
    serving,
    stress,
)
from highwater.runtime import add_codegen_barrier, durable
from highwater.sources.tables import read_table
from highwater.streaming.replay import replay_table
from highwater.streaming.sinks import StreamRunner
from tests.support import session_settings


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) \w*{node_name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        features.engineer_features,
        preparation.stratified_folds,
        planning.district_risk_gauge,
        planning.intervention_impact,
        planning.sensitivity_grid,
        stress.inject_noise,
    ],
)
def test_row_wise_jobs_have_no_shuffle_join_or_python_udf(spark, awkward, plan_of, job):
    plan = plan_of(job(spark, awkward))
    assert [
        count_nodes(plan, name)
        for name in ("Scan parquet", "Exchange", "Join", "Python", "Arrow")
    ] == [1, 0, 0, 0, 0]


@pytest.mark.parametrize(
    "job",
    [
        evaluation.confusion_matrix,
        stress.feature_ablation,
        stress.noise_stress_test,
        explanation.global_importance,
    ],
)
def test_all_models_and_variants_share_one_scan(spark, awkward, plan_of, job):
    plan = plan_of(job(spark, awkward))
    assert (count_nodes(plan, "Scan parquet"), count_nodes(plan, "Join")) == (1, 0)


def test_scans_prune_unused_columns(spark, awkward, plan_of):
    assert "ReadSchema: struct<flood_probability:double>" in plan_of(
        preparation.balanced_level_weights(spark, awkward)
    )


def test_feature_ranking_runs_in_separate_codegen_stage(spark, plan_of):
    df = spark.range(0, 100, 1, 5).selectExpr(
        "sqrt(id) AS x", "IF(id < 50, 'Low', 'High') AS level"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        plan = plan_of(compute_anova_stats(df, ["x"], "level"))
    assert (
        len(
            set(
                re.findall(
                    r"^\(\d+\) (?:Range|Generate) \[codegen id : (\d+)",
                    plan,
                    re.MULTILINE,
                )
            )
        )
        == 2
    )
    assert add_codegen_barrier(df).rdd.getNumPartitions() == 5


def test_scored_requests_are_deduplicated_without_sort(
    spark, awkward, plan_of, monkeypatch
):
    plans = []

    def durable_spy(df):
        plans.append(plan_of(df))
        return durable(df)

    monkeypatch.setattr(serving, "durable", durable_spy)
    serving.score_requests(spark, awkward)
    assert [count_nodes(plans[0], name) for name in ("HashAggregate", "Sort")] == [2, 0]


def test_stream_drops_most_duplicates_before_shuffle(spark, awkward, workspace):
    query = StreamRunner(workspace).append(
        drop_exact_duplicates(
            replay_table(workspace, awkward, "live_inputs"), ["request_id"]
        ),
        "once",
    )
    query.awaitTermination()
    duplicate_count = (
        read_table(spark, awkward, "live_inputs").count()
        - spark.read.parquet(workspace.path("once")).count()
    )
    state_operators = (progress.stateOperators[0] for progress in query.recentProgress)
    assert (
        sum(
            operator.customMetrics["numDroppedDuplicateRows"]
            for operator in state_operators
        )
        < duplicate_count / 4
    )
