"""Tests that the skew-resistant operators match their naive equivalents."""

import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from highwater.operators.joins import salted_join
from highwater.operators.ordering import with_running_totals, with_global_rank
from highwater.operators.quantiles import column_quantiles
from highwater.operators.sampling import simple_random_sample, with_folds, with_holdout
from highwater.plans.preparation import stratified_folds
from highwater.runtime import create_small_df
from tests.support import INF, NAN, to_sorted_pandas, session_settings

QUANTILE_PROBABILITIES = [0, 0.01, 0.33333, 0.5, 0.99, 1]
NO_COALESCE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def test_quantiles_are_exact_for_any_distribution(spark):
    rng, size = np.random.default_rng(1), 20_000
    pdf = pd.DataFrame(
        {
            "ratings": rng.poisson(5, size).astype(float),
            "smooth": rng.normal(0, 3, size),
            "narrow": 1000 + rng.normal(0, 1e-9, size),
            "wide": rng.choice([-1, 1], size) * 10 ** rng.uniform(-200, 200, size),
            "hot": np.where(rng.random(size) < 0.4, 0.5, rng.random(size)),
        }
    )
    actual = column_quantiles(
        spark.createDataFrame(pdf), list(pdf), QUANTILE_PROBABILITIES
    )
    for name, values in pdf.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, QUANTILE_PROBABILITIES), rel=1e-11, abs=0
        ), name


def test_quantiles_skip_missing_values(spark):
    rows = [
        (1.0, None),
        (INF, NAN),
        (NAN, -INF),
        (None, None),
        (-0.0, None),
        (0.0, None),
        (4.0, None),
    ]
    actual = column_quantiles(
        create_small_df(spark, rows, "given double, absent double"),
        ["given", "absent"],
        [0.5, 1],
    )
    assert actual == {"given": [0.5, 4.0], "absent": [None, None]}


def test_running_totals_carry_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "IF(id % 10 < 8, 0, id % 7) AS key", "id", "id % 5 AS amount"
    )
    with session_settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        totals = to_sorted_pandas(
            with_running_totals(df, ["key"], ["id"], ["amount"]), "id"
        )
        ranks = to_sorted_pandas(
            with_global_rank(df, "rank", [F.desc("amount"), "id"]), "rank"
        )
    assert totals.running_amount.equals(totals.groupby("key").amount.cumsum())
    assert totals.total_amount.equals(totals.groupby("key").amount.transform("sum"))
    assert list(ranks["rank"]) == list(range(1, 3001))
    assert list(ranks.id) == list(
        totals.sort_values(["amount", "id"], ascending=[False, True]).id
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, how):
    facts_df = spark.range(3000).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 7 END AS key"
    )
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS found")
    with session_settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        salted_df = salted_join(
            facts_df, lookup_df, "key", salt="id", how=how, min_lane_rows=100
        )
        joined = to_sorted_pandas(
            salted_df.withColumn("task", F.spark_partition_id()), "id"
        )
    assert joined.drop(columns="task").equals(
        to_sorted_pandas(facts_df.join(lookup_df, "key", how), "id")
    )
    assert joined[joined.key == 7].task.nunique() > 1


def test_holdout_and_sample_select_lowest_hashes(spark):
    df = spark.range(400_000).selectExpr(
        "id", "CASE WHEN id < 2 THEN 'a' WHEN id < 5 THEN 'b' ELSE 'c' END AS kind"
    )
    hash_ordered_ids = sorted(
        range(400_000), key=lambda key: hashlib.md5(f"{key}|42".encode()).hexdigest()
    )
    strata = [
        [key for key in hash_ordered_ids if key in members]
        for members in (range(2, 5), range(5, 400_000))
    ]
    holdout = to_sorted_pandas(with_holdout(df, "id", "kind", seed=42).where("holdout"))
    assert set(holdout.id) == {
        key for stratum in strata for key in stratum[: round(len(stratum) / 5)]
    }
    assert set(to_sorted_pandas(simple_random_sample(df, "id", 50)).id) == set(
        hash_ordered_ids[:50]
    )


def test_folds_are_independent_of_partitioning(spark):
    df = spark.range(503).selectExpr("id", "IF(id < 3, 'rare', 'common') AS kind")
    original, repartitioned = (
        to_sorted_pandas(with_folds(input_df, "id", "kind"), "id")
        for input_df in (df, df.repartition(5))
    )
    assert original.equals(repartitioned)
    assert original[original.kind == "rare"].fold.is_unique
