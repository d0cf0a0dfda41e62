"""Tests for drift detection and the error bounds of approximate statistics."""

import json

import numpy as np
import pandas as pd
import pytest
from highwater.operators import drift
from highwater.operators.quantiles import approx_percentiles
from highwater.plans import monitoring
from tests import brute_force, samples
from tests.support import to_sorted_pandas


def read_all_features(data_dir: str, table_name: str) -> pd.DataFrame:
    return brute_force.add_derived_features(
        brute_force.ratings(brute_force.read(data_dir, table_name))
    )


def assert_rank_within(
    values: pd.Series, estimate: float, quantile: float, rank_error: float
) -> None:
    assert (values < estimate).mean() <= quantile + rank_error
    assert (values <= estimate).mean() >= quantile - rank_error


def test_ks_distance_equal_to_threshold_is_not_drift(spark):
    reference_df = spark.range(30).selectExpr(
        "id AS on_limit", "id AS beyond", "IF(id < 19, id, NULL) AS sparse"
    )
    live_df = spark.range(30).selectExpr(
        "id + 6 AS on_limit", "id + 7 AS beyond", "id + 50 AS sparse", "'x' AS note"
    )
    columns = drift.shared_numeric_columns(reference_df, live_df)
    result = to_sorted_pandas(
        drift.ks_test(
            drift.union_reference_and_live(reference_df, live_df, columns), columns
        )
    ).set_index("factor")
    assert result.drifted.to_dict() == {
        "on_limit": False,
        "beyond": True,
        "sparse": False,
    }
    assert result.note["sparse"] == "Insufficient samples"


def test_logs_warning_for_each_drifted_factor(spark, awkward, caplog):
    drifted_factors = to_sorted_pandas(
        monitoring.drift_check(spark, awkward).where("drifted")
    ).factor
    assert "monsoon_intensity" in set(drifted_factors)
    assert sorted(message.split()[0] for message in caplog.messages) == sorted(
        drifted_factors
    )


def test_approximations_stay_within_tolerance_when_all_values_share_one_bucket(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"is_live": rng.random(20_000) < 0.5, "absent": np.nan})
    pdf["x"] = 5.002 + rng.normal(pdf.is_live * 1e-7, 1e-7)
    df = spark.createDataFrame(pdf)
    distances = to_sorted_pandas(
        drift.approx_ks_distances(df, ["x", "absent"], tolerance=0.002)
    ).ks_estimate
    exact_distance = brute_force.ks_distance(pdf.x[pdf.is_live], pdf.x[~pdf.is_live])
    assert list(distances) == pytest.approx(
        [exact_distance, np.nan], abs=0.002, nan_ok=True
    )
    for row in approx_percentiles(df, ["x"], [1, 50, 99], rank_error=0.001).collect():
        assert_rank_within(pdf.x, row.estimate, row.percent / 100, 0.001)


def test_daily_latency_deduplicates_predictions(spark, tables):
    log_rows = samples.default_rows()["service_log"]
    data_dir = tables(service_log=2 * (log_rows[:300] + log_rows[-3:]))
    daily_stats = to_sorted_pandas(
        monitoring.approx_log_latency(spark, data_dir), "day"
    )
    records = pd.DataFrame(json.loads(row["line"]) for row in log_rows[:300])
    for row, (day, day_records) in zip(
        daily_stats.itertuples(),
        records.groupby(records.timestamp.str[:10]),
        strict=True,
    ):
        assert (str(row.day), row.predictions) == (day, len(day_records))
        assert row.distinct_inputs == pytest.approx(
            day_records.input_hash.nunique(), abs=2
        )
        for quantile, estimate in [
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ]:
            assert_rank_within(day_records.latency_ms, estimate, quantile, 0.005)
