"""Jobs that monitor live traffic for data drift and model performance degradation."""

from __future__ import annotations

import logging

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from highwater.domain import FACTORS, FEATURES, LABEL, PROBABILITY_COLUMNS, UNCERTAIN
from highwater.functions.levels import served_class
from highwater.functions.ratings import all_in_range
from highwater.functions.sql import alias_exprs, text, with_columns
from highwater.ml.transforms import DomainFeatureTransformer
from highwater.operators import drift, logs, metrics
from highwater.operators.outcomes import with_outcome
from highwater.operators.quantiles import approx_percentiles
from highwater.runtime import run_concurrently, durable, create_small_df, spread
from highwater.settings import DEFAULT_SETTINGS, Settings
from highwater.sources.registry import load_current_model, load_serving_model
from highwater.sources.tables import (
    REQUEST_TIME,
    read_labelled_surveys,
    deduplicate_requests,
    read_table,
    requests,
)

log = logging.getLogger(__name__)

# Retrain if any PSI exceeds its threshold, enough factors drift, or the relative F1 drop exceeds its threshold.
RETRAIN_PSI_THRESHOLD = 0.20
RETRAIN_MIN_DRIFTED_FACTORS = 3
RETRAIN_F1_DROP_THRESHOLD = 0.05

# Percentiles estimated by the approximate jobs, and the error tolerances for rank and KS distance.
MONITORED_PERCENTILES = (1, 25, 50, 75, 99)
RANK_ERROR = 0.001
KS_DISTANCE_TOLERANCE = 0.002

_TRIGGER_SCHEMA = (
    "model_version string, max_psi double, drifted_factors int, monitored bigint, reference_f1 double, "
    "live_f1 double, f1_drop double, reasons array<string>, retrain boolean"
)


def drift_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each factor's exact Kolmogorov-Smirnov (KS) distance between surveys and requests; warn above 0.20.

    The distance is the maximum absolute difference between the two empirical CDFs. Predictions are unreliable
    on inputs that differ from the training distribution.
    """
    combined_df = drift.union_reference_and_live(
        read_table(spark, data_dir, "surveys"), requests(spark, data_dir), FACTORS
    )
    report_df = drift.ks_test(combined_df, FACTORS, settings.drift_threshold)
    rows = report_df.collect()
    for row in rows:
        if row.drifted:
            log.warning(
                "%s has drifted: its distance from the surveys is %.3f",
                row.factor,
                row.ks_stat,
            )
    return create_small_df(spark, rows, report_df.schema)


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each factor's population stability index (PSI) between surveys and requests, with an alert above 0.10.

    PSI compares proportions across ten buckets defined by the survey deciles. Values outside the survey range
    are not bucketed and are reported as `outside_share`.
    """
    return drift.compute_psi(
        read_table(spark, data_dir, "surveys"), requests(spark, data_dir), FACTORS
    )


def district_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect drift per district and factor by comparing each district's requests with its surveys.

    A (district, factor) pair is included only if both samples have at least twenty values.
    """
    reference_df = read_table(spark, data_dir, "surveys").withColumnRenamed(
        "survey_id", "row_id"
    )
    live_df = requests(spark, data_dir).withColumnRenamed("request_id", "row_id")
    combined_df = drift.union_reference_and_live(
        reference_df, live_df, ["district_id", "row_id", *FACTORS]
    )
    distances_df = drift.ks_by_group(
        combined_df, FACTORS, "district_id", "row_id", settings.drift_threshold
    )
    return drift.with_drift_count(distances_df, "district_id")


def approx_feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check all 34 features for drift, approximating each KS distance to within 0.002.

    Derived features can drift even when every individual factor is stable, if the factors become correlated.
    """
    combined_df = drift.union_reference_and_live(
        read_table(spark, data_dir, "surveys", "survey_id"),
        requests(spark, data_dir),
        FACTORS,
    )
    return drift.approx_ks_distances(
        DomainFeatureTransformer().transform(combined_df),
        FEATURES,
        KS_DISTANCE_TOLERANCE,
        settings.drift_threshold,
    )


def approx_feature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the capping bounds, quartiles and median of all 34 request features, with a rank error of 0.001."""
    features_df = DomainFeatureTransformer().transform(requests(spark, data_dir))
    return approx_percentiles(features_df, FEATURES, MONITORED_PERCENTILES, RANK_ERROR)


def approx_log_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles and distinct input counts from the service log."""
    return logs.daily_latency(
        logs.extract_logged_predictions(
            spread(read_table(spark, data_dir, "service_log"))
        )
    )


def weekly_live_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute weekly counts of rejected and uncertain requests, along with accuracy and weighted F1.

    A request counts as `monitored` once it has an outcome, taken from its latest report with a value.
    `decided_accuracy` excludes requests served as UNCERTAIN.
    """
    derived_columns = {
        "week_start": f"trunc(date({REQUEST_TIME}), 'week')",
        "valid": all_in_range(),
    }
    inputs_df = with_columns(
        read_table(spark, data_dir, "live_inputs"), derived_columns
    )
    scored_df = load_current_model(spark, data_dir, settings).transform(inputs_df)
    predictions_df = deduplicate_requests(
        scored_df.select("request_id", *derived_columns, *PROBABILITY_COLUMNS)
    )
    joined_df = with_outcome(
        predictions_df, read_table(spark, data_dir, "outcomes"), "left"
    )
    served_expr = f"IF(valid, {served_class(settings.confidence_floor)}, NULL)"
    served_df = with_columns(
        joined_df, {"served": served_expr, "actual": "IF(valid, actual, NULL)"}
    )
    count_aggs = {
        "requests": "count(*)",
        "rejected": "count_if(NOT valid)",
        "uncertain": f"count_if(served = {text(UNCERTAIN)})",
    }
    decided_accuracy_agg = {
        "decided_accuracy": f"avg(IF(served != {text(UNCERTAIN)}, int(served = actual), NULL))"
    }
    metric_exprs = {
        "monitored": "n",
        "accuracy": metrics.ACCURACY,
        "f1_weighted": metrics.F1_WEIGHTED,
    }
    weekly_df = metrics.aggregate_confusion_stats(
        served_df, "actual", ["week_start"], also=count_aggs | decided_accuracy_agg
    )
    return weekly_df.selectExpr(
        "week_start", *count_aggs, *alias_exprs(metric_exprs), *decided_accuracy_agg
    )


def retraining_trigger(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decide whether the current model needs retraining based on PSI, KS drift and live F1, and list the reasons.

    The reasons are PSI (any factor above 0.20), KS (at least three drifted factors) and F1 (a drop of more than 5%
    relative to the surveys). A metric with no data never triggers retraining.
    """
    live_df = durable(requests(spark, data_dir).selectExpr("request_id", *FACTORS))
    monitored_df = with_outcome(
        live_df.filter(all_in_range()), read_table(spark, data_dir, "outcomes")
    )
    labelled_reference_df = read_labelled_surveys(spark, data_dir).withColumnRenamed(
        "level", LABEL
    )
    labelled_live_df = monitored_df.withColumnRenamed("actual", LABEL)
    model, version = load_serving_model(spark, data_dir, settings)
    return retraining_decision(
        read_table(spark, data_dir, "surveys"),
        live_df,
        labelled_reference_df,
        labelled_live_df,
        model,
        version,
        settings,
    )


def retraining_decision(
    reference_df: DataFrame,
    live_df: DataFrame,
    labelled_reference_df: DataFrame,
    labelled_live_df: DataFrame,
    model: Transformer,
    version: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the one-row `retraining_trigger` result for the given model and data. Labelled inputs need `risk_level`."""
    spark = reference_df.sparkSession
    combined_df = drift.union_reference_and_live(reference_df, live_df, FACTORS)
    max_psi, num_drifted, reference_f1, live_metrics = run_concurrently(
        spark,
        lambda: drift.compute_psi(reference_df, live_df, FACTORS)
        .selectExpr("max(psi)")
        .collect()[0][0],
        lambda: drift.ks_test(combined_df, FACTORS, settings.drift_threshold)
        .filter("drifted")
        .count(),
        lambda: metrics.measure(model.transform(labelled_reference_df), LABEL),
        lambda: metrics.compute_accuracy_and_f1(
            model.transform(labelled_live_df), LABEL
        ).collect()[0],
    )
    f1_drop = (
        (reference_f1 - live_metrics.f1_weighted) / reference_f1
        if reference_f1 and live_metrics.n
        else None
    )
    triggers = {
        "PSI": max_psi is not None and max_psi > RETRAIN_PSI_THRESHOLD,
        "KS": num_drifted >= RETRAIN_MIN_DRIFTED_FACTORS,
        "F1": f1_drop is not None and f1_drop > RETRAIN_F1_DROP_THRESHOLD,
    }
    reasons = [reason for reason, triggered in triggers.items() if triggered]
    row = (
        version,
        max_psi,
        num_drifted,
        live_metrics.n,
        reference_f1,
        live_metrics.f1_weighted,
        f1_drop,
        reasons,
        bool(reasons),
    )
    return create_small_df(spark, [row], _TRIGGER_SCHEMA)
