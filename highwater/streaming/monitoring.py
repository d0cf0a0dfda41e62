"""Streaming jobs that monitor input drift, prediction quality and service latency."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from highwater.domain import CONFIDENCE_THRESHOLD, FACTORS, RISK_LEVELS
from highwater.functions.levels import served_class
from highwater.functions.ratings import all_in_range
from highwater.functions.sql import aggregate
from highwater.operators import logs
from highwater.operators.drift import PsiBaseline
from highwater.runtime import map_concurrently, create_small_df
from highwater.settings import DEFAULT_SETTINGS, Settings
from highwater.sources.registry import load_current_model
from highwater.sources.tables import REQUEST_TIME, deduplicate_requests, read_table
from highwater.sources.workspace import Workspace
from highwater.streaming.matching import SERVED_CLASSES, compute_confusion_deltas
from highwater.streaming.replay import replay_table
from highwater.streaming.sinks import StreamingJob, KeyedTable, StreamRunner

DAILY_STABILITY_TABLE = "live/daily_stability"
CONFUSION_TABLE = "live/confusion"
HOURLY_LOG_TABLE = "live/hourly_log"
MALFORMED_LINES_TABLE = "live/unreadable_lines"

_CONFUSION_KEY = ["actual", "served_class"]


def stream_daily_stability(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain and return the daily population stability index (PSI) per factor, comparing live inputs to the surveys.

    Requests are grouped by event time, so a late-arriving request updates a past day.
    """
    workspace = Workspace(spark, out_dir)
    baseline = PsiBaseline.fit(read_table(spark, data_dir, "surveys"), FACTORS)
    return start_stability_stream(
        replay_table(workspace, data_dir, "live_inputs"),
        baseline,
        StreamRunner(workspace),
    ).finish()


def stream_outcome_confusion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Match the live input and outcome streams to maintain a confusion matrix, and return it.

    Returns twelve counts, one per combination of actual level and served class, including UNCERTAIN.
    """
    workspace = Workspace(spark, out_dir)
    inputs, outcomes = map_concurrently(
        spark,
        lambda name: replay_table(workspace, data_dir, name),
        ["live_inputs", "outcomes"],
    )
    model = load_current_model(spark, data_dir, settings)
    return start_confusion_stream(
        inputs, outcomes, model, StreamRunner(workspace), settings.confidence_floor
    ).finish()


def stream_log_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain and return hourly counts, confidence and latency per predicted class from the service log."""
    workspace = Workspace(spark, out_dir)
    return start_log_stream(
        replay_table(workspace, data_dir, "service_log"), StreamRunner(workspace)
    ).finish()


def start_stability_stream(
    inputs: DataFrame, baseline: PsiBaseline, runner: StreamRunner
) -> StreamingJob:
    """Deduplicate requests and upsert the PSI per day and factor. Late requests update the rows for their event date."""
    requests_df = deduplicate_requests(
        inputs.selectExpr(
            "request_id", f"date({REQUEST_TIME}) AS day", *baseline.columns
        )
    )
    psi_df = baseline.compare(requests_df, ["day"]).drop("position")
    table = KeyedTable(
        runner.workspace, DAILY_STABILITY_TABLE, ["day", "factor"], psi_df.schema
    )
    return StreamingJob(
        [runner.on_change(psi_df, DAILY_STABILITY_TABLE, table.upsert)], table.read
    )


def start_confusion_stream(
    inputs: DataFrame,
    outcomes: DataFrame,
    model: Transformer,
    runner: StreamRunner,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> StreamingJob:
    """Count each request with an outcome once in the confusion matrix, updating its cell if the outcome is corrected.

    A micro-batch accesses only the state of its own requests and the twelve counts, regardless of stream age.
    """
    scored_df = model.transform(inputs.filter(all_in_range()))
    predictions_df = scored_df.selectExpr(
        "request_id", f"{served_class(threshold)} AS served_class"
    )
    counts_df = aggregate(
        compute_confusion_deltas(predictions_df, outcomes),
        _CONFUSION_KEY,
        {"n": "sum(change)"},
    )
    table = KeyedTable(
        runner.workspace, CONFUSION_TABLE, _CONFUSION_KEY, counts_df.schema
    )
    zero_rows = [
        (actual, served, 0) for actual in RISK_LEVELS for served in SERVED_CLASSES
    ]
    zeros_df = create_small_df(runner.workspace.spark, zero_rows, counts_df.schema)
    query = runner.on_change(counts_df, CONFUSION_TABLE, table.upsert)
    return StreamingJob(
        [query],
        lambda: aggregate(
            zeros_df.union(table.read()), _CONFUSION_KEY, {"n": "sum(n)"}
        ),
    )


def start_log_stream(lines: DataFrame, runner: StreamRunner) -> StreamingJob:
    """Aggregate logged predictions by hour, and quarantine log lines that are not JSON objects."""
    hourly_df = logs.hourly_summary(logs.extract_logged_predictions(lines))
    table = KeyedTable(
        runner.workspace,
        HOURLY_LOG_TABLE,
        ["hour_start", "predicted_class"],
        hourly_df.schema,
    )
    quarantine_query = runner.append(
        logs.unreadable_lines(lines), MALFORMED_LINES_TABLE
    )
    return StreamingJob(
        [runner.on_change(hourly_df, HOURLY_LOG_TABLE, table.upsert), quarantine_query],
        table.read,
    )
