"""Streaming jobs that score incoming requests."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from highwater.domain import CONFIDENCE_THRESHOLD, FACTORS, PROBABILITY_COLUMNS
from highwater.functions.levels import answer, risk_score, served_class
from highwater.functions.ratings import all_in_range, quarantine_reason_columns
from highwater.functions.sql import aggregate, alias_exprs, struct, text
from highwater.settings import DEFAULT_SETTINGS, Settings
from highwater.sources.registry import load_current_model, load_serving_model
from highwater.sources.tables import REQUEST_TIME, deduplicate_requests
from highwater.sources.workspace import Workspace
from highwater.streaming.replay import replay_table
from highwater.streaming.sinks import StreamingJob, KeyedTable, StreamRunner

# The `kind=predictions` and `kind=quarantine` partitions of this table are committed together.
REQUESTS_TABLE = "live/requests"
DISTRICT_RISK_TABLE = "live/district_risk"

_REQUEST_COLUMNS = {
    "request_id": "request_id",
    "district_id": "district_id",
    "request_time": REQUEST_TIME,
}


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score the live input stream and return all predictions. Duplicates are dropped however late they arrive."""
    workspace, (model, version) = Workspace(spark, out_dir), load_serving_model(
        spark, data_dir, settings
    )
    inputs = replay_table(workspace, data_dir, "live_inputs")
    return start_scoring_stream(
        inputs, model, version, StreamRunner(workspace), settings.confidence_floor
    ).finish()


def stream_district_risk_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert each district's latest risk assessment from the live input stream, and return the table.

    An older request that arrives late never overwrites a newer one.
    """
    workspace = Workspace(spark, out_dir)
    model = load_current_model(spark, data_dir, settings)
    inputs = replay_table(workspace, data_dir, "live_inputs")
    return start_district_risk_stream(
        inputs, model, StreamRunner(workspace), settings.confidence_floor
    ).finish()


def start_scoring_stream(
    inputs: DataFrame,
    model: Transformer,
    version: str,
    runner: StreamRunner,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> StreamingJob:
    """Append predictions for in-range requests, and quarantine the other requests.

    A single query reads and deduplicates for both outputs. Quarantined rows store their ratings and
    the quarantine reason in `refusal`.
    """
    quarantine_struct = struct(
        quarantine_reason_columns() | {factor: factor for factor in FACTORS}
    )
    scored_df = model.transform(
        inputs.selectExpr(
            "*", f"IF({all_in_range()}, NULL, {quarantine_struct}) AS refusal"
        )
    )
    prediction_exprs = {"model_version": text(version)} | answer(threshold)
    masked_exprs = {
        name: f"IF(refusal IS NULL, {expr}, NULL)"
        for name, expr in prediction_exprs.items()
    }
    output_df = deduplicate_requests(
        scored_df.selectExpr(*alias_exprs(_REQUEST_COLUMNS | masked_exprs), "refusal")
    )
    output_df = output_df.selectExpr(
        "*", "IF(refusal IS NULL, 'predictions', 'quarantine') AS kind"
    )

    def read_predictions() -> DataFrame:
        return (
            runner.appended(REQUESTS_TABLE, output_df.schema)
            .filter("kind = 'predictions'")
            .select(*_REQUEST_COLUMNS, *prediction_exprs)
        )

    return StreamingJob(
        [runner.append(output_df, REQUESTS_TABLE, "kind")], read_predictions
    )


def start_district_risk_stream(
    inputs: DataFrame,
    model: Transformer,
    runner: StreamRunner,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> StreamingJob:
    """Upsert each district's latest request. `max` tolerates duplicates and late data, and is combined map-side."""
    latest_expr = (
        f"max(struct(request_time, request_id, {', '.join(PROBABILITY_COLUMNS)}))"
    )
    latest_df = aggregate(
        _score_valid_inputs(inputs.filter("district_id IS NOT NULL"), model),
        ["district_id"],
        {"newest": latest_expr},
    )
    risk_exprs = alias_exprs(
        {"served_class": served_class(threshold), "risk_score": risk_score()}
    )
    risk_df = latest_df.select("district_id", "newest.*").selectExpr(
        "district_id", "request_id", "request_time", *risk_exprs
    )
    table = KeyedTable(
        runner.workspace, DISTRICT_RISK_TABLE, ["district_id"], risk_df.schema
    )
    return StreamingJob(
        [runner.on_change(risk_df, DISTRICT_RISK_TABLE, table.upsert)], table.read
    )


def _score_valid_inputs(inputs: DataFrame, model: Transformer) -> DataFrame:
    return model.transform(inputs.filter(all_in_range())).selectExpr(
        *alias_exprs(_REQUEST_COLUMNS), *PROBABILITY_COLUMNS
    )
