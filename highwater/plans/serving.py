"""Jobs that score incoming profiles with the current model.

`trained` is shorthand for setting `model_dir` to `out_dir`, so the active model in that directory is used instead.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from highwater.domain import FACTORS, RISK_LEVELS, PROBABILITY_COLUMNS
from highwater.functions.levels import answer, decision
from highwater.functions.ratings import (
    all_in_range,
    is_out_of_range,
    quarantine_reason_columns,
)
from highwater.functions.sql import (
    aggregate,
    alias_exprs,
    case_when,
    struct,
    text,
    sum_exprs,
    with_columns,
)
from highwater.operators import api_calls, logs
from highwater.operators.copies import drop_exact_duplicates
from highwater.operators.reshape import column_name_at
from highwater.runtime import durable, spread
from highwater.settings import DEFAULT_SETTINGS, Settings
from highwater.sources.registry import load_serving_model
from highwater.sources.tables import deduplicate_requests, read_table, requests
from highwater.sources.workspace import Workspace

PREDICTIONS_PATH = "requests/predictions.parquet"
REJECTED_REQUESTS_PATH = "requests/quarantine.parquet"
CALL_RESPONSES_PATH = "calls/answers.json"
REJECTED_CALLS_PATH = "calls/quarantine.parquet"
BATCH_RESPONSES_PATH = "batch_calls/answers.json"
REJECTED_BATCHES_PATH = "batch_calls/quarantine.parquet"
PREDICTION_LOG_PATH = "logs/predictions.json"

_RESPONSE_FIELDS = {
    "served_class": "served_class",
    "confidence": "confidence",
    "probabilities": struct(dict(zip(RISK_LEVELS, PROBABILITY_COLUMNS))),
    "model_version": "model_version",
}


def score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trained: bool = False,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score and deduplicate requests, write the predictions, and quarantine profiles with out-of-range ratings.

    `decision` is PREDICTED, UNCERTAIN (no level reaches 65% probability) or REJECTED.
    `defaulted` is the number of missing factors.
    """
    workspace = Workspace(spark, out_dir)
    model, version = _load_serving_model(workspace, data_dir, trained, settings)
    missing_count_expr = sum_exprs(
        f"int(nanvl({name}, NULL) IS NULL)" for name in FACTORS
    )
    # A string column forces sort-based deduplication, so carry the bad factor's index and resolve its name afterwards.
    bad_factor_index = case_when(
        (is_out_of_range(name), str(index)) for index, name in enumerate(FACTORS)
    )
    validation_exprs = (
        {"defaulted": missing_count_expr}
        | quarantine_reason_columns()
        | {"bad_factor": bad_factor_index}
    )
    inputs_df = with_columns(
        read_table(spark, data_dir, "live_inputs"), validation_exprs
    )
    confidence_floor = settings.confidence_floor
    version_expr = f"{text(version)} AS model_version"
    prediction_exprs = {
        name: f"IF(bad_factor IS NULL, {expr}, NULL)"
        for name, expr in answer(confidence_floor).items()
    }
    prediction_exprs["decision"] = (
        f"IF(bad_factor IS NULL, {decision(confidence_floor)}, 'REJECTED')"
    )
    scored_df = deduplicate_requests(
        model.transform(inputs_df).select(
            "request_id", *validation_exprs, *PROBABILITY_COLUMNS
        )
    )
    resolved_df = with_columns(
        scored_df, {"bad_factor": column_name_at(FACTORS, "bad_factor")}
    )
    results_df = durable(with_columns(resolved_df, prediction_exprs)).selectExpr(
        "*", version_expr
    )
    common_cols = ["request_id", "model_version", "decision", "defaulted"]
    accepted_df = results_df.filter("bad_factor IS NULL")
    rejected_df = results_df.filter("bad_factor IS NOT NULL")
    workspace.write_all(
        {
            PREDICTIONS_PATH: accepted_df.select(*common_cols, *answer()),
            REJECTED_REQUESTS_PATH: rejected_df.select(
                *common_cols, *quarantine_reason_columns()
            ),
        }
    )
    return results_df.select(
        "request_id", "model_version", "decision", "bad_factor", "defaulted", *answer()
    )


def score_api_calls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trained: bool = False,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate each single-profile call against the strict request schema, then score or quarantine it.

    `status` is the first match among MALFORMED, MISSING_FIELD, UNKNOWN_FIELD, NOT_NUMERIC,
    OUT_OF_RANGE and OK. `field` is the first field that failed validation.
    """
    workspace = Workspace(spark, out_dir)
    model, version = _load_serving_model(workspace, data_dir, trained, settings)
    processed_df = api_calls.process_single_requests(
        _load_api_calls(spark, data_dir, "/predict"), model, settings.confidence_floor
    )
    calls_df = _materialize_responses(processed_df, version)
    responses_df = calls_df.filter("status = 'OK'").selectExpr(
        "call_id", *alias_exprs(_RESPONSE_FIELDS)
    )
    rejected_df = calls_df.filter("status != 'OK'").select(
        "call_id", "status", "field", "body"
    )
    workspace.write_all(
        {CALL_RESPONSES_PATH: responses_df, REJECTED_CALLS_PATH: rejected_df}
    )
    return calls_df.selectExpr("call_id", "status", "field", "model_version", *answer())


def score_api_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trained: bool = False,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Accept or reject each batch call as a whole, and score the items of accepted batches, preserving their order.

    `status` is MALFORMED, BAD_SIZE (not 1 to 100 items), INVALID_ITEM or OK. A rejected call has position 0.
    """
    workspace = Workspace(spark, out_dir)
    model, version = _load_serving_model(workspace, data_dir, trained, settings)
    calls_df = _load_api_calls(spark, data_dir, "/predict/batch")
    items_df = _materialize_responses(
        api_calls.process_batch_requests(calls_df, model, settings.confidence_floor),
        version,
    )
    results_expr = f"sort_array(collect_list({struct({'position': 'position'} | _RESPONSE_FIELDS)}))"
    responses_df = aggregate(
        items_df.filter("status = 'OK'"),
        ["call_id"],
        {"results": results_expr, "count": "count(*)"},
    )
    rejected_df = items_df.filter("status != 'OK'").select(
        "call_id", "status", "first_invalid", "body"
    )
    workspace.write_all(
        {BATCH_RESPONSES_PATH: responses_df, REJECTED_BATCHES_PATH: rejected_df}
    )
    return items_df.drop("body", "model_version")


def write_prediction_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trained: bool = False,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Append a JSON line for each in-range request not yet logged, and return the full log.

    Records identify their input by a short hash, so the log can be shared without exposing the ratings.
    """
    workspace = Workspace(spark, out_dir)
    model, _ = _load_serving_model(workspace, data_dir, trained, settings)
    records_df = logs.build_prediction_records(
        requests(spark, data_dir).filter(all_in_range()),
        model,
        settings.confidence_floor,
    )
    new_records_df = records_df
    if workspace.find(PREDICTION_LOG_PATH):
        new_records_df = records_df.join(
            workspace.read(PREDICTION_LOG_PATH, "request_id bigint"),
            "request_id",
            "left_anti",
        )
    workspace.append(
        PREDICTION_LOG_PATH,
        new_records_df.selectExpr("current_timestamp() AS timestamp", "*"),
    )
    return workspace.read(PREDICTION_LOG_PATH, records_df.schema)


def _load_serving_model(
    workspace: Workspace, data_dir: str, trained: bool, settings: Settings
) -> tuple[Transformer, str]:
    effective_settings = (
        settings.changed({"model_dir": workspace.root}) if trained else settings
    )
    return load_serving_model(workspace.spark, data_dir, effective_settings)


def _load_api_calls(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    calls_df = read_table(spark, data_dir, "api_calls").filter(
        f"endpoint = {text(endpoint)}"
    )
    return spread(
        drop_exact_duplicates(calls_df.select("call_id", "body"), ["call_id"]),
        "call_id",
    )


def _materialize_responses(processed_df: DataFrame, version: str) -> DataFrame:
    """Materialize responses so calls are parsed once for all outputs. Only quarantined calls retain the raw body."""
    column_exprs = {
        "body": "IF(status = 'OK', NULL, body)",
        "model_version": f"IF(status = 'OK', {text(version)}, NULL)",
    }
    return durable(with_columns(processed_df, column_exprs))
