"""Build traceable prediction log records, and parse and summarize a service's log lines."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from highwater.domain import CONFIDENCE_THRESHOLD, FACTORS
from highwater.functions import strict_json
from highwater.functions.levels import answer, decision
from highwater.functions.ratings import finite_or_null
from highwater.functions.sql import aggregate, array, text, texts, with_columns
from highwater.operators.copies import drop_exact_duplicates

HASH_DIGITS = 16
LOG_LINE_KEY = ["log_file", "line_no"]
LATENCY_PERCENTILES = (50, 95, 99)

_UTC_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z\z"


def input_hash() -> str:
    """Return a SQL expression for the truncated SHA-256 of a profile's non-missing factors as JSON, sorted by name.

    Ratings must be in range. Numbers use their shortest plain decimal form. The JVM produces that
    form except for values below 0.001, so only the rare profile with such a value takes the slow path.
    """
    names = sorted(FACTORS)
    fast_path = ", ".join(
        f"""concat('"{name}": ', string({finite_or_null(name)} + 0D))"""
        for name in names
    )
    member_expr = f"""concat('"', name, '": ', {_format_plain_decimal(finite_or_null("rating"))})"""
    slow_path = f"array_join(zip_with({texts(names)}, {array(names)}, (name, rating) -> {member_expr}), ', ')"
    json_body = f"IF({' OR '.join(map(_is_small_positive, names))}, {slow_path}, concat_ws(', ', {fast_path}))"
    return f"left(sha2(concat('{{', {json_body}, '}}'), 256), {HASH_DIGITS})"


def build_prediction_records(
    requests_df: DataFrame,
    model: Transformer,
    min_confidence: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Build one log record per request. Records contain a hash of the input, never its raw values."""
    response_exprs = answer(min_confidence)
    return model.transform(
        requests_df.selectExpr("*", f"{input_hash()} AS input_hash")
    ).selectExpr(
        "request_id",
        "input_hash",
        f"{response_exprs['served_class']} AS predicted_class",
        f"{response_exprs['confidence']} AS confidence",
        f"{decision(min_confidence)} AS decision",
    )


def parse_log(lines_df: DataFrame) -> DataFrame:
    """Add `is_json` and the parsed prediction fields to each line. Fields of the wrong type are null."""
    timestamp = strict_json.as_string(strict_json.member("timestamp"))
    utc_timestamp = f"IF({timestamp} RLIKE {text(_UTC_TIMESTAMP_PATTERN)}, replace({timestamp}, 'Z'), NULL)"
    field_exprs = {
        "is_json": "json_names IS NOT NULL",
        "logged_at": f"try_cast({utc_timestamp} AS timestamp_ntz)",
        **{
            name: strict_json.as_string(strict_json.member(name))
            for name in ("predicted_class", "input_hash")
        },
        **{
            name: strict_json.as_number(strict_json.member(name))
            for name in ("confidence", "latency_ms")
        },
    }
    parsed_df = strict_json.with_json_members(
        lines_df, strict_json.mark_strings("line")
    )
    return with_columns(parsed_df, field_exprs, drop=["json_names", "json_values"])


def extract_logged_predictions(lines_df: DataFrame) -> DataFrame:
    """Return the parsed, deduplicated prediction records. `lines_df` may be a streaming DataFrame."""
    records_df = parse_log(lines_df).filter(
        "predicted_class IS NOT NULL AND logged_at IS NOT NULL"
    )
    return drop_exact_duplicates(records_df.drop("line", "is_json"), LOG_LINE_KEY)


def unreadable_lines(lines_df: DataFrame) -> DataFrame:
    """Return the deduplicated lines that are not JSON objects. `lines_df` may be a streaming DataFrame."""
    return drop_exact_duplicates(
        parse_log(lines_df).filter("NOT is_json").select(*LOG_LINE_KEY, "line"),
        LOG_LINE_KEY,
    )


def hourly_summary(predictions_df: DataFrame) -> DataFrame:
    """Aggregate prediction counts, confidence and latency per UTC hour and predicted class."""
    hour_start = "make_timestamp_ntz(year(logged_at), month(logged_at), day(logged_at), hour(logged_at), 0, 0)"
    agg_exprs = {
        "predictions": "count(*)",
        "mean_confidence": "avg(confidence)",
        "mean_latency_ms": "avg(latency_ms)",
        "max_latency_ms": "max(latency_ms)",
    }
    return aggregate(
        with_columns(predictions_df, {"hour_start": hour_start}),
        ["hour_start", "predicted_class"],
        agg_exprs,
    )


def daily_latency(predictions_df: DataFrame) -> DataFrame:
    """Compute approximate latency percentiles (rank error 0.0001) and distinct input counts (about 1% error) per UTC day."""
    quantiles = array(f"{percent / 100}D" for percent in LATENCY_PERCENTILES)
    input_sketch = (
        "hll_sketch_agg(IF(input_hash IS NULL, NULL, xxhash64(input_hash)), 14)"
    )
    agg_exprs = {
        "predictions": "count(*)",
        "distinct_inputs": f"hll_sketch_estimate({input_sketch})",
        "latencies": f"percentile_approx(latency_ms, {quantiles}, 10000)",
    }
    daily_df = aggregate(
        with_columns(predictions_df, {"day": "date(logged_at)"}), ["day"], agg_exprs
    )
    percentile_exprs = {
        f"p{percent}_ms": f"latencies[{i}]"
        for i, percent in enumerate(LATENCY_PERCENTILES)
    }
    return with_columns(daily_df, percentile_exprs).drop("latencies")


def _is_small_positive(value: str) -> str:
    return f"({value} > 0 AND {value} < 0.001D)"


def _format_plain_decimal(value: str) -> str:
    candidates = f"transform(sequence(0, 16), places -> format_string(concat('%.', places, 'e'), {value}))"
    shortest = f"filter({candidates}, spelling -> double(spelling) = {value})[0]"
    mantissa, exponent = (
        f"substring_index({shortest}, 'e', {side})" for side in (1, -1)
    )
    zero_padded = (
        f"concat('0.', repeat('0', -1 - int({exponent})), replace({mantissa}, '.'))"
    )
    return f"IF({_is_small_positive(value)}, {zero_padded}, string({value} + 0D))"
