"""Validate raw JSON requests against the strict request schema and score the valid ones."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from highwater.domain import CONFIDENCE_THRESHOLD, FACTORS
from highwater.functions import strict_json
from highwater.functions.levels import answer
from highwater.functions.ratings import first_out_of_range_factor
from highwater.functions.sql import (
    alias_exprs,
    case_when,
    over,
    text,
    texts,
    with_columns,
    with_columns_no_inline,
)

MAX_BATCH_ITEMS = 100


def process_single_requests(
    requests_df: DataFrame, model: Transformer, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return each request with its `status`, the first invalid `field`, and its prediction if the status is OK."""
    validated_df = _with_validated_profile(
        requests_df.select("call_id", "body"), strict_json.mark_strings("body")
    )
    return model.transform(validated_df).selectExpr(
        "call_id", "body", "status", "field", *_response_columns_if_ok(threshold)
    )


def process_batch_requests(
    requests_df: DataFrame,
    model: Transformer,
    threshold: float = CONFIDENCE_THRESHOLD,
    max_items: int = MAX_BATCH_ITEMS,
) -> DataFrame:
    """Return one scored row per item of an accepted request, and a single row with the `body` of a rejected one.

    A request is rejected as a whole. Oversized requests are never exploded, so no group exceeds `max_items` rows.
    """
    parsed_df = strict_json.with_json_members(
        requests_df.select("call_id", "body"), strict_json.mark_strings("body")
    )
    item_lists_df = with_columns_no_inline(
        parsed_df, {"items": strict_json.as_list(strict_json.member("predictions"))}
    )
    # Attach the raw body to the first item only, to avoid copying it to every exploded row.
    parts_expr = (
        f"arrays_zip(IF(array_size(items) <= {max_items}, items, array()), array(body))"
    )
    exploded_df = (
        item_lists_df.selectExpr(
            "call_id", "array_size(items) AS item_count", f"{parts_expr} AS parts"
        )
        .selectExpr("call_id", "item_count", "posexplode(parts) AS (place, part)")
        .selectExpr(
            "call_id", "item_count", "place", "part.`0` AS item", "part.`1` AS body"
        )
    )
    items_df = _with_validated_profile(exploded_df, "item").drop("item")
    is_invalid = f"item_count BETWEEN 1 AND {max_items} AND status != 'OK'"
    flagged_df = items_df.selectExpr(
        "*",
        f"min(IF({is_invalid}, place + 1, NULL)) {over(['call_id'])} AS first_invalid",
    )
    rejection_cases = [
        ("item_count IS NULL", "'MALFORMED'"),
        (f"item_count NOT BETWEEN 1 AND {max_items}", "'BAD_SIZE'"),
        ("first_invalid IS NOT NULL", "'INVALID_ITEM'"),
    ]
    responses_df = with_columns(
        flagged_df, {"status": case_when(rejection_cases, "'OK'")}
    ).filter("status = 'OK' OR place = 0")
    position_expr = "IF(status = 'OK', place + 1, 0) AS position"
    return model.transform(responses_df).selectExpr(
        "call_id",
        "body",
        position_expr,
        "status",
        "item_count",
        "first_invalid",
        *_response_columns_if_ok(threshold),
    )


def _with_validated_profile(df: DataFrame, marked_json: str) -> DataFrame:
    """Parse a JSON profile and add its factor columns, validation `status` and first invalid `field`."""
    expected_names = texts(map(strict_json.marked_name, FACTORS))
    factor_exprs = {
        factor: strict_json.as_number(strict_json.member(factor)) for factor in FACTORS
    }
    profiles_df = with_columns(
        strict_json.with_json_members(df, marked_json), factor_exprs
    )
    invalid_fields = {
        "MISSING_FIELD": strict_json.as_string(
            f"get(array_except({expected_names}, json_names), 0)"
        ),
        "UNKNOWN_FIELD": strict_json.as_string(
            f"array_min(array_except(json_names, {expected_names}))"
        ),
        "NOT_NUMERIC": case_when(
            (f"{factor} IS NULL", text(factor)) for factor in FACTORS
        ),
        "OUT_OF_RANGE": first_out_of_range_factor(),
    }
    error_cases = [
        ("json_names IS NULL", "'MALFORMED'"),
        *((f"{name} IS NOT NULL", text(name)) for name in invalid_fields),
    ]
    result_exprs = {
        "status": case_when(error_cases, "'OK'"),
        "field": f"IF(json_names IS NULL, NULL, coalesce({', '.join(invalid_fields)}))",
    }
    return with_columns(with_columns(profiles_df, invalid_fields), result_exprs).drop(
        "json_names", "json_values", *invalid_fields
    )


def _response_columns_if_ok(threshold: float) -> list[str]:
    return alias_exprs(
        {
            name: f"IF(status = 'OK', {expr}, NULL)"
            for name, expr in answer(threshold).items()
        }
    )
