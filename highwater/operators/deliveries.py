"""Parse and validate delivered CSV files, given as rows of `file_name`, `line_no` and `line`.

Each file has its own header. Lines are joined to that header and parsed row by row, so neither
the number of files nor the size of the largest one limits parallelism.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from highwater.domain import FACTORS, LEAKAGE_THRESHOLD, ROW_AGGREGATE_COLUMNS, TARGET
from highwater.functions.csv_text import (
    clean_line,
    parse_numeric_cell,
    cells,
    is_missing_cell,
)
from highwater.functions.ratings import is_present
from highwater.functions.sql import (
    aggregate,
    alias_exprs,
    case_when,
    names_where,
    text,
    texts,
    with_columns_no_inline,
)
from highwater.operators.correlation import leaks, pearson
from highwater.operators.joins import salted_join

EXPECTED_COLUMNS = (*FACTORS, TARGET)

_FILE_COLUMN_KEY = ["file_name", "place"]
_IS_WELL_FORMED = "(cells IS NOT NULL AND size(cells) = size(header)) IS TRUE"


def typed_lines(lines: DataFrame) -> DataFrame:
    """Return each data line with its parse `status` and, if that is OK, its numeric factors and target."""
    selected_df = _parse_data_lines(lines).selectExpr(
        "*", "transform(places, place -> coalesce(get(cells, place), '')) AS picked"
    )
    parsed_df = with_columns_no_inline(
        selected_df,
        {"parsed": f"transform(picked, cell -> {parse_numeric_cell('cell')})"},
    )
    is_non_numeric = f"(cell, value) -> value IS NULL AND NOT {is_missing_cell('cell')}"
    has_non_numeric = (
        f"array_contains(zip_with(picked, parsed, {is_non_numeric}), true)"
    )
    status_expr = case_when(
        [
            (f"NOT ({_IS_WELL_FORMED})", "'MALFORMED'"),
            (has_non_numeric, "'NOT_NUMERIC'"),
        ],
        "'OK'",
    )
    value_exprs = {
        name: f"IF(status = 'OK', parsed[{i}], NULL)"
        for i, name in enumerate(EXPECTED_COLUMNS)
    }
    validated_df = with_columns_no_inline(parsed_df, {"status": status_expr})
    return validated_df.selectExpr(
        "file_name", "line_no", "line", "status", *alias_exprs(value_exprs)
    )


def schema_report(lines: DataFrame) -> DataFrame:
    """Report the schema status and the numeric, missing and text cell counts per file and expected or delivered column."""
    count_exprs = {
        "filled": "count(*)",
        "numbers": f"count({parse_numeric_cell('cell')})",
        "gaps": f"count_if({is_missing_cell('cell')})",
    }
    counts_df = aggregate(_cells(lines), _FILE_COLUMN_KEY, count_exprs)
    names_expr = f"concat(header, array_except({texts(EXPECTED_COLUMNS)}, header))"
    columns_df = _parse_headers(lines).selectExpr(
        "file_name",
        "size(header) AS width",
        f"posexplode({names_expr}) AS (place, column_name)",
    )
    status_cases = [
        ("place >= width", "'MISSING'"),
        (f"array_contains({texts(EXPECTED_COLUMNS)}, column_name)", "'OK'"),
        (f"array_contains({texts(ROW_AGGREGATE_COLUMNS)}, column_name)", "'FORBIDDEN'"),
    ]
    stat_exprs = {
        "position": "place + 1",
        "numbers": "coalesce(numbers, 0)",
        "gaps": "coalesce(gaps, 0)",
        "texts": "coalesce(filled - numbers - gaps, 0)",
        "is_numeric": "coalesce(filled - numbers - gaps, 0) = 0",
    }
    delivered_stat_exprs = {
        name: f"IF(place < width, {expr}, NULL)" for name, expr in stat_exprs.items()
    }
    status_expr = case_when(status_cases, "'UNKNOWN'")
    return columns_df.join(counts_df, _FILE_COLUMN_KEY, "left").selectExpr(
        "file_name",
        "column_name",
        f"{status_expr} AS status",
        *alias_exprs(delivered_stat_exprs),
    )


def proxy_leakage_report(
    lines: DataFrame, threshold: float = LEAKAGE_THRESHOLD
) -> DataFrame:
    """Report the correlation with the target and a leakage flag per file and non-target column."""
    pairs_df = _cells(lines).selectExpr(
        *_FILE_COLUMN_KEY, "target", f"{parse_numeric_cell('cell')} AS value"
    )
    finite_pairs_df = pairs_df.filter(
        f"{is_present('target')} AND {is_present('value')}"
    )
    corr_df = aggregate(
        finite_pairs_df,
        _FILE_COLUMN_KEY,
        {"n": "count(*)", "correlation": pearson("value", "target")},
    )
    columns_df = _parse_headers(lines).selectExpr(
        "file_name", "target_place", "posexplode(header) AS (place, column_name)"
    )
    return (
        columns_df.filter("place != target_place")
        .join(corr_df, _FILE_COLUMN_KEY, "left")
        .selectExpr(
            "file_name",
            "column_name",
            "coalesce(n, 0) AS n",
            "correlation",
            f"{leaks('correlation', threshold)} AS leaks",
        )
    )


def screen(lines: DataFrame) -> DataFrame:
    """Return each file's rejection `reasons` (MISSING_FACTOR, FORBIDDEN, LEAK) and whether it is `admitted`."""
    leakage_df = aggregate(
        proxy_leakage_report(lines), ["file_name"], {"leaks": "bool_or(leaks)"}
    )
    files_df = (
        lines.select("file_name")
        .distinct()
        .join(_parse_headers(lines), "file_name", "left")
    )
    rejection_rules = {
        "MISSING_FACTOR": f"header IS NULL OR size(array_except({texts(FACTORS)}, header)) > 0",
        "FORBIDDEN": f"arrays_overlap(header, {texts(ROW_AGGREGATE_COLUMNS)})",
        "LEAK": "leaks",
    }
    validated_df = files_df.join(leakage_df, "file_name", "left").selectExpr(
        "file_name", f"{names_where(rejection_rules)} AS reasons"
    )
    return validated_df.selectExpr("*", "size(reasons) = 0 AS admitted")


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's column names and the zero-based indices of the expected columns.

    The target defaults to the last column if the header does not name it.
    """
    header_lines_df = lines.filter("line_no = 1").selectExpr(
        "file_name", f"{clean_line('line')} AS bare"
    )
    target_index = f"int(coalesce(nullif(array_position(header, {text(TARGET)}), 0), size(header))) - 1"
    factor_indices = (
        f"transform({texts(FACTORS)}, name -> int(array_position(header, name)) - 1)"
    )
    return with_columns_no_inline(
        header_lines_df, {"header": f"coalesce({cells('bare')}, array())"}
    ).selectExpr(
        "file_name",
        "header",
        f"{target_index} AS target_place",
        f"array_append({factor_indices}, {target_index}) AS places",
    )


def _parse_data_lines(lines: DataFrame) -> DataFrame:
    """Split the lines after the header into `cells`, skipping blank lines and repeated headers."""
    joined_df = salted_join(
        lines.filter("line_no > 1"),
        _parse_headers(lines),
        "file_name",
        salt="line_no",
        how="left",
    )
    non_blank_df = with_columns_no_inline(
        joined_df, {"bare": clean_line("line")}
    ).filter("bare != ''")
    return with_columns_no_inline(non_blank_df, {"cells": cells("bare")}).filter(
        "(cells = header) IS NOT TRUE"
    )


def _cells(lines: DataFrame) -> DataFrame:
    """Explode well-formed lines into one row per cell, with its column index (`place`) and the line's `target`."""
    well_formed_df = _parse_data_lines(lines).filter(_IS_WELL_FORMED)
    labeled_df = with_columns_no_inline(
        well_formed_df, {"target": parse_numeric_cell("get(cells, target_place)")}
    )
    return labeled_df.selectExpr(
        "file_name", "target", "posexplode(cells) AS (place, cell)"
    )
