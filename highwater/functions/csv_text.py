"""Expressions for parsing raw CSV lines whose columns are only known from the header."""

from __future__ import annotations

from highwater.functions.sql import text

_LINE_PADDING_PATTERN = r"\A\x{FEFF}|\r\z"
_FIELD_PATTERN = r'((?:"[^"]*+"|[^,"]++)*+),'
_NUMBER_PATTERN = r"\A(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|-?inf)\z"


def clean_line(line: str) -> str:
    """Strip the byte-order mark, trailing carriage return and surrounding spaces from a line."""
    return f"trim(regexp_replace({line}, {text(_LINE_PADDING_PATTERN)}, ''))"


def cells(line: str) -> str:
    """Split a cleaned line into unquoted, trimmed cells; null if its quotes are unbalanced."""
    fields = f"regexp_extract_all(concat({line}, ','), {text(_FIELD_PATTERN)}, 1)"
    quoted_content = "substr(trim(field), 2, length(trim(field)) - 2)"
    unquoted = f"""trim(IF(trim(field) LIKE '"%"', replace({quoted_content}, '""', '"'), field))"""
    quote_count = f"""(length({line}) - length(replace({line}, '"')))"""
    return f"""CASE WHEN NOT contains({line}, '"') THEN transform(split({line}, ','), field -> trim(field))
                    WHEN {quote_count} % 2 = 0 THEN transform({fields}, field -> {unquoted}) END"""


def is_missing_cell(cell: str) -> str:
    return f"({cell} IN ('', 'NA', 'NaN'))"


def parse_numeric_cell(cell: str) -> str:
    """Parse a cell as a double; null if it is missing or non-numeric."""
    return f"IF({cell} RLIKE {text(_NUMBER_PATTERN)}, double({cell}), NULL)"
