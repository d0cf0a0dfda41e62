"""Strict parsing of JSON objects with Spark's built-in parser.

`from_json` is lenient: it treats "5" and 5 alike and ignores content after the first value.
Validation must detect both cases, so every string, including keys, is prefixed with a marker after
its opening quote, and the input is wrapped in an array ending in an unmarked sentinel object. The
marker identifies string values, and the sentinel is only reached if there is no trailing content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from highwater.functions.sql import text, with_columns, with_columns_no_inline

_STRING_MARKER = "s"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def mark_strings(json: str) -> str:
    """Prefix every JSON string with the marker, as the other functions in this module expect."""
    return f"regexp_replace({json}, {text(_STRING_PATTERN)}, '\"{_STRING_MARKER}$1\"')"


def marked_name(name: str) -> str:
    """Return a key, given as a Python string, as it appears in `json_names`."""
    return _STRING_MARKER + name


def with_json_members(df: DataFrame, marked_json: str) -> DataFrame:
    """Append `json_names` and `json_values`, both null unless the input is exactly one JSON object.

    Members are stored in reverse order, so looking up a duplicate key returns its last value.
    """
    wrapped_json = f"concat('[', {marked_json}, ',{{\"end\":0}}]')"
    parsed_df = with_columns_no_inline(
        df,
        {
            "_parsed": f"from_json({wrapped_json}, 'array<map<string,string>>', {_STRICT_JSON_OPTIONS})"
        },
    )
    members = "IF(size(_parsed) = 2 AND map_contains_key(get(_parsed, 1), 'end'), get(_parsed, 0), NULL)"
    member_columns = {
        "json_names": f"reverse(map_keys({members}))",
        "json_values": f"reverse(map_values({members}))",
    }
    return with_columns(parsed_df, member_columns).drop("_parsed")


def member(name: str) -> str:
    """Look up the marked value for a key given as a Python string; null if absent or JSON null."""
    return f"get(json_values, int(array_position(json_names, {text(marked_name(name))})) - 1)"


def as_string(value: str) -> str:
    """Strip the marker from a key or value; null unless it is a JSON string."""
    return f"IF(startswith({value}, '{_STRING_MARKER}'), substr({value}, 2), NULL)"


def as_number(value: str) -> str:
    """Cast a marked value to double; null unless it is a JSON number. The parser quotes numbers that overflow."""
    return f"try_cast(btrim({value}, '\"') AS double)"


def as_list(value: str) -> str:
    """Parse a marked value into an array of marked items; null unless it is a JSON array."""
    return f"from_json(IF(startswith({value}, '['), {value}, NULL), 'array<string>')"
