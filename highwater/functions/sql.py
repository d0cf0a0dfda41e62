"""Helpers for SQL literals, and for projections and aggregations defined as `{name: expression}` mappings."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def number(value: float | None) -> str:
    """Format `value` as a double literal that round-trips exactly."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def text(value: str) -> str:
    """Format a Python string as an escaped SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def numbers(values: Iterable[float | None]) -> str:
    return f"CAST({array(map(number, values))} AS array<double>)"


def texts(values: Iterable[str]) -> str:
    return f"CAST({array(map(text, values))} AS array<string>)"


def struct(fields: Mapping[str, object]) -> str:
    return (
        "named_struct("
        + ", ".join(f"{text(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def map_lookup(values: Mapping[str, str], key: str) -> str:
    """Look up the string expression `key` in `values`; null if there is no match."""
    entries = ", ".join(f"{text(name)}, {value}" for name, value in values.items())
    return f"try_element_at(map({entries}), {key})"


def sum_exprs(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms) or '0'})"


def round_half_up(value: str, decimals: int) -> str:
    """Round a value of moderate magnitude half up. Spark's `round` converts via a string and is 50x slower."""
    return f"(floor(({value}) * 1e{decimals}D + 0.5D) / 1e{decimals}D)"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from `(condition, value)` pairs; the first matching condition applies."""
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in cases)
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def names_where(conditions: Mapping[str, str]) -> str:
    """Build an array of the names whose condition is true, preserving order."""
    nullable_names = array(
        f"IF({condition}, {text(name)}, NULL)" for name, condition in conditions.items()
    )
    return f"array_compact(CAST({nullable_names} AS array<string>))"


def alias_exprs(expressions: Mapping[str, object]) -> list[str]:
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def with_columns(
    df: DataFrame, expressions: Mapping[str, str], drop: Sequence[str] = ()
) -> DataFrame:
    """Replace existing columns in place, append new ones and drop others, in a single projection."""
    existing_columns = df.columns
    if expressions.keys().isdisjoint(existing_columns):
        return df.selectExpr(
            f"* EXCEPT ({', '.join(map(quoted, drop))})" if drop else "*",
            *alias_exprs(expressions),
        )
    return df.selectExpr(
        *alias_exprs(
            {name: quoted(name) for name in existing_columns if name not in drop}
            | dict(expressions)
        )
    )


def with_columns_no_inline(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Append expensive columns through a generator so that downstream filters reuse the computed values.

    With a plain projection, Spark would inline the full expressions into every pushed-down filter.
    """
    return explode_variants(df, [expressions])


def with_column_no_inline(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Like `with_columns_no_inline`, but for a single `Column` such as a Python UDF call."""
    return df.withColumn(name, F.explode(F.array(column)))


def explode_variants(
    df: DataFrame, variants: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Expand each row into one row per variant in a fixed list, appending that variant's columns."""
    return df.selectExpr("*", f"inline({array(map(struct, variants))})")


def aggregate(
    df: DataFrame, keys: Sequence[str], aggregations: Mapping[str, str]
) -> DataFrame:
    return df.groupBy(*keys).agg(*map(F.expr, alias_exprs(aggregations)))


def over(keys: Sequence[str] = (), order: str | None = None) -> str:
    """Build an OVER clause partitioned by `keys`. With `order`, the frame is cumulative up to the current row."""
    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    frame = (
        f"ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        if order
        else ""
    )
    return f"OVER ({partition} {frame})"
