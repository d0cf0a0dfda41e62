"""Shared test helpers for inspecting results and comparing them regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from highwater.domain import FACTORS
from highwater.sources.tables import SCHEMAS
from highwater.sources.workspace import Workspace

NAN, INF = float("nan"), float("inf")


@dataclass(frozen=True)
class JobRun:
    """A job's result table and the workspace containing its outputs."""

    table: pa.Table
    workspace: Workspace

    def frame(self, *key_cols: str) -> pd.DataFrame:
        """Return the result as a pandas DataFrame, indexed and sorted by the given key, which must be unique."""
        pdf = self.table.to_pandas()
        return (
            pdf.set_index(list(key_cols), verify_integrity=True).sort_index()
            if key_cols
            else pdf
        )

    def stored(self, name: str, *sort_cols: str) -> pd.DataFrame:
        return to_sorted_pandas(self.workspace.read(name), *sort_cols)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily set Spark configs. They are unset on exit, so use only keys the test session leaves at default."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def profile(
    default: float | None = 5.0, **ratings: float | None
) -> dict[str, float | None]:
    return dict.fromkeys(FACTORS, default) | ratings


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, sorted by the given columns."""
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict by the given key, which must be unique."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(query))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables contain the same rows in any order, with a float tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    non_float_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    for actual_row, expected_row in zip(
        _sort_rows(actual, non_float_cols), _sort_rows(expected, non_float_cols)
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _sort_rows(table: pa.Table, sort_cols: list[str]) -> list[Mapping]:
    return sorted(
        table.to_pylist(), key=lambda row: [str(row[name]) for name in sort_cols]
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
