"""Reshaping between wide format (one column per feature) and long format (one row per value).

Per-feature statistics are grouped aggregations over the long format: one scan covers all
features, and values are partially aggregated on the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from highwater.functions.ratings import is_present
from highwater.functions.sql import array, texts


def melt_all(
    df: DataFrame, columns: Iterable[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into rows containing `id_cols`, the source column's `position` and its `value`."""
    values = array(f"double({column})" for column in columns)
    return df.selectExpr(*id_cols, f"posexplode({values}) AS (position, value)")


def melt(
    df: DataFrame, columns: Iterable[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Like `melt_all`, without the missing values."""
    return melt_all(df, columns, id_cols).filter(is_present("value"))


def column_name_at(columns: Iterable[str], position_col: str = "position") -> str:
    """Return an expression that looks up a column name by its position."""
    return f"{texts(columns)}[{position_col}]"


def reindex_by_columns(
    results_df: DataFrame, columns: Iterable[str], name_col: str
) -> DataFrame:
    """Join column names to `results_df` by position, adding a row of nulls for each column without results."""
    names_df = results_df.sparkSession.sql(
        f"SELECT posexplode({texts(columns)}) AS (position, {name_col})"
    )
    return names_df.join(results_df, "position", "left")
