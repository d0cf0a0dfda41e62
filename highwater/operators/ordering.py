"""Running totals and ranks over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from highwater.functions.sql import aggregate, alias_exprs, over
from highwater.runtime import checkpointed


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Append the inclusive cumulative sum `running_<col>` and the group's `total_<col>` for each value column.

    A plain window would sort each group in one task. Instead, rows are range-partitioned, and each
    partition computes its own cumulative sum, offset by the total of the preceding partitions.
    `keys` must be non-null, and `order_by` must leave no ties within a group.
    """
    partitioned_df = checkpointed(
        df.repartitionByRange(*keys, *order_by).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    partition_keys = [*keys, "_slice"]
    offset_exprs = {
        f"_before_{column}": f"sum({column}) {over(keys, '_slice')} - {column}"
        for column in value_cols
    }
    total_exprs = {
        f"total_{column}": f"sum({column}) {over(keys)}" for column in value_cols
    }
    subtotals_df = aggregate(
        partitioned_df,
        partition_keys,
        {column: f"sum({column})" for column in value_cols},
    )
    offsets_df = subtotals_df.selectExpr(
        *partition_keys, *alias_exprs(offset_exprs | total_exprs)
    )
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{column}": F.sum(column).over(window) + F.col(f"_before_{column}")
        for column in value_cols
    }
    return (
        partitioned_df.join(offsets_df, partition_keys)
        .withColumns(running_totals)
        .drop("_slice", *offset_exprs)
    )


def with_global_rank(
    df: DataFrame, rank_col: str, order_by: Sequence[str | Column]
) -> DataFrame:
    """Append a 1-based row number in the given order, without shuffling all rows to a single partition."""
    ranked_df = with_running_totals(
        df.selectExpr("*", "1L AS place"), [], order_by, ["place"]
    )
    return ranked_df.select(*df.columns, F.col("running_place").alias(rank_col))
