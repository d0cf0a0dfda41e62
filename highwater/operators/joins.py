"""Salted joins between a large table and a lookup table when the join key may be skewed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from highwater.functions.sql import case_when

_NUM_HASH_SLOTS = 1024
MIN_ROWS_PER_SALT = 50_000


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt: str,
    how: str = "inner",
    min_lane_rows: int = MIN_ROWS_PER_SALT,
) -> DataFrame:
    """Perform an inner or left join on `key`, salting hot keys by the `salt` column to spread them across tasks.

    Keys are hashed to a fixed number of slots, so detecting skew costs a single-column scan and
    a minimal shuffle. A slot far above the average row count is split across salt values, and its
    lookup rows are replicated for each. Spark decides whether to broadcast the lookup table.
    """
    salt_counts = _get_salt_counts_by_hot_slot(fact_df, key, min_lane_rows)
    if not salt_counts:
        return fact_df.join(lookup_df, key, how)
    salt_count_expr = case_when(
        (
            (f"{_hash_slot(key)} = {slot}", str(count))
            for slot, count in salt_counts.items()
        ),
        "1",
    )
    salted_df = fact_df.selectExpr(
        "*", f"int(pmod(xxhash64({salt}), {salt_count_expr})) AS _lane"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS _lane"
    )
    return salted_df.join(replicated_df, [key, "_lane"], how).drop("_lane")


def hot_key_condition(
    fact_df: DataFrame, key: str, min_lane_rows: int = MIN_ROWS_PER_SALT
) -> str | None:
    """Return a SQL predicate matching the rows that `salted_join` would salt, or None if there are none."""
    salt_counts = _get_salt_counts_by_hot_slot(fact_df, key, min_lane_rows)
    return (
        f"{_hash_slot(key)} IN ({', '.join(map(str, salt_counts))})"
        if salt_counts
        else None
    )


def _hash_slot(key: str) -> str:
    return f"pmod(xxhash64({key}), {_NUM_HASH_SLOTS})"


def _get_salt_counts_by_hot_slot(
    fact_df: DataFrame, key: str, min_lane_rows: int
) -> dict[int, int]:
    row_counts = dict(
        fact_df.selectExpr(f"{_hash_slot(key)} AS slot")
        .groupBy("slot")
        .count()
        .collect()
    )
    rows_per_salt = max(min_lane_rows, 2 * sum(row_counts.values()) / _NUM_HASH_SLOTS)
    return {
        slot: math.ceil(row_count / rows_per_salt)
        for slot, row_count in sorted(row_counts.items())
        if row_count > rows_per_salt
    }
