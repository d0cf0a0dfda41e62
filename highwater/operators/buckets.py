"""Adaptive histograms that refine buckets only where the caller needs more resolution.

The first pass counts values in a fixed set of ordered buckets. A bucket with a single distinct
value, as is the case for ratings, is already exact. If other buckets are too coarse, a second
pass counts the distinct values in those buckets only, and they are then split iteratively.
The input is therefore scanned at most twice, and only a bounded number of counts is collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highwater.functions.sql import aggregate
from highwater.runtime import create_small_df

_NUM_SLICES = 512
_BOUND_AGGREGATES = {"low": "min(value)", "high": "max(value)"}


def build_adaptive_histogram(
    values_df: DataFrame,
    keys: Sequence[str],
    needs_split: Callable[[pd.DataFrame], np.ndarray],
    extra_counts: Mapping[str, str] | None = None,
) -> dict[tuple, pd.DataFrame]:
    """Return each group's sorted buckets of the finite `value` column, with `low`, `high`, `n` and any `extra_counts`.

    `needs_split` must flag a bounded number of a group's buckets, and never one that it previously
    accepted. `keys` must be non-null, low-cardinality columns, such as feature or level.
    """
    count_exprs = {"n": "count(*)"} | dict(extra_counts or {})
    bucketed_df = values_df.selectExpr("*", f"{_initial_bucket('value')} AS bucket")
    buckets = (
        aggregate(bucketed_df, [*keys, "bucket"], _BOUND_AGGREGATES | count_exprs)
        .toArrow()
        .to_pandas()
    )
    value_counts_df = None
    with ExitStack() as cleanup:
        while True:
            groups = dict(iter(buckets.sort_values("low").groupby(list(keys))))
            to_split = [
                idx
                for group in groups.values()
                for idx in group.index[needs_split(group) & (group.low < group.high)]
            ]
            if not to_split:
                return groups
            if value_counts_df is None:
                value_counts_df = aggregate(
                    _filter_to_buckets(bucketed_df, keys, buckets.loc[to_split]),
                    [*keys, "bucket", "value"],
                    count_exprs,
                )
                cleanup.callback(value_counts_df.persist().unpersist)
            sub_buckets = _split_buckets(
                _filter_to_buckets(value_counts_df, keys, buckets.loc[to_split]),
                keys,
                count_exprs,
            )
            buckets = pd.concat(
                [buckets.drop(to_split), sub_buckets[buckets.columns]],
                ignore_index=True,
            )


def _initial_bucket(value: str) -> str:
    """Return a bucket ID expression, linear near zero and logarithmic beyond. Under 60,000 buckets cover all doubles."""
    log_bucket = f"signum({value}) * (16384 + 16 * ln(abs({value})))"
    return f"floor(IF(abs({value}) <= 64, {value} * 256, {log_bucket}))"


def _filter_to_buckets(
    bucketed_df: DataFrame, keys: Sequence[str], buckets: pd.DataFrame
) -> DataFrame:
    """Keep the values in the given buckets and add each bucket's `start` and `stop`, using a broadcast hash join."""
    schema = bucketed_df.selectExpr(
        *keys, "bucket", "value AS start", "value AS stop"
    ).schema
    bounds_df = create_small_df(
        bucketed_df.sparkSession,
        buckets[[*keys, "bucket", "low", "high"]].itertuples(index=False),
        schema,
    )
    return bucketed_df.join(F.broadcast(bounds_df), [*keys, "bucket"]).where(
        "value >= start AND value <= stop"
    )


def _split_buckets(
    value_counts_df: DataFrame, keys: Sequence[str], count_columns: Iterable[str]
) -> pd.DataFrame:
    sliced_df = value_counts_df.selectExpr(
        "*", f"floor((value - start) / (stop - start) * {_NUM_SLICES}) AS slice"
    )
    sum_exprs = {name: f"sum({name})" for name in count_columns}
    return (
        aggregate(
            sliced_df,
            [*keys, "bucket", "start", "slice"],
            _BOUND_AGGREGATES | sum_exprs,
        )
        .toArrow()
        .to_pandas()
    )
