"""Stateful join of predictions with early, late or corrected outcomes, without rereading past micro-batches."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from highwater.domain import RISK_LEVELS, TARGET, UNCERTAIN
from highwater.functions.levels import encode_level, to_risk_level
from highwater.functions.ratings import is_present
from highwater.functions.sql import texts

SERVED_CLASSES = (*RISK_LEVELS, UNCERTAIN)

# Bucket requests by id range so that each bucket needs only one bounded-size state row and one Python call.
_REQUESTS_PER_STATE = 512
_STATE_COLUMNS = ["request_id", "served", "reported", "actual"]
_NULL_SENTINEL = -(2**63)


def compute_confusion_deltas(
    predictions_df: DataFrame, outcomes_df: DataFrame
) -> DataFrame:
    """Return a stream of confusion matrix deltas: the `change` in request count per `actual` level and `served_class`.

    The state holds each request's prediction and latest outcome. A correction decrements the old
    cell and increments the new one; duplicates and stale outcomes have no effect. State never expires,
    because either side of the join can arrive arbitrarily late.
    """
    null_literal = f"{_NULL_SENTINEL}L"
    served_df = predictions_df.selectExpr(
        "request_id",
        f"bigint({encode_level('served_class', SERVED_CLASSES)})",
        null_literal,
        null_literal,
    )
    reported_micros = (
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', reported_at)"
    )
    actuals_df = outcomes_df.where(is_present(TARGET)).selectExpr(
        "request_id", null_literal, reported_micros, encode_level(to_risk_level())
    )
    events_df = served_df.union(actuals_df).toDF(*_STATE_COLUMNS)
    # Pre-aggregate each Arrow batch so that a hot request_id does not overload the task that holds its state.
    reduced_df = events_df.mapInPandas(_reduce_batches, events_df.schema)
    buckets = reduced_df.selectExpr(
        "*", f"request_id DIV {_REQUESTS_PER_STATE} AS shelf"
    ).groupBy("shelf")
    deltas_df = buckets.applyInPandasWithState(
        _update_state,
        "actual long, served long, change long",
        "facts binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    label_exprs = [
        f"{texts(RISK_LEVELS)}[actual] AS actual",
        f"{texts(SERVED_CLASSES)}[served] AS served_class",
    ]
    return deltas_df.selectExpr(*label_exprs, "change")


def _update_state(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    records = np.frombuffer(state.get[0] if state.exists else b"", "<i8").reshape(
        -1, len(_STATE_COLUMNS)
    )
    previous_counts = _cells(records)
    for batch in batches:
        records = _latest(np.concatenate([records, batch[_STATE_COLUMNS].to_numpy()]))
    state.update((records.astype("<i8").tobytes(),))
    deltas = _cells(records)
    deltas.subtract(previous_counts)
    if delta_rows := [(*cell, delta) for cell, delta in deltas.items() if delta]:
        yield pd.DataFrame(delta_rows, columns=["actual", "served", "change"])


def _latest(records: np.ndarray) -> np.ndarray:
    """Return one row per request with its prediction and latest outcome. Ties go to the higher risk level."""
    request_ids, served, reported, actual = records.T
    sort_order = np.lexsort((actual, reported, request_ids))
    _, group_starts, group_sizes = np.unique(
        request_ids[sort_order], return_index=True, return_counts=True
    )
    latest_records = records[sort_order[group_starts + group_sizes - 1]]
    latest_records[:, _STATE_COLUMNS.index("served")] = np.maximum.reduceat(
        served[sort_order], group_starts
    )
    return latest_records


def _cells(records: np.ndarray) -> Counter:
    return Counter(
        (actual, served)
        for _, served, _, actual in records.tolist()
        if _NULL_SENTINEL not in (actual, served)
    )


def _reduce_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (
        pd.DataFrame(_latest(batch.to_numpy()), columns=_STATE_COLUMNS)
        for batch in batches
    )
