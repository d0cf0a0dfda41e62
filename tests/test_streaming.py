"""Tests that restarted streaming jobs produce the same output as a single pass over all input."""

from pathlib import Path

import pytest

from highwater.runtime import create_small_df
from highwater.streaming import monitoring, scoring
from highwater.streaming.sinks import KeyedTable
from tests import samples

STREAMED_TABLES = ("live_inputs", "outcomes", "service_log")
NUM_BATCHES = 4
JOBS = [
    scoring.stream_score_requests,
    scoring.stream_district_risk_upsert,
    monitoring.stream_daily_stability,
    monitoring.stream_outcome_confusion,
    monitoring.stream_log_monitor,
]


def write_input_batch(data_dir: Path, batch_index: int) -> None:
    """Write every fourth row of each stream, so that duplicates, corrections and late rows span batches."""
    for name in STREAMED_TABLES:
        (data_dir / f"{name}.parquet").mkdir(exist_ok=True)
        rows = samples.default_rows()[name][batch_index::NUM_BATCHES]
        samples.write_table(
            data_dir / f"{name}.parquet" / f"{batch_index}.parquet", name, rows
        )


def test_keyed_table_upsert_handles_replayed_batches_and_compaction(spark, workspace):
    schema = create_small_df(spark, [], "key string, value int").schema
    table = KeyedTable(workspace, "latest", ["key"], schema, compact_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", 4)]]
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.upsert(create_small_df(spark, batches[batch_id], schema), batch_id)
    assert sorted(map(tuple, table.read().collect())) == [("a", 2), ("b", 4), ("c", 3)]
