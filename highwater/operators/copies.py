"""Deduplicate redelivered rows, including under heavy key skew."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def drop_exact_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key of a batch or streaming DataFrame in which rows with equal keys are exact duplicates.

    In batch mode, Spark deduplicates map-side first. In streaming mode it would shuffle every duplicate
    to the task that holds the key's state, so each Arrow batch is deduplicated before the shuffle.
    """
    key_columns = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.filter(~batch.select(key_columns).to_pandas().duplicated().to_numpy())
            for batch in batches
        )

    return (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates(key_columns)
