"""Idempotent streaming sinks and query lifecycle helpers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from highwater.functions.sql import over
from highwater.runtime import create_small_df
from highwater.sources.workspace import Workspace

COMPACTION_INTERVAL = 20


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table with one current row per key.

    Each micro-batch appends only its changed rows, tagged with the batch ID, and reads return the
    latest row per key. Retries are idempotent because duplicate rows are dropped on read. Periodic
    compaction removes superseded rows so that reads do not slow down over time.
    """

    workspace: Workspace
    name: str
    keys: Sequence[str]
    schema: StructType
    compact_every: int = COMPACTION_INTERVAL

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        versioned_df = batch_df.selectExpr(
            *self.schema.names, f"{batch_id}L AS batch_id"
        )
        if batch_id and batch_id % self.compact_every == 0:
            self.workspace.write(
                self.name,
                versioned_df.union(
                    self._latest(self._changes().filter(f"batch_id < {batch_id}"))
                ),
            )
        else:
            self.workspace.append(self.name, versioned_df)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._changes()).selectExpr(*self.schema.names)

    def _changes(self) -> DataFrame:
        schema = StructType([*self.schema, StructField("batch_id", LongType())])
        exists = self.workspace.find(self.name)
        return (
            self.workspace.read(self.name, schema)
            if exists
            else create_small_df(self.workspace.spark, [], schema)
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        ranked_df = changes_df.selectExpr(
            "*", f"row_number() {over(self.keys, 'batch_id DESC')} AS _age"
        )
        return ranked_df.filter("_age = 1").drop("_age")


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries that store their output tables and checkpoints in a workspace.

    With a trigger `interval` such as "1 minute", queries run until stopped. Otherwise they process
    the available data and terminate.
    """

    workspace: Workspace
    interval: str | None = None

    def append(self, df: DataFrame, name: str, *partition_by: str) -> StreamingQuery:
        """Append a stream to a Parquet table with exactly-once semantics."""
        writer = df.writeStream.format("parquet").option(
            "path", self.workspace.path(name)
        )
        return self._start(writer.partitionBy(*partition_by), name)

    def appended(self, name: str, schema: StructType) -> DataFrame:
        """Read the rows committed by `append`."""
        return self.workspace.spark.read.schema(schema).parquet(
            self.workspace.path(name)
        )

    def on_change(
        self,
        aggregated_df: DataFrame,
        name: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Call `process_batch` with the updated rows of a streaming aggregation for each micro-batch."""
        return self._start(
            aggregated_df.writeStream.outputMode("update").foreachBatch(process_batch),
            name,
        )

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=self.workspace.path(f"checkpoints/{name}")
        )


@dataclass(frozen=True)
class StreamingJob:
    """A job's running queries and a callable that reads its current result."""

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the result. If one fails, the others are stopped."""
        try:
            while any(query.isActive for query in self.queries):
                for query in self.queries:
                    query.awaitTermination(1)
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.result()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()
