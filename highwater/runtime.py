"""Spark session setup and execution utilities shared by all jobs."""

from __future__ import annotations

import gc
import pickle
import tempfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from highwater.errors import HighwaterError
from highwater.sources.files import HadoopFileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
MAX_SETTINGS_ROWS = 100_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods larger than 8,000 bytes. Expressions over the twenty factors
    # can exceed that, and then run much faster as several small methods than with whole-stage codegen.
    HUGE_METHOD_LIMIT_KEY: "8000",
}

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark does not create input splits below 4 MB, although much less ratings data justifies a separate task.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 64 << 10
_MAX_REPARTITION_TASKS = 64
_MAX_BUCKETS = 100_000
_MAX_PARTITIONS = 2**31 - 1
_MAX_CONCURRENT_ACTIONS = 6
_MAX_SCANNED_OBJECTS = 20_000
_REUSED_BUFFER_BYTES = 24 << 20


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("highwater")
    if master:
        builder = builder.master(master)
    return builder.config(
        map=SESSION_DEFAULTS | ROCKSDB_STATE_STORE_CONF | (settings or {})
    ).getOrCreate()


def set_default_codegen_limit(spark: SparkSession) -> None:
    """Apply the default codegen method size limit to an externally created session, unless one is already set."""
    if spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(HUGE_METHOD_LIMIT_KEY, SESSION_DEFAULTS[HUGE_METHOD_LIMIT_KEY])


def build_streaming_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session with streaming defaults, leaving the original unchanged.

    Each shuffle partition commits a state store in every micro-batch, so local mode defaults to one partition per core.
    """
    partition_conf = (
        {"spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism}
        if is_local(spark)
        else {}
    )
    streaming_session = spark.newSession()
    for key, value in (
        SESSION_DEFAULTS | ROCKSDB_STATE_STORE_CONF | partition_conf | spark.conf.getAll
    ).items():
        if streaming_session.conf.isModifiable(key):
            streaming_session.conf.set(key, value)
    return streaming_session


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to a temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise HighwaterError(f"Set {CHECKPOINT_DIR_KEY} to a folder on shared storage")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="highwater-"))
    return spark.sparkContext.getCheckpointDir()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class ScratchStorage:
    """Materializes DataFrames as Parquet in the shared directory, so they survive executor loss.

    Each DataFrame is written to a new subdirectory, which is deleted on `release`, on exiting
    a `with` block, or otherwise when the application ends.
    """

    def __init__(self, compression: str = "snappy"):
        self._compression = compression
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchStorage:
        return self

    def __exit__(self, *error: object) -> None:
        self.release(*self._folders)

    def keep(self, table: DataFrame, bucket_by: str | None = None) -> DataFrame:
        """Write a DataFrame and read it back. With `bucket_by`, later grouping by that column avoids a shuffle."""
        spark = table.sparkSession
        table_name = f"highwater_scratch_{uuid4().hex}"
        path = f"{get_shared_dir(spark)}/{table_name}"
        writer = table.write.format("parquet").option("compression", self._compression)
        if bucket_by:
            writer.bucketBy(
                min(get_shuffle_partitions(spark), _MAX_BUCKETS), bucket_by
            ).saveAsTable(table_name, path=path)
            materialized_df = spark.table(table_name)
            # The DataFrame has already resolved its files and bucket spec, so the catalog entry is no longer needed.
            spark.sql(f"DROP TABLE {table_name}")
        else:
            writer.save(path)
            materialized_df = spark.read.schema(table.schema).parquet(path)
        HadoopFileSystem(spark, path).remove_on_exit(path)
        self._folders[materialized_df] = path
        return materialized_df

    def release(self, *tables: DataFrame) -> None:
        for table in tables:
            path = self._folders.pop(table)
            HadoopFileSystem(table.sparkSession, path).remove(path)


def durable(table: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared directory for the lifetime of the application."""
    return ScratchStorage().keep(table)


def clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger a JVM garbage collection, since Spark only deletes the shuffle files of finished jobs after one."""
    spark._jvm.System.gc()


def checkpointed(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike `durable`, this preserves partitioning and stores rows uncompressed."""
    sc = table.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(table.sparkSession))
    return table.checkpoint()


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class pickled by value, so executors do not need this package."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


class _PickledPayload:
    def __init__(self, content: bytes):
        self._content = content

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._content,)


def tune_worker_for_short_tasks() -> None:
    """Reduce two per-task overheads in the calling Python worker that dominate millisecond-scale tasks.

    Workers run garbage collection after each task, scanning all objects of all loaded modules, so these are frozen.
    Also, glibc returns freed buffers to the OS, causing page faults on reuse, until a larger buffer has been freed.
    """
    if len(gc.get_objects()) > _MAX_SCANNED_OBJECTS:
        gc.unfreeze()
        gc.collect()
        gc.freeze()
        bytes(_REUSED_BUFFER_BYTES)


def materialize_report(report_df: DataFrame) -> DataFrame:
    """Collect a small report to the driver and rebuild it as a DataFrame, so reuse does not recompute it."""
    return create_small_df(
        report_df.sparkSession, report_df.collect(), report_df.schema
    )


def spread(table: DataFrame, *keys: str) -> DataFrame:
    """Repartition a newly read DataFrame across more cores if its files are too small for Spark to split.

    Larger inputs already have enough splits and are returned without a shuffle.
    """
    spark = table.sparkSession
    files = table.inputFiles()
    max_partitions = min(spark.sparkContext.defaultParallelism, _MAX_REPARTITION_TASKS)
    if len(files) >= max_partitions:
        return table
    total_bytes = sum(
        HadoopFileSystem(spark, path).size(path) for path in map(unquote, files)
    )
    num_partitions = min(max_partitions, total_bytes // _MIN_TASK_BYTES)
    estimated_splits = max(len(files), total_bytes // _MIN_SPLIT_BYTES + 1)
    return (
        table.repartition(num_partitions, *keys)
        if num_partitions > 2 * estimated_splits
        else table
    )


def add_codegen_barrier(table: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing rows or partitioning.

    Fusing a wide projection with downstream operators generates a method too large to compile. Spark does not
    fuse operators across a `coalesce`, and coalescing to more partitions than exist moves no data.
    """
    return table.coalesce(_MAX_PARTITIONS)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions in a bounded thread pool and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run a Spark action for each item concurrently."""
    return run_concurrently(spark, *(partial(action, item) for item in items))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from fitted parameters or report rows via Arrow, without starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_settings(table: DataFrame) -> list[Row]:
    """Collect a settings table, such as model terms, to the driver. Raise if it exceeds `MAX_SETTINGS_ROWS` rows."""
    rows = table.coalesce(1).take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise HighwaterError(
            f"A table of settings may hold at most {MAX_SETTINGS_ROWS} rows"
        )
    return rows
