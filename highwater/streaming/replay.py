"""Replay a stored table as a stream to backfill or catch up a streaming job."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from highwater.runtime import build_streaming_session
from highwater.sources.files import HadoopFileSystem
from highwater.sources.tables import SCHEMAS, read_table, get_table_path
from highwater.sources.workspace import Workspace

REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def replay_table(
    workspace: Workspace, data_dir: str, name: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream an input table with its declared schema in up to `num_batches` micro-batches.

    A directory is streamed in place, however few files it has, and the next run picks up new files.
    Spark cannot stream a single-file path or split a file across micro-batches, so each new version
    of a single-file table is first split into smaller files in the workspace and streamed from there.
    """
    source_path = get_table_path(data_dir, name)
    options = {}
    if fingerprint := HadoopFileSystem(workspace.spark, source_path).stamp(source_path):
        source_path = _split_into_batch_files(
            workspace, data_dir, name, fingerprint, num_batches
        )
        options = {"recursiveFileLookup": True}
    num_files = len(
        workspace.spark.read.schema(SCHEMAS[name])
        .parquet(source_path, **options)
        .inputFiles()
    )
    options["maxFilesPerTrigger"] = min(
        max(math.ceil(num_files / num_batches), 1), MAX_FILES_PER_BATCH
    )
    return (
        build_streaming_session(workspace.spark)
        .readStream.schema(SCHEMAS[name])
        .options(**options)
        .parquet(source_path)
    )


def _split_into_batch_files(
    workspace: Workspace, data_dir: str, name: str, fingerprint: str, num_files: int
) -> str:
    """Stage a single-file table as smaller files, once per fingerprint, and return the staging directory.

    Rows carried over from an earlier version of the file are redelivered; the jobs deduplicate them.
    """
    staging_dir = workspace.path(f"arrivals/{name}")
    if not workspace.files.exists(f"{staging_dir}/_{fingerprint}"):
        df = read_table(workspace.spark, data_dir, name)
        writer = df.write.mode("append").option(
            "maxRecordsPerFile", math.ceil(df.count() / num_files)
        )
        writer.parquet(f"{staging_dir}/{fingerprint}")
        workspace.files.write_text(f"{staging_dir}/_{fingerprint}", "")
    return staging_dir
