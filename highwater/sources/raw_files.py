"""Ingestion of raw file directories into the line and artifact tables that jobs read."""

from __future__ import annotations

import hashlib
import os
import posixpath
from collections.abc import Iterator
from functools import partial, reduce
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from highwater.functions.sql import aggregate, over, with_columns
from highwater.operators.checksums import MANIFEST_FILE
from highwater.operators.joins import salted_join
from highwater.runtime import durable, create_small_df
from highwater.sources.tables import read_table

_FILE_SCHEMA = "folder string, file_name string"
_READ_BUFFER_BYTES = 1 << 20


def read_input_lines(
    spark: SparkSession, data_dir: str, csv_dir: str | None
) -> DataFrame:
    """Read lines from the CSV files in `csv_dir` if given, otherwise from the `csv_lines` table."""
    return (
        read_lines(spark, csv_dir)
        if csv_dir
        else read_table(spark, data_dir, "csv_lines", "file_name", "line_no")
    )


def read_lines(
    spark: SparkSession, directory: str, pattern: str = "*.csv"
) -> DataFrame:
    """Read all matching files in a directory as rows of `file_name`, `line_no` (1-based) and `line`.

    Large files are read in input splits. Lines are numbered within each split and offset by the
    line count of the preceding splits, so no file has to go through a single task.
    """
    raw_df = spark.read.text(str(directory), lineSep="\n", pathGlobFilter=pattern)
    file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    split_expr = (
        f"struct({file_name_expr} AS file_name, _metadata.file_block_start AS start)"
    )
    lines_df = durable(
        raw_df.selectExpr(
            f"{split_expr} AS split",
            "monotonically_increasing_id() AS serial",
            "value AS line",
        )
    )
    split_stats_df = aggregate(
        lines_df, ["split"], {"size": "count(*)", "first": "min(serial)"}
    )
    offsets_df = split_stats_df.selectExpr(
        "split",
        f"sum(size) {over(['split.file_name'], 'split.start')} - size - first + 1 AS shift",
    )
    joined_df = salted_join(lines_df, offsets_df, "split", salt="serial")
    return joined_df.selectExpr("split.file_name", "serial + shift AS line_no", "line")


def build_folder_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Build an inventory of all files under `root`, like `checksums.build_inventory`, with relative folder paths.

    Spark's readers skip empty files and names that start with a dot or an underscore, and load whole
    files into memory. Instead, executors list directories breadth-first and hash each file in
    chunks using pyarrow, which must be able to open `root`.
    """
    root = str(root) if urlsplit(str(root)).scheme else os.path.abspath(root)
    num_partitions = spark.sparkContext.defaultParallelism
    listing_dfs = []
    folders_df = create_small_df(spark, [("",)], "folder string")
    while not folders_df.isEmpty():
        entries_df = folders_df.repartition(num_partitions).mapInArrow(
            partial(_list_folder_entries, root), f"{_FILE_SCHEMA}, is_folder boolean"
        )
        listing_dfs.append(durable(entries_df))
        folders_df = (
            listing_dfs[-1]
            .filter("is_folder")
            .selectExpr("concat_ws('/', nullif(folder, ''), file_name) AS folder")
        )
    files_df = (
        reduce(DataFrame.union, listing_dfs)
        .filter("NOT is_folder")
        .drop("is_folder")
        .repartition(num_partitions)
    )
    hashed_df = files_df.mapInArrow(
        partial(_hash, root),
        f"{_FILE_SCHEMA}, actual string, size_bytes long, manifest binary",
    )
    return durable(
        with_columns(hashed_df, {"manifest": "try_validate_utf8(string(manifest))"})
    )


def _list_folder_entries(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = fs.FileSystem.from_uri(root)
    for folder in (name for batch in batches for name in batch["folder"].to_pylist()):
        if entries := filesystem.get_file_info(
            fs.FileSelector(posixpath.join(base_path, folder))
        ):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "folder": folder,
                        "file_name": entry.base_name,
                        "is_folder": entry.type == fs.FileType.Directory,
                    }
                    for entry in entries
                ]
            )


def _hash(root: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = fs.FileSystem.from_uri(root)

    def hash_file(folder: str, file_name: str) -> tuple[str, int, bytes | None]:
        digest = hashlib.sha256()
        size = 0
        manifest = bytearray()
        with filesystem.open_input_stream(
            posixpath.join(base_path, folder, file_name), compression=None
        ) as stream:
            while chunk := stream.read(_READ_BUFFER_BYTES):
                digest.update(chunk)
                size += len(chunk)
                manifest += chunk if file_name == MANIFEST_FILE else b""
        return digest.hexdigest(), size, bytes(manifest) or None

    for batch in batches:
        checksums, sizes, manifests = zip(
            *(hash_file(**row) for row in batch.to_pylist())
        )
        columns = {
            "actual": checksums,
            "size_bytes": sizes,
            "manifest": pa.array(manifests, pa.binary()),
        }
        yield pa.record_batch(
            {"folder": batch["folder"], "file_name": batch["file_name"]} | columns
        )
