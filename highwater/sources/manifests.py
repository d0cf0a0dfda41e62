"""Workspace storage for checksum manifests, with one JSON object per artifact folder.

Most manifests are tiny, and creating a file costs far more than writing its contents. To avoid the small
files problem, many manifests share a file, each followed by a blank line, and an index locates them by folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from highwater.functions.sql import over
from highwater.operators.checksums import manifest_lines
from highwater.runtime import durable, get_shuffle_partitions, create_small_df
from highwater.sources.workspace import Workspace

MANIFESTS_DIR = "integrity/manifests"

ENTRIES_PER_FILE = 20_000


def write_manifests(workspace: Workspace, entries_df: DataFrame) -> None:
    """Overwrite the stored manifests, streaming each line by line to a file in `files/of=<bucket>/`.

    The `index` table maps each folder to its hash bucket (`of`) and its manifest's position in the file (`place`).
    """
    num_buckets = math.ceil(entries_df.count() / ENTRIES_PER_FILE) or 1
    bucket_expr = f"pmod(xxhash64(folder), {num_buckets})"
    lines_df = manifest_lines(entries_df).selectExpr("*", f"{bucket_expr} AS of")
    partitioned_df = lines_df.repartition(get_shuffle_partitions(workspace.spark), "of")
    sorted_df = partitioned_df.sortWithinPartitions("of", "folder", "part", "file_name")
    folders_df = (
        entries_df.select("folder")
        .distinct()
        .selectExpr("folder", f"string({bucket_expr}) AS of")
    )
    index_df = folders_df.selectExpr(
        "*", f"row_number() {over(['of'], 'folder')} - 1 AS place"
    )
    with workspace.new_version(MANIFESTS_DIR) as version_dir:
        sorted_df.select("of", "line").write.partitionBy("of").option(
            "maxRecordsPerFile", 0
        ).text(f"{version_dir}/files")
        index_df.write.parquet(f"{version_dir}/index")


def read_manifests(workspace: Workspace) -> DataFrame:
    """Return the stored `manifest` text for each `folder`, or an empty DataFrame if none is stored."""
    spark = workspace.spark
    version_dir = workspace.find(MANIFESTS_DIR)
    if not version_dir:
        return create_small_df(spark, [], "folder string, manifest string")
    files_df = spark.read.text(
        f"{version_dir}/files", wholetext=True, recursiveFileLookup=True
    )
    buckets_df = files_df.selectExpr(
        "value", "regexp_extract(_metadata.file_path, 'of=([^/]+)/[^/]+$') AS of"
    )
    manifests_df = buckets_df.selectExpr(
        "of", r"posexplode(split(value, '\n\n')) AS (place, manifest)"
    )
    # An index without a `place` column comes from a store with one file per folder, so default to position 0.
    index_df = (
        spark.read.schema("folder string, of string, place int")
        .parquet(f"{version_dir}/index")
        .fillna({"place": 0})
    )
    return durable(
        manifests_df.join(index_df, ["of", "place"]).select("folder", "manifest")
    )
