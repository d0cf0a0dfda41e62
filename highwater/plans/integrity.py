"""Jobs that verify training artifacts by checksum. Artifacts are read but never deserialised or modified.

Artifacts come from the `artifacts` table or, if `files` is set, from the subdirectories of that directory.
Updated manifests are written to `out_dir` and take precedence over those stored alongside the artifacts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highwater.functions.sql import aggregate
from highwater.operators import checksums
from highwater.operators.joins import salted_join
from highwater.runtime import durable
from highwater.sources.manifests import read_manifests, write_manifests
from highwater.sources.raw_files import build_folder_inventory
from highwater.sources.tables import read_table
from highwater.sources.workspace import Workspace

_FILE_KEY = ["folder", "file_name"]


def verify_artifacts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Verify every file's checksum against its folder's manifest.

    `status` is, in order of precedence, FILE_MISSING, MANIFEST_MISSING, UNREGISTERED, MISMATCH or OK.
    """
    return checksums.verify_checksums(_build_inventory(spark, data_dir, files, out_dir))


def update_checksum_manifests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Upsert every file's current checksum into its folder's manifest, and write each manifest as one JSON object.

    Returns all entries, each marked ADDED, UPDATED, UNCHANGED or, if the file no longer exists, KEPT.
    """
    return _update_manifests(
        Workspace(spark, out_dir), _build_inventory(spark, data_dir, files, out_dir)
    )


def update_and_verify_artifacts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Verify and register all files, then repeat both steps with the written manifests to check idempotency.

    Each run starts from the manifests stored alongside the artifacts. Every existing file ends up OK and
    UNCHANGED. A listed file that no longer exists stays FILE_MISSING, and `folder_ok` is false for its folder.
    """
    workspace = Workspace(spark, out_dir)
    inventory_df = _build_inventory(spark, data_dir, files)

    def load_updated_inventory() -> DataFrame:
        return checksums.replace_manifests(
            checksums.exclude_manifests(inventory_df), read_manifests(workspace)
        )

    status_before_df = checksums.verify_checksums(inventory_df)
    first_update_df = _update_manifests(workspace, inventory_df)
    updated_inventory_df = load_updated_inventory()
    status_after_df = durable(checksums.verify_checksums(updated_inventory_df))
    second_update_df = _update_manifests(workspace, updated_inventory_df)
    step_dfs = [
        first_update_df.selectExpr(*_FILE_KEY, "change AS first_change"),
        checksums.manifest_entries(load_updated_inventory()).selectExpr(
            *_FILE_KEY, "expected AS sha256"
        ),
        status_after_df.selectExpr(*_FILE_KEY, "status AS status_after"),
        second_update_df.selectExpr(*_FILE_KEY, "change AS second_change"),
    ]
    report_df = status_before_df.selectExpr(*_FILE_KEY, "status AS status_before")
    for step_df in step_dfs:
        report_df = report_df.join(step_df, _FILE_KEY, "left")
    folder_status_df = aggregate(
        status_after_df, ["folder"], {"folder_ok": "every(status = 'OK')"}
    )
    return salted_join(durable(report_df), folder_status_df, "folder", salt="file_name")


def _update_manifests(workspace: Workspace, inventory_df: DataFrame) -> DataFrame:
    entries_df = durable(checksums.upsert_checksums(inventory_df))
    write_manifests(workspace, entries_df)
    return entries_df


def _build_inventory(
    spark: SparkSession, data_dir: str, files: str | None, out_dir: str | None = None
) -> DataFrame:
    if files:
        inventory_df = build_folder_inventory(spark, files)
    else:
        inventory_df = checksums.build_inventory(
            read_table(spark, data_dir, "artifacts")
        )
    return (
        checksums.replace_manifests(
            inventory_df, read_manifests(Workspace(spark, out_dir))
        )
        if out_dir
        else inventory_df
    )
