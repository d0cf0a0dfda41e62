"""Incrementally scan every version of every file for secrets, using a ledger to skip content already scanned."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from highwater.functions.sql import map_lookup, text, texts
from highwater.llm.secret_rules import RULES, SecretRule
from highwater.llm.tables import unpack_rows
from highwater.operators.joins import salted_join
from highwater.runtime import ScratchStorage, durable, create_small_df
from highwater.sources.files import HadoopFileSystem

_FINDINGS_SCHEMA = "array<struct<version: string, start: long, end: long>>"
_ENTRIES_SCHEMA = f"blob binary, versions array<string>, findings {_FINDINGS_SCHEMA}"


class ScanLedger:
    """Tracks which rule versions have run on which blobs, and their findings. Stores offsets, never the secrets.

    Each scan appends a directory of entries, which is committed only once its marker file is written, so an
    interrupted scan never leaves a blob incorrectly marked as clean. Without a `folder`, the ledger lasts
    only for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._spark = spark
        self._folder = folder and folder.rstrip("/")
        self._unsaved = create_small_df(spark, [], _ENTRIES_SCHEMA)

    def entries(self) -> DataFrame:
        """Return one row per scan of a `blob`, with the rule `versions` that ran and their `findings`."""
        names = (
            HadoopFileSystem(self._spark, self._folder).names_in(self._folder)
            if self._folder
            else []
        )
        scan_paths = [
            f"{self._folder}/{name.removesuffix('.done')}"
            for name in names
            if name.endswith(".done")
        ]
        return (
            self._spark.read.schema(_ENTRIES_SCHEMA).parquet(*scan_paths)
            if scan_paths
            else self._unsaved
        )

    def record(self, entries: DataFrame) -> None:
        if not self._folder:
            self._unsaved = self._unsaved.unionByName(durable(entries))
            return
        scan_path = f"{self._folder}/scan-{uuid4().hex}"
        entries.write.parquet(scan_path)
        HadoopFileSystem(self._spark, scan_path).write_text(f"{scan_path}.done", "")


def scan_history(
    history: DataFrame, ledger: ScanLedger, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Replace each row's `text` with its content hash `blob` (SHA-256) and its `findings`.

    `history` has one row per file version, identified by its other columns, such as path and commit.
    Each blob is scanned once regardless of how many rows contain it, and only with the rule versions
    not yet recorded for it in the ledger. Findings from rules no longer in `rules` are omitted.

    `findings` lists kind, start and end, sorted by start and then by position in `rules`. Null text is treated
    as the empty blob and has no findings. Duplicate rows get identical results. Other columns pass through,
    including nulls, unless their names collide with the two output columns.
    """
    versions_expr = texts(dict.fromkeys(rule.version for rule in rules))
    rows = history.select(
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("blob"),
        F.struct("*").dropFields("text").alias("row"),
        F.col("text").alias("text"),
    ).withColumn("place", F.xxhash64(F.col("row").cast("string")))
    blob_refs = durable(rows.drop("text"))
    with ScratchStorage() as scratch:
        unscanned = scratch.keep(
            _find_unscanned_blobs(blob_refs, ledger, versions_expr)
        )
        if not unscanned.isEmpty():
            # Join on `place` too and fetch each blob from one location, so its copies don't skew a single task.
            to_scan = (
                rows.drop("row")
                .join(unscanned, ["blob", "place"])
                .dropDuplicates(["blob", "place"])
            )
            ledger.record(
                to_scan.select(
                    "blob", "versions", _scan_column(rules).alias("findings")
                )
            )
    joined = salted_join(
        blob_refs,
        _get_current_findings(ledger, rules, versions_expr),
        "blob",
        "place",
        "left",
    )
    return unpack_rows(
        joined,
        {"blob": F.lower(F.hex("blob")), "findings": F.coalesce("findings", F.array())},
    )


def _find_unscanned_blobs(
    blob_refs: DataFrame, ledger: ScanLedger, versions_expr: str
) -> DataFrame:
    """Return the blobs that still need scanning, each with its missing rule `versions` and one `place` to read it from."""
    blobs = blob_refs.groupBy("blob").agg(F.min("place").alias("place"))
    scanned = (
        ledger.entries()
        .groupBy("blob")
        .agg(F.flatten(F.collect_set("versions")).alias("seen"))
    )
    missing_versions_expr = (
        f"array_except({versions_expr}, coalesce(seen, array())) AS versions"
    )
    return (
        blobs.join(scanned, "blob", "left")
        .selectExpr("blob", "place", missing_versions_expr)
        .where("size(versions) > 0")
    )


def _scan_column(rules: Sequence[SecretRule]) -> Column:
    rules_by_version = {rule.version: rule for rule in rules}
    arrow_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    def scan_text(content: str, versions: list[str]) -> list[tuple[str, int, int]]:
        return [
            (version, *span)
            for version in versions
            for span in rules_by_version[version].spans(content)
        ]

    def scan_batch(contents: pa.Array, version_lists: pa.Array) -> pa.Array:
        findings = [
            scan_text(content.as_py() or "", versions.as_py())
            for content, versions in zip(contents, version_lists)
        ]
        return pa.array(findings, arrow_type)

    return F.arrow_udf(scan_batch, _FINDINGS_SCHEMA)("text", "versions")


def _get_current_findings(
    ledger: ScanLedger, rules: Sequence[SecretRule], versions_expr: str
) -> DataFrame:
    """Return the sorted findings of the current rules for each blob that has any, deduplicated across repeated scans."""
    spans = ledger.entries().selectExpr("blob", "inline(findings)")
    ranked = spans.withColumn(
        "rank", F.expr(f"array_position({versions_expr}, version)")
    ).where("rank > 0")
    kind_expr = map_lookup(
        {rule.version: text(rule.kind) for rule in rules}, "span.version"
    )
    sorted_expr = "sort_array(collect_set(struct(start, rank, end, version)))"
    findings_expr = f"transform({sorted_expr}, span -> named_struct('kind', {kind_expr}, 'start', span.start, 'end', span.end))"
    return ranked.groupBy("blob").agg(F.expr(findings_expr).alias("findings"))
