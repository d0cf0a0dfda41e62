"""Tests for workspaces, artifact files, checksum manifests, the model registry and model persistence."""

import hashlib
import json
from datetime import datetime
from pathlib import Path
from urllib.parse import urlsplit

import pandas as pd
import pytest

from highwater.errors import IntegrityError, MissingOutputError
from highwater.ml.transforms import MedianImputerModel
from highwater.operators import checksums
from highwater.plans import integrity
from highwater.runtime import ScratchStorage, durable, get_shared_dir, create_small_df
from highwater.sources.manifests import MANIFESTS_DIR, read_manifests, write_manifests
from highwater.sources.model_store import load_model, save_models
from highwater.sources.registry import get_active_version, upsert_entries
from tests import samples
from tests.support import assert_same_rows, collect_by_key, to_sorted_pandas

# Simulated tampering with a saved model's directory, keyed by the expected error pattern.
TAMPERING_CASES = {
    "altered": lambda model_dir: (model_dir / "model.json").write_text("{}"),
    "absent": lambda model_dir: (model_dir / "model.json").unlink(),
    "unlisted": lambda model_dir: (model_dir / "extra.bin").write_text("extra"),
    "unlisted.*_extra": lambda model_dir: (model_dir / "_extra").write_text("extra"),
    "unlisted.*extra.crc": lambda model_dir: (model_dir / ".extra.crc").write_text(
        "extra"
    ),
    "unlisted.*empty": lambda model_dir: (model_dir / "empty").touch(),
}


def test_failed_write_preserves_last_committed_version(spark, workspace):
    with pytest.raises(MissingOutputError):
        workspace.read("numbers.parquet")
    workspace.write("numbers.parquet", spark.range(3))
    with pytest.raises(InterruptedError), workspace.new_version(
        "numbers.parquet"
    ) as version_dir:
        spark.range(99).write.parquet(version_dir)
        raise InterruptedError
    assert workspace.read("numbers.parquet").count() == 3
    assert workspace.publish("numbers.parquet", spark.range(5)).count() == 5


def test_intermediate_tables_are_written_to_shared_dir(spark):
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in durable(spark.range(3)).inputFiles()
    )


def test_scratch_tables_preserve_bucketing_and_are_deleted_on_exit(spark, capsys):
    with ScratchStorage() as scratch:
        bucketed_df = scratch.keep(
            spark.range(100).selectExpr("id % 7 AS key"), bucket_by="key"
        )
        bucketed_df.groupBy("key").count().explain()
        paths = [Path(urlsplit(uri).path) for uri in bucketed_df.inputFiles()]
        assert bucketed_df.count() == 100 and all(path.exists() for path in paths)
    assert "Exchange" not in capsys.readouterr().out
    assert not any(path.exists() for path in paths)


def write_artifacts(root: Path, rows: list[dict]) -> str:
    for row in rows:
        (root / row["folder"]).mkdir(exist_ok=True, parents=True)
        (root / row["folder"] / row["file_name"]).write_bytes(row["content"])
    return str(root)


def test_verification_matches_for_files_on_disk_and_artifacts_table(
    spark, tables, tmp_path
):
    edge_case_files = {"empty.bin": b"", "_meta": b"1", ".x": b"2", "data.gz": b"3"}
    manifest = json.dumps(
        {
            name: hashlib.sha256(content).hexdigest()
            for name, content in edge_case_files.items()
        }
    )
    rows = samples.default_rows()["artifacts"] + [
        {"folder": "_deep/.run 100%", "file_name": name, "content": content}
        for name, content in (
            edge_case_files | {checksums.MANIFEST_FILE: manifest.encode()}
        ).items()
    ]
    data_dir = tables(artifacts=rows)
    result_df = integrity.verify_artifacts(
        spark, data_dir, files=write_artifacts(tmp_path, rows)
    )
    assert_same_rows(
        result_df.toArrow(), integrity.verify_artifacts(spark, data_dir).toArrow()
    )
    assert result_df.where(
        "startswith(folder, '_deep') AND status = 'OK'"
    ).count() == len(edge_case_files)


def test_manifest_update_is_idempotent_and_later_changes_fail_verification(
    spark, awkward, workspace, tmp_path
):
    artifacts_dir = write_artifacts(
        tmp_path / "files", samples.default_rows()["artifacts"]
    )
    integrity.update_checksum_manifests(spark, awkward, workspace.root, artifacts_dir)
    rerun_df = integrity.update_checksum_manifests(
        spark, awkward, workspace.root, artifacts_dir
    )
    assert set(to_sorted_pandas(rerun_df).change) == {"UNCHANGED", "KEPT"}
    Path(artifacts_dir, "bare", "a.bin").write_bytes(b"altered")
    failed_df = integrity.verify_artifacts(
        spark, awkward, workspace.root, artifacts_dir
    ).where("status != 'OK'")
    assert dict(failed_df.select("file_name", "status").collect()) == {
        "a.bin": "MISMATCH",
        "lost.bin": "FILE_MISSING",
    }


def test_large_manifest_is_written_as_single_json_object(spark, workspace):
    entries_df = spark.range(10_001).selectExpr(
        "'run' AS folder", "concat('\"', id) AS file_name", "string(id) AS sha256"
    )
    write_manifests(workspace, entries_df)
    (part_file,) = Path(workspace.require(MANIFESTS_DIR)).glob("files/*/part-*")
    assert json.loads(part_file.read_text()) == {f'"{i}': str(i) for i in range(10_001)}


def test_many_manifests_are_packed_into_few_files_and_round_trip(spark, workspace):
    path_exprs = [
        r"concat('run\n\n', id DIV 3) AS folder",
        r"concat('\n\n', id % 3) AS file_name",
    ]
    write_manifests(
        workspace, spark.range(45_000).selectExpr(*path_exprs, "string(id) AS sha256")
    )
    assert len(list(Path(workspace.require(MANIFESTS_DIR)).glob("files/*/part-*"))) == 3
    assert {
        folder: json.loads(manifest)
        for folder, manifest in read_manifests(workspace).collect()
    } == {
        f"run\n\n{run}": {f"\n\n{file}": str(3 * run + file) for file in range(3)}
        for run in range(15_000)
    }


def test_reads_legacy_file_per_folder_manifest_layout(spark, workspace):
    with workspace.new_version(MANIFESTS_DIR) as version_dir:
        workspace.files.write_text(
            f"{version_dir}/files/of=run-1f/part-0.txt", '{\n "a":"b"\n}\n'
        )
        create_small_df(
            spark, [("run", "run-1f")], "folder string, of string"
        ).write.parquet(f"{version_dir}/index")
    assert [
        (row.folder, json.loads(row.manifest))
        for row in read_manifests(workspace).collect()
    ] == [("run", {"a": "b"})]


def test_registry_upsert_preserves_other_entries_and_fields(spark, workspace):
    assert get_active_version(workspace) == "unknown"
    entries = [("9", datetime(2024, 1, 1)), ("10", datetime(2024, 2, 1))]
    upsert_entries(
        workspace,
        create_small_df(
            spark, entries, "model_version string, trained_at timestamp_ntz"
        ),
    )
    for score in (0.5, 0.7):
        registry_df = upsert_entries(
            workspace,
            create_small_df(
                spark, [("9", score)], "model_version string, score double"
            ),
        )
    assert sorted(
        map(tuple, collect_by_key(registry_df, "model_version").values())
    ) == [(*entries[1], None), (*entries[0], 0.7)]
    assert get_active_version(workspace) == "10"


@pytest.mark.parametrize("problem", TAMPERING_CASES)
def test_rejects_tampered_model_without_affecting_others(workspace, problem):
    save_models(
        workspace,
        {
            "first": MedianImputerModel({"x": 1.0}),
            "second": MedianImputerModel({"x": 2.0}),
        },
    )
    save_models(workspace, {"second": MedianImputerModel({"x": 3.0})})
    assert load_model(workspace, "first").values == {"x": 1.0}
    TAMPERING_CASES[problem](Path(workspace.require("models/first")))
    with pytest.raises(IntegrityError, match=problem):
        load_model(workspace, "first")
    assert load_model(workspace, "second").values == {"x": 3.0}
