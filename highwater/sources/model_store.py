"""Persistence for fitted models, with checksum verification on load.

A model is saved as JSON metadata describing its stages, with tables and MLlib models in
subdirectories next to it. Nothing is pickled. A single manifest lists the SHA-256 of every saved file.
"""

from __future__ import annotations

import dataclasses
import importlib
import json
import pkgutil
import re
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.util import DefaultParamsReader, MLWritable
from pyspark.sql import DataFrame, SparkSession

from highwater import ml
from highwater.errors import HighwaterError, IntegrityError, MissingOutputError
from highwater.ml.stage import Stage
from highwater.operators.checksums import MANIFEST_FILE
from highwater.runtime import run_concurrently, map_concurrently
from highwater.sources.workspace import Workspace

MODELS_DIR = "models"
MODEL_METADATA_FILE = "model.json"

_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)[._]")


def save_models(workspace: Workspace, models: Mapping[str, Transformer]) -> None:
    """Save each model by name, superseding any earlier version, and merge its checksums into the manifest."""

    def save_model(name: str) -> dict[str, str | None]:
        with workspace.new_version(f"{MODELS_DIR}/{name}") as model_dir:
            pending_writes = []
            metadata = _serialize(
                workspace.spark, models[name], model_dir, pending_writes
            )
            workspace.files.write_text(
                f"{model_dir}/{MODEL_METADATA_FILE}", json.dumps(metadata, indent=1)
            )
            run_concurrently(workspace.spark, *pending_writes)
        return _hashes(workspace, model_dir)

    manifest = _read_model_manifest(workspace) or {}
    for checksums in map_concurrently(workspace.spark, save_model, models):
        manifest |= checksums
    workspace.write_document(f"{MODELS_DIR}/{MANIFEST_FILE}", manifest)


def can_store(model: Transformer) -> bool:
    """Return whether every stage of a fitted model is a `Stage` or has an MLlib writer."""
    if isinstance(model, PipelineModel):
        return all(map(can_store, model.stages))
    if isinstance(model, Stage):
        return all(
            can_store(value)
            for value in vars(model).values()
            if isinstance(value, Transformer)
        )
    return isinstance(model, MLWritable)


def load_model(workspace: Workspace, name: str) -> Transformer:
    """Load a saved model. Raise `IntegrityError` if any of its files is modified, missing or not in the manifest."""
    model_dir = workspace.require(f"{MODELS_DIR}/{name}")
    manifest = _read_model_manifest(workspace)
    if manifest is None:
        raise IntegrityError(f"There is no readable manifest for {model_dir}")
    expected = {
        file: digest
        for file, digest in manifest.items()
        if file.startswith(_get_manifest_prefix(workspace, model_dir))
    }
    actual = _hashes(workspace, model_dir)
    mismatches = {
        "absent": sorted(expected.keys() - actual.keys()),
        "unlisted": sorted(actual.keys() - expected.keys()),
        "altered": sorted(
            file
            for file in expected.keys() & actual.keys()
            if expected[file] != actual[file]
        ),
    }
    if any(mismatches.values()):
        raise IntegrityError(
            "; ".join(
                f"{kind}: {', '.join(files)}"
                for kind, files in mismatches.items()
                if files
            )
        )
    return _deserialize(
        workspace.spark,
        json.loads(workspace.files.read_text(f"{model_dir}/{MODEL_METADATA_FILE}")),
        model_dir,
    )


def _read_model_manifest(workspace: Workspace) -> dict[str, str] | None:
    try:
        manifest = workspace.read_document(f"{MODELS_DIR}/{MANIFEST_FILE}")
    except (MissingOutputError, ValueError):
        return None
    return manifest if isinstance(manifest, dict) else None


def _get_manifest_prefix(workspace: Workspace, model_dir: str) -> str:
    return model_dir.removeprefix(f"{workspace.path(MODELS_DIR)}/") + "/"


def _hashes(workspace: Workspace, model_dir: str) -> dict[str, str | None]:
    """Hash a model's files on the executors, and those Spark skips on the driver. Unreadable files map to None."""
    files_df = workspace.spark.read.format("binaryFile").load(
        model_dir, recursiveFileLookup=True, ignoreCorruptFiles=True
    )
    prefix = _get_manifest_prefix(workspace, model_dir)
    checksums = {}
    digest_rows = files_df.selectExpr("path", "sha2(content, 256)").collect()
    digests = {path.rpartition(f"/{prefix}")[2]: digest for path, digest in digest_rows}
    for name in workspace.files.files_below(model_dir):
        path = f"{model_dir}/{name}"
        skipped_by_spark = name not in digests and (
            _HIDDEN_PATH_PATTERN.search(name) or not workspace.files.size(path)
        )
        checksums[prefix + name] = (
            workspace.files.sha256(path) if skipped_by_spark else digests.get(name)
        )
    return checksums


def _resolve_stage_class(name: str) -> type[Stage]:
    """Look up a stage class by name. A user-defined stage's module must already be imported."""
    for module in pkgutil.iter_modules(ml.__path__, f"{ml.__name__}."):
        importlib.import_module(module.name)
    if name not in Stage.known:
        raise HighwaterError(
            f"Import the module that defines the stage {name} before loading this model"
        )
    return Stage.known[name]


def _serialize(
    spark: SparkSession,
    value: object,
    model_dir: str,
    pending_writes: list[Callable[[], None]],
) -> object:
    """Convert a value to JSON-serializable form, queuing parts that need a subdirectory in `pending_writes`."""

    def serialize_item(item: object) -> object:
        return _serialize(spark, item, model_dir, pending_writes)

    def defer_write(type_tag: str, write_fn: Callable[[str], None]) -> dict:
        part = f"part{len(pending_writes)}"
        pending_writes.append(lambda: write_fn(f"{model_dir}/{part}"))
        return {"@": type_tag, "part": part}

    match value:
        case Stage():
            fields = {
                field.name: getattr(value, field.name)
                for field in dataclasses.fields(value)
            }
            return {
                "@": "stage",
                "class": type(value).__name__,
                "fields": serialize_item(fields),
            }
        case PipelineModel():
            return {"@": "chain", "stages": serialize_item(value.stages)}
        case MLWritable():
            return defer_write("mllib", value.save)
        case DataFrame():
            return defer_write("table", value.write.parquet)
        case pa.Table():
            return defer_write("arrow", spark.createDataFrame(value).write.parquet)
        case Mapping():
            return {key: serialize_item(item) for key, item in value.items()}
        case list() | tuple():
            return [serialize_item(item) for item in value]
    return value


def _deserialize(spark: SparkSession, metadata: object, model_dir: str):
    def deserialize_item(item: object):
        return _deserialize(spark, item, model_dir)

    match metadata:
        case {"@": "stage", "class": name, "fields": fields}:
            return _resolve_stage_class(name)(**deserialize_item(fields))
        case {"@": "chain", "stages": stages}:
            return PipelineModel(deserialize_item(stages))
        case {"@": "mllib", "part": part}:
            return DefaultParamsReader.loadParamsInstance(f"{model_dir}/{part}", spark)
        case {"@": "table", "part": part}:
            return spark.read.parquet(f"{model_dir}/{part}")
        case {"@": "arrow", "part": part}:
            return spark.read.parquet(f"{model_dir}/{part}").toArrow()
        case dict():
            return {key: deserialize_item(item) for key, item in metadata.items()}
        case [dict(), *_]:
            return map_concurrently(spark, deserialize_item, metadata)
        case list():
            return [deserialize_item(item) for item in metadata]
    return metadata
