"""Access to the input registry of pretrained models and their terms, and to the workspace copy that jobs update."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from highwater.errors import MissingOutputError, SettingsError
from highwater.ml.stored import StoredModel, parse_models
from highwater.runtime import collect_settings, create_small_df
from highwater.settings import DEFAULT_SETTINGS, Settings
from highwater.sources.model_store import load_model
from highwater.sources.tables import read_table
from highwater.sources.workspace import Workspace

REGISTRY_TABLE = "registry.parquet"
UNKNOWN_VERSION = "unknown"

# Model store name of the model that a training run registers.
FINAL_MODEL = "final"

# Extra fields for locally trained models: their name in the model store and whether they were promoted.
_LOCAL_FIELDS_SCHEMA = "stored_as string, promoted boolean"


def read_stored_models(spark: SparkSession, data_dir: str) -> list[StoredModel]:
    """Return the pretrained models, ordered from oldest to latest."""
    return parse_models(
        read_table(spark, data_dir, "model_registry"),
        read_table(spark, data_dir, "model_terms"),
    )


def load_serving_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> tuple[Transformer, str]:
    """Return the serving model and its version, verifying checksums if it was trained locally.

    Defaults to the latest pretrained model unless `settings.model_dir` points to a workspace with its own registry.
    """
    if not settings.model_dir:
        if settings.model_name:
            raise SettingsError("A model_name needs the model_dir that holds it")
        model = read_stored_models(spark, data_dir)[-1]
        return model, model.version
    workspace = Workspace(spark, settings.model_dir)
    if settings.model_name:
        return load_model(workspace, settings.model_name), settings.model_name
    entry = get_active_entry(workspace)
    if entry and entry.stored_as:
        return load_model(workspace, entry.stored_as), entry.model_version
    for model in read_stored_models(spark, data_dir) if entry else ():
        if model.version == entry.model_version:
            return model, model.version
    raise MissingOutputError(f"{workspace.root} has no model in use")


def load_current_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> Transformer:
    return load_serving_model(spark, data_dir, settings)[0]


def upsert_entries(workspace: Workspace, entries_df: DataFrame) -> DataFrame:
    """Upsert entries into the workspace registry by `model_version`. Missing or null fields keep their values."""
    if workspace.find(REGISTRY_TABLE):
        existing_df = workspace.read(REGISTRY_TABLE)
        value_cols = [
            name
            for name in dict.fromkeys(existing_df.columns + entries_df.columns)
            if name != "model_version"
        ]
        merged_cols = [
            F.coalesce(
                *(df[name] for df in (entries_df, existing_df) if name in df.columns)
            )
            for name in value_cols
        ]
        entries_df = existing_df.join(entries_df, "model_version", "full").select(
            "model_version", *merged_cols
        )
        entries_df = entries_df.toDF("model_version", *value_cols)
    return workspace.publish(REGISTRY_TABLE, entries_df.coalesce(1))


def read_registry_entries(workspace: Workspace) -> list[Row]:
    if not workspace.find(REGISTRY_TABLE):
        return []
    local_fields_df = create_small_df(workspace.spark, [], _LOCAL_FIELDS_SCHEMA)
    return collect_settings(
        workspace.read(REGISTRY_TABLE).unionByName(
            local_fields_df, allowMissingColumns=True
        )
    )


def get_active_entry(workspace: Workspace) -> Row | None:
    """Return the latest promoted entry, or else the latest pretrained one. Ties go to the highest version."""
    eligible = (
        entry
        for entry in read_registry_entries(workspace)
        if entry.promoted is not False
    )
    return max(
        eligible,
        key=lambda entry: (bool(entry.promoted), entry.trained_at, entry.model_version),
        default=None,
    )


def get_final_model_entry(workspace: Workspace) -> Row | None:
    """Return the entry of the latest run that trained and saved all candidate models in this workspace."""
    entries = (
        entry
        for entry in read_registry_entries(workspace)
        if entry.stored_as == FINAL_MODEL
    )
    return max(entries, key=lambda entry: entry.trained_at, default=None)


def get_active_version(workspace: Workspace) -> str:
    """Return the active model version in the workspace registry, or "unknown" if there is none."""
    entry = get_active_entry(workspace)
    return entry.model_version if entry else UNKNOWN_VERSION
