"""Persistence of the train/test split between pipeline phases, as two CSV tables and two JSON parameter files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from highwater.domain import FACTORS, KEY, RISK_LEVELS, TARGET
from highwater.functions.sql import quoted, text
from highwater.operators.splitting import Split, require_model_columns
from highwater.runtime import durable, map_concurrently, spread
from highwater.sources.workspace import Workspace

SPLIT_PATHS = {"train": "splits/train.csv", "test": "splits/test.csv"}
MEDIANS_PATH = "splits/feature_medians.json"
CUT_POINTS_PATH = "splits/cut_points.json"

_COLUMN_TYPES = {"survey_id": "bigint", "stratum": "int", "split": "string"}
_COLUMN_TYPES |= dict.fromkeys([*FACTORS, TARGET], "double") | {"risk_level": "string"}


def write_split(workspace: Workspace, split: Split) -> None:
    workspace.write_all(
        {
            SPLIT_PATHS["train"]: split.train.drop("split"),
            SPLIT_PATHS["test"]: split.test.drop("split"),
        }
    )
    workspace.write_document(MEDIANS_PATH, split.medians)
    workspace.write_document(
        CUT_POINTS_PATH, {"cut_points": split.cuts, "levels": RISK_LEVELS}
    )


def has_split(workspace: Workspace) -> bool:
    return workspace.has_document(CUT_POINTS_PATH)


def read_subset(workspace: Workspace, subset: str) -> DataFrame:
    """Read the stored train or test set. Raise if it is missing, lacks a factor column or has a row-total column."""
    columns = workspace.read(SPLIT_PATHS[subset]).columns
    require_model_columns(columns)
    schema = ", ".join(
        f"{quoted(name)} {_COLUMN_TYPES.get(name, 'string')}" for name in columns
    )
    # No field contains a newline, so disable multiLine to keep large files splittable.
    df = workspace.read(SPLIT_PATHS[subset], schema, multiLine=False)
    return df.selectExpr(
        *(
            f"{text(subset)} AS split" if name == "split" else name
            for name in _COLUMN_TYPES
        )
    )


def materialize_subset(workspace: Workspace, subset: str) -> DataFrame:
    """Like `read_subset`, but materialized as Parquet so that multi-pass jobs parse the CSV only once."""
    parsed_df = durable(read_subset(workspace, subset))
    repartitioned_df = spread(parsed_df, KEY)
    return parsed_df if repartitioned_df is parsed_df else durable(repartitioned_df)


def read_split(workspace: Workspace) -> Split:
    train_df, test_df = map_concurrently(
        workspace.spark, lambda subset: read_subset(workspace, subset), SPLIT_PATHS
    )
    return Split(
        train_df.union(test_df),
        workspace.read_document(MEDIANS_PATH),
        read_cut_points(workspace),
    )


def read_cut_points(workspace: Workspace) -> list[float | None]:
    return workspace.read_document(CUT_POINTS_PATH)["cut_points"]
