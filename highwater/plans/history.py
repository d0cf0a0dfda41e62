"""Incrementally merge delivered CSV files that pass validation into the survey history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highwater.domain import FACTORS, KEY, TARGET
from highwater.errors import HighwaterError
from highwater.functions.ratings import finite_or_null
from highwater.functions.sql import aggregate
from highwater.operators import deliveries
from highwater.operators.joins import salted_join
from highwater.operators.ordering import with_global_rank
from highwater.runtime import durable, map_concurrently
from highwater.sources.raw_files import read_input_lines
from highwater.sources.tables import read_table, get_table_path
from highwater.sources.workspace import Workspace

HISTORY_DIR = "history"
REJECTED_FILES_PATH = "deliveries/refused_files.parquet"
BAD_LINES_PATH = "deliveries/bad_lines.parquet"

_FILE_COLUMN = "file_name"
_LINEAGE_COLUMNS = [_FILE_COLUMN, "line_no"]
_MAX_ID = 2**63 - 1


def merge_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Validate each delivered CSV file, and merge the valid lines of accepted files into the survey history.

    A file is rejected for MISSING_FACTOR, a FORBIDDEN row total, or target leakage (LEAK). A redelivered
    file replaces its previous rows, even if it is now rejected. The history is initialised from the
    surveys, and `history_dir` returns a directory that other jobs can use as their `data_dir`.

    Returns each file's validation result, with row counts read back from the history.
    """
    workspace = Workspace(spark, out_dir)
    lines_df = read_input_lines(spark, data_dir, files)
    parsed_df, validation_df = map_concurrently(
        spark,
        lambda transform: durable(transform(lines_df)),
        [deliveries.typed_lines, deliveries.screen],
    )
    accepted_files_df = validation_df.filter("admitted").select(_FILE_COLUMN)
    incoming_df = salted_join(
        parsed_df.filter("status = 'OK'").drop("line", "status"),
        accepted_files_df,
        _FILE_COLUMN,
        salt="line_no",
    )
    history_df = _merge_into_history(
        workspace, data_dir, validation_df.select(_FILE_COLUMN), incoming_df
    )
    quarantine_dfs = {
        REJECTED_FILES_PATH: validation_df.filter("NOT admitted").drop("admitted"),
        BAD_LINES_PATH: parsed_df.filter("status != 'OK'").select(
            *_LINEAGE_COLUMNS, "status", "line"
        ),
    }
    for path, rejected_df in quarantine_dfs.items():
        existing_df = (
            _exclude_replaced_files(workspace.read(path), validation_df, "*")
            if workspace.find(path)
            else rejected_df.limit(0)
        )
        workspace.write(path, existing_df.unionByName(rejected_df))

    line_count_aggs = {
        "data_lines": "count(*)",
        "bad_lines": "count_if(status != 'OK')",
    }
    row_count_aggs = {
        "merged_rows": "count(*)",
        "labelled_rows": f"count({finite_or_null(TARGET)})",
    }
    merge_stats_df = aggregate(
        history_df,
        [_FILE_COLUMN],
        row_count_aggs | {"mean_target": f"avg({finite_or_null(TARGET)})"},
    )
    report_df = validation_df.join(
        aggregate(parsed_df, [_FILE_COLUMN], line_count_aggs), _FILE_COLUMN, "left"
    ).join(merge_stats_df, _FILE_COLUMN, "left")
    return report_df.fillna(0, [*line_count_aggs, *row_count_aggs]).selectExpr(
        "*", f"{history_df.count()}L AS history_rows"
    )


def history_dir(workspace: Workspace) -> str:
    """Return the directory holding the merged `surveys` table, where added rows have a `file_name` and `line_no`."""
    return workspace.require(HISTORY_DIR)


def _merge_into_history(
    workspace: Workspace,
    data_dir: str,
    delivered_files_df: DataFrame,
    incoming_df: DataFrame,
) -> DataFrame:
    spark = workspace.spark
    if workspace.find(HISTORY_DIR):
        existing_df = spark.read.parquet(
            get_table_path(history_dir(workspace), "surveys")
        )
    else:
        null_lineage_exprs = [
            f"string(NULL) AS {_FILE_COLUMN}",
            "bigint(NULL) AS line_no",
        ]
        existing_df = read_table(spark, data_dir, "surveys").selectExpr(
            "*", *null_lineage_exprs
        )
    last_id = existing_df.selectExpr(f"coalesce(max({KEY}), 0)").first()[0]
    ranked_df = with_global_rank(incoming_df, "place", _LINEAGE_COLUMNS)
    if last_id + ranked_df.count() > _MAX_ID:
        raise HighwaterError(
            "There are not enough unused survey ids above the largest one"
        )
    new_rows_df = ranked_df.selectExpr(
        f"{last_id}L + place AS {KEY}",
        "bigint(NULL) AS district_id",
        *FACTORS,
        TARGET,
        *_LINEAGE_COLUMNS,
    )
    retained_df = _exclude_replaced_files(
        existing_df.filter(f"{_FILE_COLUMN} IS NOT NULL"), delivered_files_df, KEY
    )
    with workspace.new_version(HISTORY_DIR) as version_dir:
        merged_df = (
            existing_df.filter(f"{_FILE_COLUMN} IS NULL")
            .unionByName(retained_df)
            .unionByName(new_rows_df)
        )
        merged_df.write.parquet(get_table_path(version_dir, "surveys"))
    return spark.read.parquet(get_table_path(version_dir, "surveys"))


def _exclude_replaced_files(df: DataFrame, files_df: DataFrame, salt: str) -> DataFrame:
    flagged_df = salted_join(
        df,
        files_df.selectExpr(_FILE_COLUMN, "true AS replaced"),
        _FILE_COLUMN,
        salt,
        "left",
    )
    return flagged_df.filter("replaced IS NULL").drop("replaced")
