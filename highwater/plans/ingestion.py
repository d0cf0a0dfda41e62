"""Jobs that ingest, validate and export data.

Deliveries are read from the `csv_lines` table or, if `files` is set, from the CSV files in that directory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from highwater.domain import FACTORS, MAX_RATING, MIN_RATING, TARGET
from highwater.functions.ratings import finite_or_null
from highwater.functions.sql import text, with_columns
from highwater.operators import deliveries, drift
from highwater.operators.profiling import count_invalid_values
from highwater.runtime import durable, map_concurrently
from highwater.sources.raw_files import read_input_lines
from highwater.sources.tables import read_table
from highwater.sources.workspace import Workspace

FACTOR_TABLE_PATH = "ingested/factors.parquet"
LINE_QUARANTINE_PATH = "ingested/quarantine.parquet"
EXPORT_TARGETS = ("scenarios.csv", "scenarios.json", "scenarios.bin")


def ingest_factor_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load the delivered CSV files into a single typed factor table, and quarantine invalid lines.

    Returns every data line with its status: MALFORMED, NOT_NUMERIC or OK. Factors are resolved by
    name from each file's header. If the header does not name the target, the last column is used.
    """
    parsed_df = durable(
        deliveries.typed_lines(read_input_lines(spark, data_dir, files))
    )
    valid_df = parsed_df.filter("status = 'OK'").drop("line", "status")
    rejected_df = parsed_df.filter("status != 'OK'").select(
        "file_name", "line_no", "status", "line"
    )
    Workspace(spark, out_dir).write_all(
        {FACTOR_TABLE_PATH: valid_df, LINE_QUARANTINE_PATH: rejected_df}
    )
    return parsed_df.drop("line")


def csv_schema_check(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Validate each delivered file's columns against the expected schema, and report which are numeric.

    `status` is OK, MISSING, FORBIDDEN (a row total) or UNKNOWN. Values in well-formed lines are
    counted as `numbers`, `gaps` (missing) or `texts` (non-numeric).
    """
    return deliveries.schema_report(read_input_lines(spark, data_dir, files))


def csv_proxy_columns(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Detect target leakage in the delivered columns, regardless of column name.

    `leaks` is true if a column's absolute correlation with the target in the same file is at least 0.85.
    """
    return deliveries.proxy_leakage_report(read_input_lines(spark, data_dir, files))


def delivery_drift(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Check deliveries for drift from the surveys before merging, on all shared numeric columns including the target."""
    surveys_df = read_table(spark, data_dir, "surveys")
    delivered_df = deliveries.typed_lines(
        read_input_lines(spark, data_dir, files)
    ).filter("status = 'OK'")
    columns = drift.shared_numeric_columns(surveys_df, delivered_df)
    report_df = drift.ks_test(
        drift.union_reference_and_live(surveys_df, delivered_df, columns), columns
    )
    return report_df.withColumnsRenamed(
        {"factor": "column_name", "n_live": "n_delivered"}
    )


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN, infinite and out-of-range values per column of the surveys and the live inputs.

    Rows are not deduplicated before counting. A column is `complete` if it has no missing values.
    """
    rating_ranges = dict.fromkeys(FACTORS, (MIN_RATING, MAX_RATING))
    ranges_by_table = {
        "surveys": rating_ranges | {TARGET: (0.0, 1.0)},
        "live_inputs": rating_ranges,
    }
    audit_dfs = (
        count_invalid_values(read_table(spark, data_dir, table), ranges).selectExpr(
            f"{text(table)} AS table_name", "*"
        )
        for table, ranges in ranges_by_table.items()
    )
    return reduce(DataFrame.union, audit_dfs)


def export_by_extension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the scenarios as CSV, JSON and Parquet, and return the rows read back from each `target`.

    Missing factors become null. All other values round-trip exactly, including quotes and line breaks in titles.
    """
    workspace = Workspace(spark, out_dir)
    scenarios_df = with_columns(
        read_table(spark, data_dir, "scenarios"),
        {factor: finite_or_null(factor) for factor in FACTORS},
    )

    def export(target: str) -> DataFrame:
        return workspace.publish(f"exports/{target}", scenarios_df).selectExpr(
            f"{text(target)} AS target", "*"
        )

    return reduce(DataFrame.union, map_concurrently(spark, export, EXPORT_TARGETS))
