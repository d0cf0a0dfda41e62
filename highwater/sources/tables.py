"""Input table schemas, and readers for the base views that most jobs use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highwater.domain import FACTORS, TARGET
from highwater.functions.levels import to_risk_level
from highwater.functions.ratings import all_in_range, is_present
from highwater.operators.copies import drop_exact_duplicates
from highwater.runtime import set_default_codegen_limit, spread

PROFILE_SCHEMA = ", ".join(f"{factor} double" for factor in FACTORS)

SCHEMAS = {
    "surveys": f"survey_id bigint, district_id bigint, {PROFILE_SCHEMA}, {TARGET} double",
    "live_inputs": (
        f"request_id bigint, district_id bigint, observed_at timestamp_ntz, received_at timestamp_ntz, {PROFILE_SCHEMA}"
    ),
    "outcomes": f"request_id bigint, reported_at timestamp_ntz, {TARGET} double",
    "districts": (
        f"district_id bigint, district_name string, {PROFILE_SCHEMA}, population bigint, property_value double, "
        "flood_frequency double, vulnerability double, mitigation double, discount_rate double, "
        "horizon_years int, system_cost double, high_override double, planned array<string>"
    ),
    "scenarios": f"scenario_id bigint, district_id bigint, title string, {PROFILE_SCHEMA}",
    "interventions": "intervention string, feature string, delta double",
    "model_registry": (
        "model_version string, trained_at timestamp_ntz, model_name string, training_samples bigint, "
        "bias_low double, bias_medium double, bias_high double"
    ),
    "model_terms": (
        "model_version string, feature string, cap_low double, cap_high double, centre double, spread double, "
        "weight_low double, weight_medium double, weight_high double"
    ),
    "csv_lines": "file_name string, line_no bigint, line string",
    "api_calls": "call_id bigint, called_at timestamp_ntz, endpoint string, body string",
    "service_log": "log_file string, line_no bigint, line string",
    "artifacts": "folder string, file_name string, content binary",
}

# Event time of a request: when its ratings were observed, falling back to when it was first received.
REQUEST_TIME = "coalesce(observed_at, received_at)"


def get_table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *repartition_by: str
) -> DataFrame:
    """Read an input table. Jobs with expensive per-row work can pass a unique key to repartition small inputs by."""
    set_default_codegen_limit(spark)
    df = spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))
    return spread(df, *repartition_by) if repartition_by else df


def read_labelled_surveys(
    spark: SparkSession, data_dir: str, *repartition_by: str
) -> DataFrame:
    """Read the surveys that have a target value, adding its risk level as `level`."""
    surveys_df = read_table(spark, data_dir, "surveys", *repartition_by)
    return surveys_df.filter(is_present(TARGET)).selectExpr(
        "*", f"{to_risk_level()} AS level"
    )


def deduplicate_requests(df: DataFrame) -> DataFrame:
    """Drop redelivered requests. They are exact duplicates, so this is safe to apply after a projection or filter."""
    return drop_exact_duplicates(df, ["request_id"])


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all live requests, deduplicated by `request_id`."""
    return deduplicate_requests(read_table(spark, data_dir, "live_inputs"))


def read_valid_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live inputs that are valid for scoring, without deduplicating them."""
    return read_table(spark, data_dir, "live_inputs").filter(all_in_range())


def read_valid_districts(
    spark: SparkSession, data_dir: str, *repartition_by: str
) -> DataFrame:
    """Read the districts whose baseline profile is valid for scoring."""
    return read_table(spark, data_dir, "districts", *repartition_by).filter(
        all_in_range()
    )
