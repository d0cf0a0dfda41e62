"""Corpus table readers and helpers for joining per-document results back to the input rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highwater.runtime import spread
from highwater.sources.tables import get_table_path


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ID and text of every document."""
    return spread(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def document_key() -> Column:
    """Return a non-null `document` key column that sorts by ID, with null IDs last.

    The key includes a hash of the text to distinguish documents with null or duplicate IDs.
    Rows with the same ID and text are treated as one document.
    """
    fields = [
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("content"),
    ]
    return F.struct(*fields).alias("document")


def pack_rows(df: DataFrame, *keys: Column) -> DataFrame:
    """Select `keys` and nest all input columns in a `row` struct to avoid name collisions with intermediate columns."""
    return df.select(*keys, F.struct("*").alias("row"))


def unpack_rows(
    df: DataFrame, result_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the `row` struct and add `result_columns`, replacing any columns with the same name."""
    field_names = df.schema["row"].dataType.names
    return df.select(
        *merge_columns(
            {name: F.col("row")[name] for name in field_names}, result_columns or {}
        )
    )


def merge_columns(
    columns: Mapping[str, Column], result_columns: Mapping[str, Column]
) -> Sequence[Column]:
    """Merge `result_columns` into `columns`, case-insensitively as Spark does. Result names must be lowercase."""
    normalised = {
        name.lower() if name.lower() in result_columns else name: column
        for name, column in columns.items()
    }
    return [
        column.alias(name)
        for name, column in (normalised | dict(result_columns)).items()
    ]
