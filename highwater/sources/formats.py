"""Readers and writers selected by file extension and configured for lossless round trips."""

from __future__ import annotations

from pathlib import PurePosixPath
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

_TEXT_FORMATS = {".csv": "csv", ".json": "json"}
_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}
_FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        **_TIMESTAMP_OPTIONS,
    },
    "json": {"ignoreNullFields": False, **_TIMESTAMP_OPTIONS},
    "parquet": {},
}


def infer_format(name: str) -> str:
    """Infer CSV or JSON Lines from the file extension, defaulting to Parquet."""
    return _TEXT_FORMATS.get(PurePosixPath(name).suffix.lower(), "parquet")


def create_writer(df: DataFrame, name: str) -> DataFrameWriter:
    file_format = infer_format(name)
    return df.write.format(file_format).options(**_FORMAT_OPTIONS[file_format])


def create_reader(spark: SparkSession, name: str) -> DataFrameReader:
    file_format = infer_format(name)
    reader = spark.read.format(file_format).options(**_FORMAT_OPTIONS[file_format])
    # Use a nullValue that never matches the data, so an empty field is read as null and "" as an empty string.
    return (
        reader.options(multiLine=True, nullValue=uuid4().hex)
        if file_format == "csv"
        else reader
    )
