"""Versioned storage for job outputs, read by users and downstream jobs."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from highwater.errors import MissingOutputError
from highwater.runtime import map_concurrently, get_shared_dir
from highwater.sources import formats
from highwater.sources.files import HadoopFileSystem

_VERSION_DIR_PATTERN = re.compile(r"v\d{6}")
_PUBLISHED = "_PUBLISHED"


class Workspace:
    """Named outputs under a root directory, which defaults to a new directory on shared storage.

    Overwriting a table writes to the next version directory, which readers switch to once it
    is committed. A failed rerun therefore leaves the last successful output in place, and
    concurrent readers are unaffected. Nothing is ever deleted; expiring old versions is left
    to the storage retention policy. Each output supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/")
            if root
            else f"{get_shared_dir(spark)}/highwater/{uuid4().hex}"
        )
        self.files = HadoopFileSystem(spark, self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @contextmanager
    def new_version(self, name: str) -> Iterator[str]:
        """Yield a new version directory for the output `name` and commit it if the block succeeds."""
        versions = self._versions(name)
        version_dir = (
            f"{self.path(name)}/v{int(versions[-1][1:]) + 1 if versions else 1:06d}"
        )
        yield version_dir
        self.files.write_text(f"{version_dir}/{_PUBLISHED}", "")

    def find(self, name: str) -> str | None:
        """Return the latest committed version directory of the output `name`, or None if there is none."""
        version_dirs = (
            f"{self.path(name)}/{version}" for version in reversed(self._versions(name))
        )
        return next(
            (
                path
                for path in version_dirs
                if self.files.exists(f"{path}/{_PUBLISHED}")
            ),
            None,
        )

    def require(self, name: str) -> str:
        version_dir = self.find(name)
        if version_dir is None:
            raise MissingOutputError(f"{self.path(name)} has not been written")
        return version_dir

    def write(self, name: str, df: DataFrame) -> None:
        """Write a new version of a table in the format inferred from the extension of `name`."""
        with self.new_version(name) as version_dir:
            formats.create_writer(df, name).save(version_dir)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        if version_dir := self.find(name):
            formats.create_writer(df, name).mode("append").save(version_dir)
        else:
            self.write(name, df)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def read(
        self, name: str, schema: str | StructType | None = None, **options: object
    ) -> DataFrame:
        return formats.create_reader(self.spark, name).load(
            self.require(name), schema=schema, **options
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back, so that downstream actions do not recompute it."""
        self.write(name, df)
        return self.read(name, df.schema)

    def write_document(self, name: str, document: object) -> None:
        """Write fitted parameters or a short report as a single JSON file, replacing NaN and infinity with null."""
        sanitized = json.loads(json.dumps(document), parse_constant=lambda _: None)
        self.files.write_text(self.path(name), json.dumps(sanitized, indent=2))

    def has_document(self, name: str) -> bool:
        return self.files.exists(self.path(name))

    def read_document(self, name: str):
        if not self.has_document(name):
            raise MissingOutputError(f"{self.path(name)} has not been written")
        return json.loads(self.files.read_text(self.path(name)))

    def _versions(self, name: str) -> list[str]:
        return [
            entry
            for entry in self.files.names_in(self.path(name))
            if _VERSION_DIR_PATTERN.fullmatch(entry)
        ]
