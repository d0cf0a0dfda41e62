"""Small-file I/O and directory listings on any file system that Spark supports."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._digests = getattr(
            spark._jvm, "org.apache.commons.codec.digest.DigestUtils"
        )
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        return self._system.getFileStatus(self._path(path)).getLen()

    def stamp(self, path: str) -> str | None:
        """Return a fingerprint of a file's modification time and size, or None for a directory."""
        status = self._system.getFileStatus(self._path(path))
        return (
            f"{status.getModificationTime()}-{status.getLen()}"
            if status.isFile()
            else None
        )

    def remove_on_exit(self, temp_dir: str) -> None:
        """Mark a temporary directory created by this application for deletion on exit."""
        self._system.deleteOnExit(self._path(temp_dir))

    def remove(self, temp_dir: str) -> None:
        """Recursively delete a temporary directory created by this application."""
        self._system.cancelDeleteOnExit(self._path(temp_dir))
        self._system.delete(self._path(temp_dir), True)

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        )

    def files_below(self, directory: str) -> list[str]:
        """Recursively list relative file paths, including the empty and hidden files that Spark skips.

        Only the local file system's `.crc` sidecar files are excluded.
        """
        fs = (
            self._system.getRawFileSystem()
            if self._system.getUri().getScheme() == "file"
            else self._system
        )
        entries = {
            entry.getPath().getName(): entry.isDirectory()
            for entry in fs.listStatus(self._path(directory))
        }
        crc_files = {
            f".{name}.crc"
            for name, is_dir in entries.items()
            if not is_dir and fs != self._system
        }
        paths = []
        for name, is_dir in sorted(entries.items()):
            if is_dir:
                paths += [
                    f"{name}/{subpath}"
                    for subpath in self.files_below(f"{directory}/{name}")
                ]
            elif name not in crc_files:
                paths.append(name)
        return paths

    def sha256(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return self._digests.sha256Hex(stream)
        finally:
            stream.close()

    def write_text(self, path: str, content: str) -> None:
        stream = self._system.create(self._path(path), True)
        try:
            stream.write(content.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
