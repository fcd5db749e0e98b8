"""Small-file operations on any storage available through the session's Hadoop configuration."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileSystem:
    """Wraps the Hadoop file system of a root path via Py4J, since PySpark has no API for it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(self._settings)

    def uri(self, path: str) -> str:
        """Return the fully qualified URI. Unqualified paths refer to the default file system."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def glob(self, pattern: str) -> list[str]:
        matches = self._system.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in matches]

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last path matching a glob pattern, or None."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, content: str) -> bool:
        """Create a file atomically with a non-overwriting rename. Return False if it exists."""
        target = self._path(path)
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        try:
            context.rename(
                temp_path,
                target,
                self._gateway.new_array(self._hadoop.Options.Rename, 0),
            )
        except Py4JJavaError:
            if not self._system.exists(target):
                raise
            return False
        return True

    def delete(self, path: str) -> None:
        """Recursively delete a directory created by this application."""
        self._system.delete(self._path(path), True)

    def delete_on_exit(self, path: str) -> None:
        """Mark a directory created by this application for deletion on exit."""
        self._system.deleteOnExit(self._path(path))


def resolve_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to the equivalent Arrow file system URI."""
    return FileSystem(spark, str(path)).uri(str(path)).replace("s3a://", "s3://", 1)
