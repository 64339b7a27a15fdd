"""Manage small control files on any file system that Spark can write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Maximum number of files to sample when estimating input size.
MAX_SAMPLED_FILES = 64


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API, so local paths, HDFS and object stores all work."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def url(self, name: str) -> str:
        """Return the fully qualified ``child`` path, for consumers that resolve relative paths differently."""
        return self._fs.makeQualified(self._locate(name)).toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def matching(self, pattern: str) -> Iterator[str]:
        """Yield the relative paths that match the glob ``pattern``, in descending order."""
        matches = self._fs.globStatus(self._locate(pattern)) or []
        for index in reversed(range(len(matches))):
            parts = matches[index].getPath().toString().split("/")
            yield "/".join(parts[-1 - pattern.count("/") :])

    def last(self, pattern: str, child_pattern: str | None = None) -> str | None:
        """Return the last path in sort order that matches ``pattern``, or None.

        If ``child_pattern`` is given, return its last match in the last matching folder that contains one.
        """
        for match in self.matching(pattern):
            if found := (
                self.last(f"{match}/{child_pattern}") if child_pattern else match
            ):
                return found
        return None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.tmp")
        target_path = self._locate(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(self.child(name))

    def remove(self, name: str) -> bool:
        """Delete a file or folder recursively and return whether it succeeded."""
        return self._fs.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._hadoop_path(self.child(name))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's input files without executing it."""
    files = sorted(df.inputFiles())
    sampled_files = [
        unquote(file).rpartition("/")
        for file in files[:: len(files) // MAX_SAMPLED_FILES + 1]
    ]
    sampled_bytes = sum(
        HadoopFolder(df.sparkSession, folder).size(name)
        for folder, _, name in sampled_files
    )
    return sampled_bytes * len(files) // max(len(sampled_files), 1)
