"""Utilities for small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store; it does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which is independent of a node's default file system."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each non-hidden entry, keyed by name."""
        entries = self._files.listStatus(self._root) if self.exists() else []
        sizes = {entry.getPath().getName(): entry.getLen() for entry in entries}
        return {
            name: size
            for name, size in sizes.items()
            if not name.startswith(("_", "."))
        }

    def names(self) -> list[str]:
        return sorted(self.sizes())

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a new JSON file atomically by renaming a hidden temporary file."""
        target_path = self._hadoop_path(self._root, name)
        if self._files.exists(target_path):
            raise FileExistsError(f"{self.path}/{name} already exists")
        temp_path = self._hadoop_path(self._root, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    if Folder(spark, path).exists():
        raise FileExistsError(f"the output path {path} already exists")


def build_if_missing(
    spark: SparkSession, path: str, source_dir: str, build: Callable[[str], object]
) -> str:
    """Return the completed build directory under ``path``, calling ``build`` if there is none.

    Raises ``ValueError`` if the existing build used an input directory other than ``source_dir``.
    Each attempt uses its own subdirectory, so partial output is never read and cannot block a retry.
    """
    folder = Folder(spark, path)
    success_marker = "finished.json"
    source_dir = Folder(spark, source_dir).uri
    if success_marker not in folder.names():
        attempt_dir = f"attempt-{uuid.uuid4().hex}"
        build(f"{path}/{attempt_dir}")
        folder.write_json(
            success_marker, {"attempt": attempt_dir, "source": source_dir}
        )
    metadata = folder.read_json(success_marker)
    if metadata["source"] != source_dir:
        raise ValueError(
            f"{path} was built from {metadata['source']}, not from {source_dir}"
        )
    return f"{path}/{metadata['attempt']}"
