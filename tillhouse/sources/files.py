"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop ``FileSystem`` for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def without_scheme(self, path: str) -> str:
        return self._path(path).toUri().getPath()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, path: str) -> list[str]:
        """Return a directory's sorted, non-hidden entry names, or ``[]`` if it does not exist."""
        if not self.exists(path):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(path))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def size(self, path: str) -> int:
        return self._system.getContentSummary(self._path(path)).getLength()

    def signature(self, path: str) -> list[int]:
        """Return the file count, size in bytes and modification time, for change detection."""
        summary = self._system.getContentSummary(self._path(path))
        mtime = self._system.getFileStatus(self._path(path)).getModificationTime()
        return [summary.getFileCount(), summary.getLength(), mtime]

    def read_json(self, path: str) -> Any:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, path: str, content: Any) -> None:
        """Create a JSON file atomically; raise ``FileExistsError`` if a conflict is detected."""
        parent_dir = path.rpartition("/")[0]
        temp_path = self._path(f"{parent_dir}/.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} was written by another run")

    def remove_on_exit(self, path: str) -> None:
        """Register a directory written by this application for deletion on exit."""
        self._system.deleteOnExit(self._path(path))

    def remove_early(self, path: str) -> None:
        """Delete a directory now if it is registered for deletion on exit; otherwise do nothing."""
        if self._system.cancelDeleteOnExit(self._path(path)):
            self._system.delete(self._path(path), True)
