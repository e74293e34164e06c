"""Small-file and directory operations on any file system that Spark is configured for."""

import json
import re
from typing import Any

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def subfolders_with(self, folder: str, marker: str) -> list[str]:
        """Return the sorted names of the immediate subdirectories that contain a file named ``marker``."""
        escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
        statuses = (
            self._system.globStatus(self._path(f"{escaped_folder}/*/{marker}")) or []
        )
        return sorted(status.getPath().getParent().getName() for status in statuses)

    def move(self, source: str, target: str) -> None:
        destination = self._path(target)
        if self._system.exists(destination):
            raise FileExistsError(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, folder: str) -> None:
        """Recursively delete a directory. Use only on directories that the caller has just created."""
        if self.exists(folder) and not self._system.delete(self._path(folder), True):
            raise OSError(f"could not delete {folder}")

    def remove_at_exit(self, folder: str) -> None:
        """Like `remove`, but deferred until the application exits."""
        self._system.deleteOnExit(self._path(folder))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._system.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        return json.loads(self.read_text(path))

    def write_json(self, path: str, content: Any) -> None:
        self.write_text(path, json.dumps(content) + "\n")

    def commit_json(self, path: str, content: Any) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        self.write_json(f"{path}.part", content)
        self.move(f"{path}.part", path)
