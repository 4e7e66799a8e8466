"""Basic file operations for any Hadoop-compatible file system."""

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wraps the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size of a file or folder in bytes."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def first_sizes(self, path: str, max_files: int) -> list[int]:
        """Return the sizes of up to ``max_files`` files at or under a path, without listing the rest."""
        file_iterator = self._fs.listFiles(self._path(path), True)
        sizes = []
        while len(sizes) < max_files and file_iterator.hasNext():
            sizes.append(file_iterator.next().getLen())
        return sizes

    def names(self, folder: str, prefix: str = "") -> list[str]:
        """Return the sorted names of the folder entries that start with ``prefix``."""
        entry_names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in entry_names if name.startswith(prefix))

    def read_json(self, path: str) -> Any:
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, value: Any) -> None:
        """Write a value to a new JSON file. Fails if the file already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def publish(self, staging_path: str, target_path: str) -> None:
        """Rename a fully written file or folder to its final path, which must not already exist."""
        if self.exists(target_path) or not self._fs.rename(
            self._path(staging_path), self._path(target_path)
        ):
            raise FileExistsError(f"another writer got to {target_path} first")


class ManagedFolder:
    """A temporary folder created by this process. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
        file_system = HadoopFileSystem(spark, parent)
        self._fs, self._location = file_system._fs, file_system._path(self.path)
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately instead of on application exit."""
        self._fs.delete(self._location, True)
        self._fs.cancelDeleteOnExit(self._location)
