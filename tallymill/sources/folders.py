"""File operations missing from the DataFrame API, for any file system Spark supports."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._new_path(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        target_path = self._new_path(self._path, name)
        temp_path = self._new_path(self._path, f"_{uuid4().hex}")
        with closing(self._files.create(temp_path)) as stream:
            stream.write(text.encode())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())


class TemporaryFolder(Folder):
    """A new, randomly named directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/temporary-{uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
