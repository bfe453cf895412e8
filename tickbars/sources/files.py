"""File utilities built on the Hadoop FileSystem API to support any path Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for listing, moving and checking paths on the file system containing ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI (with scheme and authority) for non-Spark readers."""
        return self._system.makeQualified(self._path(path)).toUri().toString()

    def parent(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).getParent().toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def new_path(self, parent: str, prefix: str) -> str:
        """Generate a unique folder path and register it so that :meth:`discard` can delete it."""
        path = f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}"
        self._own.add(path)
        return path

    def discard(self, path: str) -> None:
        """Delete a path only if this client generated or published it or its direct parent."""
        if path in self._own or path.rpartition("/")[0] in self._own:
            self._system.delete(self._path(path), True)
            self._own.discard(path)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = self.new_path(parent, prefix)
        self.make_folder(folder)
        self._system.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def working_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a uniquely named folder that is deleted when the context exits."""
        folder = self.make_temporary_folder(parent, prefix)
        try:
            yield folder
        finally:
            self.discard(folder)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)
        self._own.add(path)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail before any work is done if one of a job's outputs exists already."""
    for path in paths:
        if FileSystemClient(spark, path).exists(path):
            raise FileExistsError(f"The output {path} exists already")
