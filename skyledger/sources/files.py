"""File and folder operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class FileStore:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_folders: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        return self._system.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted non-hidden entry names, or an empty list if it doesn't exist."""
        return sorted(self._visible_names(folder))

    def any_name(self, folder: str) -> str | None:
        """Return one non-hidden entry name without fetching the rest, or None if there are none."""
        return next(self._visible_names(folder), None)

    def _visible_names(self, folder: str) -> Iterator[str]:
        entries = (
            self._system.listStatus(self._path(folder)) if self.exists(folder) else ()
        )
        entry_names = (entry.getPath().getName() for entry in entries)
        return (name for name in entry_names if not name.startswith(("_", ".")))

    def make_folder(self, folder: str) -> None:
        if not self._system.mkdirs(self._path(folder)):
            raise OSError(f"could not create {folder}")

    def touch(self, path: str) -> None:
        self._system.createNewFile(self._path(path))

    def write(self, path: str, data: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._system.create(self._path(path), False)) as file:
            file.write(data)

    def move(self, source: str, target: str) -> None:
        """Move ``source`` with a single rename, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(target.rpartition("/")[0])
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")
        if source in self._own_folders:
            self._own_folders ^= {source, target}

    def new_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder in ``parent`` and return its path."""
        folder = f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._own_folders.add(folder)
        return folder

    def remove_if_own(self, folder: str) -> None:
        """Delete a folder only if this instance created it with ``new_folder``."""
        if folder in self._own_folders:
            self._own_folders.remove(folder)
            self._system.delete(self._path(folder), True)

    def session_folder(self, parent: str, prefix: str) -> str:
        """Create a folder in ``parent`` that is deleted when the application exits."""
        folder = self.new_folder(parent, prefix)
        self._system.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def work_folder(self, parent: str) -> Iterator[str]:
        """Yield a temporary folder in ``parent`` that is deleted on success and kept on failure."""
        folder = self.new_folder(parent, "")
        yield folder
        self.remove_if_own(folder)
