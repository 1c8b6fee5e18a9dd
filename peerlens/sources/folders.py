"""Folder listing, moves and metadata files on any file system that Spark can write to."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed using the session's Hadoop configuration. It never deletes files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = path
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _below(self, name: str):
        return self._to_path(f"{self._root}/{name}")

    def names(self, subfolder: str) -> Iterator[str]:
        """Lazily yield the entry names of a subfolder, in descending order."""
        if self.has(subfolder):
            # Unlike a plain listing, glob results are sorted.
            entries = self._files.globStatus(self._below(f"{subfolder}/*"))
            yield from (entry.getPath().getName() for entry in reversed(entries))

    def has(self, name: str) -> bool:
        """Return whether an entry exists under the folder."""
        return self._files.exists(self._below(name))

    def move(self, name: str, new_name: str) -> None:
        """Move an entry within the folder. An existing target is never overwritten."""
        target = self._below(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._below(name), target
        ):
            raise OSError(f"can't move {name} to {new_name} in {self._root}")

    def write_note(self, name: str, text: str = "") -> None:
        """Create a small text file. An existing file is never overwritten."""
        with closing(self._files.create(self._below(name), False)) as stream:
            stream.write(bytearray(text.encode()))

    def read_note(self, name: str) -> str:
        """Return the contents of a small text file."""
        with closing(self._files.open(self._below(name))) as stream:
            return bytes(stream.readAllBytes()).decode()
