"""File operations that DataFrame writers lack, for any file system that Spark supports."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Supports create and rename, never delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory."""
        return self._files.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._files.isFile(self._path)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self._files.mkdirs(self._path):
            raise OSError(f"cannot create {self.uri}")

    def has(self, pattern: str) -> bool:
        """Return whether any entry matches the glob ``pattern``."""
        return self.count(pattern) > 0

    def count(self, pattern: str) -> int:
        """Count the entries that match the glob ``pattern``."""
        return len(self._matches(pattern))

    def values(self, key: str) -> list[str]:
        """Return the sorted values of the entries named ``<key>=<value>``."""
        entries = (status.getPath().getName() for status in self._matches(f"{key}=*"))
        return [entry.partition("=")[2] for entry in entries]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching the glob ``pattern``, if any."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.create(self._entry(name)).close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. This is atomic on file systems where Spark's own checkpoints are."""
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"cannot rename {name} to {new_name} in {self.uri}")

    def _entry(self, name: str):
        return self._new_path(self._path, name)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._entry(pattern)) or []
