"""Directory operations and a JSON commit log for any file system that Spark supports."""

import json
import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves identically on every node."""
        return self._files.makeQualified(self._location()).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or its entry ``name`` if given, exists."""
        return self._files.exists(self._location(name))

    def usage(self) -> tuple[int, int]:
        """Return the total size in bytes and the file count, including subdirectories."""
        summary = self._files.getContentSummary(self._location())
        return summary.getLength(), summary.getFileCount()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._location())

    def hidden_draft(self) -> "Folder":
        """Return a unique staging subdirectory, hidden from readers, to write and then rename."""
        return self / f"_{uuid.uuid4().hex}"

    def rename_to(self, target: "Folder") -> None:
        """Rename the directory to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(
            self._location(), target._location()
        ):
            raise FileExistsError(f"{target.path} was written by another job")

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location())
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_bytes(self, name: str) -> bytes:
        """Read a small file fully into memory."""
        stream = self._files.open(self._location(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Fails if ``name`` already exists."""
        temp_path = self._location(f"_{uuid.uuid4().hex}")
        target_path = self._location(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def _location(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _files(self):
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._location().getFileSystem(hadoop_conf)


class CommitLog:
    """JSON commits versioned consecutively from 1. The latest defines a table's current state.

    Data is written to a new directory first and becomes visible when a commit references it, so a
    job that fails before committing has no effect. Only one writer is supported at a time: a
    second writer that started from the same version fails.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._newest = 0, None

    def newest(self) -> tuple[int, dict | None]:
        """Return the latest version and its commit, or ``(0, None)`` if the log is empty.

        A stream adds a commit for every batch, so this uses exponential search instead of listing
        the directory.
        """
        latest = self._newest
        version, step = latest[0], 1
        while step:
            if self._folder.exists(_commit_file_name(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        if version > latest[0]:
            self._newest = latest = version, self.record(version)
        return latest

    def record(self, number: int) -> dict:
        """Read the commit at version ``number``."""
        return json.loads(self._folder.read_bytes(_commit_file_name(number)))

    def add(self, number: int, commit: dict) -> None:
        """Write ``commit`` as the next version. Fails if version ``number`` already exists."""
        self._folder.create_file(_commit_file_name(number), json.dumps(commit).encode())
        self._newest = number, commit


def _commit_file_name(number: int) -> str:
    return f"{number:012d}.json"
