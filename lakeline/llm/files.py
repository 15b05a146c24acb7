"""Binary file I/O for Spark tasks, on any shared file system that Arrow supports."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from lakeline.sources.folders import Folder

# Maps Hadoop URI schemes to their Arrow equivalents, where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def create_output_folder(spark: SparkSession, path: str) -> Folder:
    """Create the output folder. Raises ``FileExistsError`` if it exists and is not empty."""
    folder = Folder(spark, Folder(spark, path).qualified())
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder


def open_file(path: str) -> pa.NativeFile:
    """Open the file at a fully qualified Hadoop path for random-access reads."""
    file_system, resolved_path = _resolve_filesystem(path)
    return file_system.open_input_file(resolved_path)


@contextmanager
def whole_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so it becomes visible only once complete.

    Each attempt writes to its own hidden temporary file, then moves it into place. A retried task
    overwrites the earlier attempt's output, so retries do not create duplicates.
    """
    file_system, resolved_path = _resolve_filesystem(path)
    temp_path = posixpath.join(posixpath.dirname(resolved_path), f"_{uuid.uuid4().hex}")
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, resolved_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
