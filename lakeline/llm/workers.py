"""Run this package's Python code in Spark tasks on slices of bounded size.

Spark reuses Python workers across operators, so memory retained by one operator is unavailable to
the next. Each worker therefore holds only one operator's cache at a time, and returns freed memory
to the OS after each slice.
"""

import gc
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache, wraps
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Target number of input bytes per slice. Working memory is a small multiple of this.
SLICE_BYTES = 4 << 20

# Number of rows per batch when building batches from individual rows.
BATCH_ROWS = 4096

PACKAGE_DIR = Path(__file__).resolve().parents[1]

Batches = Iterable[pa.RecordBatch]

_worker_cache: dict[tuple, object] = {}


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str | pa.Schema
) -> DataFrame:
    """Apply ``function`` with ``df.mapInArrow``, making this package importable on executors."""
    ship_package(df.sparkSession)

    def apply(batches: Batches) -> Batches:
        yield from function(batches)
        release_memory()

    return df.mapInArrow(
        apply, schema if isinstance(schema, str) else from_arrow_schema(schema)
    )


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of ``batches`` as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert row tuples to record batches with the given ``schema``."""
    for chunk in batched(rows, BATCH_ROWS):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema)


def map_values(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``function`` to slices of a string or array column."""
    ship_package(spark)

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(values[start:end])
                for start, end in _iter_slices_with_cleanup(values)
            ]
        )

    return F.arrow_udf(apply, result_type)


def slice_batches(batches: Batches, column: str) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding about ``SLICE_BYTES`` of ``column``, or one oversized row."""
    for batch in batches:
        for start, end in _iter_slices_with_cleanup(batch[column]):
            yield batch[start:end]


def slice_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Return consecutive row ranges, grouping rows that start in the same ``SLICE_BYTES`` block."""
    if pa.types.is_list(values.type):
        sizes = pc.list_value_length(values).fill_null(0).to_numpy() * np.int64(4)
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    return pairwise([0, *boundaries.tolist(), len(values)])


def kept_between_tasks[T](make: Callable[..., T]) -> Callable[..., T]:
    """Memoise ``make`` in a single-entry, per-worker cache shared by all decorated functions."""

    @wraps(make)
    def wrapper(*args: object) -> T:
        key = (make, *args)
        if key not in _worker_cache:
            _worker_cache.clear()
            gc.collect()
            release_memory()
            _worker_cache[key] = make(*args)
        return _worker_cache[key]

    return wrapper


def release_memory() -> None:
    """Return freed memory to the OS, since both the Arrow and C library allocators retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@cache
def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    if not PACKAGE_DIR.is_dir():
        return  # The package was imported from an archive that Spark has already distributed.
    # Write the archive under the SparkFiles root so it shares the lifetime of Spark's served files.
    path = Path(
        SparkFiles.getRootDirectory(),
        "packages",
        f"{PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip",
    )
    path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(
        path, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(PACKAGE_DIR.rglob("*.py")):
            archive.write(source, source.relative_to(PACKAGE_DIR.parent))
    spark.sparkContext.addPyFile(str(path))


def _iter_slices_with_cleanup(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Yield the ranges from :func:`slice_bounds`, releasing freed memory after each slice."""
    for bounds in slice_bounds(values):
        yield bounds
        release_memory()
