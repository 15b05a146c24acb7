"""Versioned Parquet tables with atomic commits.

Plain Parquet has no ``MERGE``, and overwriting a folder deletes the old rows before the new ones
exist. Every write therefore goes to a new folder, and a commit log record then lists the folders
that make up the table. Nothing is ever deleted: readers keep the snapshot they opened, and a
retention job may remove the folders listed by :meth:`VersionedTable.unused_folders`.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeline.operators.joins import KEY_FILTER_BITS, estimate_size_bytes, split_by_keys
from lakeline.operators.ranges import build_range_filter
from lakeline.sources.folders import Folder, CommitLog
from lakeline.sources.layouts import widen_schema

# Key filtering avoids shuffling most of a table, but the extra pass only pays off above this size.
LARGE_BYTES = 256 * 2**20

# It also only pays off while the deltas are at most this fraction of the base folder's size.
BATCH_SHARE = 0.5


class Version(NamedTuple):
    """A table snapshot. ``batch`` is the ID of the last micro-batch it includes.

    ``note`` holds job metadata committed with the rows, such as source offsets.
    """

    number: int
    folders: tuple[str, ...]
    schema: StructType
    batch: int | None
    note: Mapping[str, object]

    @classmethod
    def of(cls, number: int, record: dict | None) -> "Version":
        """Build a version from a commit log record."""
        if record is None:
            return cls(0, (), StructType(), None, {})
        schema = StructType.fromJson(record["schema"])
        note = record.get("note", {})
        return cls(number, tuple(record["folders"]), schema, record["batch"], note)

    def includes(self, batch: int | None) -> bool:
        """Return whether a micro-batch is already committed; false for non-streaming writes."""
        return batch is not None and self.batch is not None and batch <= self.batch


class StagedWrite(NamedTuple):
    """Rows that are written but not yet committed, with the ``totals`` observed while writing."""

    folder: str
    schema: StructType
    totals: dict[str, int]


class VersionedTable:
    """A table that is overwritten atomically. ``options`` are passed to the Parquet writer."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.options = options or {}
        self._journal = CommitLog(self.folder / "_journal")
        self._published = CommitLog(self.folder / "_published")

    def version(self) -> Version:
        """Return the current version. Its number is 0 until the first commit."""
        return Version.of(*self._journal.newest())

    @property
    def note(self) -> Mapping[str, object]:
        """The current version's metadata. Each entry persists until a commit overwrites it."""
        return self.version().note

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version().number > 0

    def has_batch(self, batch: int) -> bool:
        """Return whether a micro-batch is committed. Spark may replay one after a restart."""
        return self.version().includes(batch)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(self.version(), schema=schema)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        version = self._written_version()
        return self._scan(version.folders, version.schema)

    def stage(
        self, rows: DataFrame, totals: Mapping[str, Column] | None = None
    ) -> StagedWrite:
        """Write ``rows`` without committing them, and sum the integer expressions in ``totals``.

        The sums are computed by the write tasks, whose results Spark counts exactly once even if
        executors are lost. No second scan is needed.
        """
        return self._stage(rows, self.version().number + 1, totals)

    def read_draft(self, staged: StagedWrite) -> DataFrame:
        """Read the rows of a staged write."""
        return self._scan([staged.folder], staged.schema)

    def replace(
        self, rows: DataFrame | StagedWrite, batch: int | None = None, **note: object
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        version = self.version()
        if not version.includes(batch):
            staged = rows if isinstance(rows, StagedWrite) else self.stage(rows)
            folders = (staged.folder,)
            self._commit(
                version, folders=folders, schema=staged.schema, batch=batch, note=note
            )

    def annotate(self, **note: object) -> None:
        """Commit metadata entries without changing the rows."""
        self._commit(self._written_version(), note=note)

    def unused_folders(self) -> list[str]:
        """List the folders of old versions and uncommitted writes, except those still published."""
        referenced = {*self.version().folders, *self.published().folders}
        return [
            (self.folder / name).path
            for name in self.folder.names()
            if name not in referenced
        ]

    def published(self) -> Version:
        """Return the last published version. Its number is 0 if there is none."""
        number = (self._published.newest()[1] or {}).get("version", 0)
        return Version.of(number, self._journal.record(number) if number else None)

    def mark_published(self, version: Version) -> None:
        """Record ``version`` as the published version."""
        number, record = self._published.newest()
        if record != {"version": version.number}:
            self._published.add(number + 1, {"version": version.number})

    def _written_version(self) -> Version:
        version = self.version()
        if version.number == 0:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        return version

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = [f"{self.folder.path}/{name}" for name in folders]
        return self.spark.read.schema(schema).parquet(*paths)

    def _stage(
        self, rows: DataFrame, revision: int, totals: Mapping[str, Column] | None = None
    ) -> StagedWrite:
        rows = self._arranged(rows)
        folder = self._new_folder(revision)
        if not totals:
            self._write(rows, folder)
            return StagedWrite(folder, rows.schema, {})
        observation = Observation()
        sums = [F.sum(expr).alias(name) for name, expr in totals.items()]
        self._write(rows.observe(observation, *sums), folder)
        return StagedWrite(
            folder,
            rows.schema,
            {name: total or 0 for name, total in observation.get.items()},
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return rows

    def _new_folder(self, revision: int) -> str:
        return f"data-{uuid.uuid4().hex}.{revision}"

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.write.options(**self.options).parquet(f"{self.folder.path}/{folder}")

    def _commit(
        self,
        previous: Version,
        batch: int | None = None,
        note: Mapping | None = None,
        **updates,
    ) -> Version:
        version = previous._replace(
            number=previous.number + 1,
            batch=previous.batch if batch is None else batch,
            note={**previous.note, **(note or {})},
            **updates,
        )
        record = version._asdict() | {"schema": version.schema.jsonValue()}
        self._journal.add(version.number, record)
        return version


class MergeTable(VersionedTable):
    """A merge-on-read table, where each merge writes only the incoming batch.

    ``combine`` reduces rows by ``keys``, for example to the latest row or a sum. It must preserve
    the input columns and be associative: combining partial results must equal combining all rows
    at once. A merge stores the combined batch as a delta folder. Reads combine the deltas with the
    first, large folder (the base), and the folders are compacted periodically.

    With ``sorted_by_key``, every folder is sorted by the keys. The last key must be an integer and
    the others must have low cardinality. This costs a shuffle per write, but lets
    :meth:`candidates` read only the key ranges that a batch touches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        max_folders: int = 16,
        sorted_by_key: bool = False,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.combine = combine
        self.max_folders = max_folders
        self.sorted_by_key = sorted_by_key

    def merge(self, rows: DataFrame, batch: int | None = None, **note: object) -> None:
        """Merge ``rows``, adding new columns (null in older rows) and widening types as needed."""
        self.merge_combined(self.combine(rows), batch, **note)

    def merge_combined(
        self,
        combined: DataFrame | StagedWrite,
        batch: int | None = None,
        **note: object,
    ) -> None:
        """Like :meth:`merge`, for already reduced rows that ``combine`` would not change."""
        if self.has_batch(batch):
            return
        # Compact before writing, so the last folder always holds only the latest batch.
        if len(self.version().folders) >= self.max_folders:
            self.compact()
        version = self.version()
        schema = widen_schema(version.schema, combined.schema)
        staged = combined if isinstance(combined, StagedWrite) else self.stage(combined)
        folders = (*version.folders, staged.folder)
        self._commit(version, folders=folders, schema=schema, batch=batch, note=note)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.combined()

    def combined(self) -> DataFrame:
        """Read the base and delta folders and combine their rows by key."""
        version = self._written_version()
        base_df = self._scan(version.folders[:1], version.schema)
        if len(version.folders) <= 1:
            return base_df
        delta_df = self._scan(version.folders[1:], version.schema)
        is_small_delta = estimate_size_bytes(
            delta_df
        ) <= BATCH_SHARE * estimate_size_bytes(base_df)
        if not (is_large(base_df) and is_small_delta and _fits_key_filter(delta_df)):
            return self.combine(base_df.unionByName(delta_df)).select(
                version.schema.names
            )
        # A few deltas leave most of a large table unchanged, so those rows can skip the shuffle.
        candidate_df, unchanged_df = split_by_keys(base_df, delta_df, self.keys)
        return unchanged_df.unionByName(
            self.combine(candidate_df.unionByName(delta_df))
        )

    def stored(self) -> DataFrame:
        """Read the rows of all folders without combining them."""
        version = self._written_version()
        return self._scan(version.folders, version.schema)

    def newest_batch(self) -> DataFrame:
        """Read the rows written by the last merge. Only valid until :meth:`compact` is called."""
        version = self._written_version()
        return self._scan(version.folders[-1:], version.schema)

    def candidates(self, batch: DataFrame) -> DataFrame:
        """Return a superset of the stored, uncombined rows that match the keys in ``batch``.

        If the batch's keys are spread across a large table, the whole table is still scanned, but
        not shuffled.
        """
        stored_df = self.stored()
        if not is_large(stored_df):
            return stored_df
        if self.sorted_by_key:
            stored_df = stored_df.filter(
                build_range_filter(batch, self.keys[-1], self.keys[:-1])
            )
        return (
            split_by_keys(stored_df, batch, self.keys)[0]
            if _fits_key_filter(batch)
            else stored_df
        )

    def compact(self) -> None:
        """Compact the deltas into one, or into the base once they reach a quarter of its size."""
        version = self._written_version()
        if len(version.folders) <= 1:
            return
        base_df = self._scan(version.folders[:1], version.schema)
        delta_df = self._scan(version.folders[1:], version.schema)
        if 4 * estimate_size_bytes(delta_df) < estimate_size_bytes(base_df):
            retained_folders = version.folders[:1]
            compacted_df = self.combine(delta_df)
        else:
            retained_folders = ()
            compacted_df = self.combined()
        staged = self._stage(compacted_df, revision_of(version.folders[-1]))
        self._commit(version, folders=(*retained_folders, staged.folder))

    def _arranged(self, rows: DataFrame) -> DataFrame:
        if self.sorted_by_key:
            return rows.repartitionByRange(*self.keys).sortWithinPartitions(*self.keys)
        return rows


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given ``schema``."""
    return spark.range(0).select(
        [F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


def revision_of(folder: str) -> int:
    """Return the number of the version that added the latest rows in ``folder``."""
    return int(folder.partition(".")[2] or 0)


def is_large(df: DataFrame) -> bool:
    """Return whether ``df`` is large enough that pruning it justifies an extra pass over a batch."""
    return estimate_size_bytes(df) > LARGE_BYTES


def _fits_key_filter(df: DataFrame) -> bool:
    """Return whether a key filter built from ``df`` would have at most half its bits set."""
    return 2 * df.count() <= KEY_FILTER_BITS
