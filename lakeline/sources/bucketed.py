"""Merge tables stored as native bucketed, sorted Spark catalog tables and published as SQL views.

Each folder of a table is one partition, and a key hashes to the same bucket in every folder.
Spark uses this to merge folders, look up keys and join tables with equal bucket counts without
shuffling stored rows, regardless of batch size.

Folder names encode their bucket count, so a growing table can be rebucketed while readers
continue to use the published folders.
"""

import hashlib
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeline.operators.joins import estimate_size_bytes
from lakeline.operators.ranges import build_range_filter
from lakeline.sources import catalog
from lakeline.sources.catalog import identifier, quote_identifiers, quote_literal
from lakeline.sources.versioned import MergeTable, Version, is_large, revision_of

# Target bucket size for a new table.
BUCKET_BYTES = 128 * 2**20

# A table needs more buckets once they grow to this multiple of the target size.
BUCKET_GROWTH_FACTOR = 4

PARTITION = "folder_id"

# Builds the reader-facing view SQL from a subquery of the stored rows and its column names.
ViewBuilder = Callable[[str, Sequence[str]], str]


def every_row(stored: str, columns: Sequence[str]) -> str:
    """Build a pass-through view query for a table that is only ever overwritten."""
    return f"SELECT {quote_identifiers(columns)} FROM {stored}"


def latest_rows_view(keys: Sequence[str], order_by: Sequence[str]) -> ViewBuilder:
    """Return a view builder that deduplicates on ``keys``, keeping the latest row by ``order_by``."""
    order_clause = ", ".join(f"{identifier(name)} DESC NULLS LAST" for name in order_by)
    rank_expr = f"row_number() OVER (PARTITION BY {quote_identifiers(keys)} ORDER BY {order_clause})"

    def build_view(stored: str, columns: Sequence[str]) -> str:
        ranked_sql = f"(SELECT *, {rank_expr} AS _rank FROM {stored})"
        return f"SELECT {quote_identifiers(columns)} FROM {ranked_sql} WHERE _rank = 1"

    return build_view


class BucketedTable(MergeTable):
    """A :class:`MergeTable` that is bucketed and sorted by its ``keys``, if it has any.

    The first write sets the bucket count from ``buckets``, which is either a number or another
    table to match. If omitted, the count is estimated from the size of that write, bounded by the
    cluster's core count and ``spark.sql.shuffle.partitions``. Only :meth:`rebucket` changes it.

    The catalog entry is created lazily in the current database, so the table also works with a
    non-persistent catalog. Each layout has its own entry, which keeps older views valid.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        view: ViewBuilder = every_row,
        buckets: "int | BucketedTable | None" = None,
    ):
        super().__init__(spark, path, keys, combine)
        self.view = view
        self._buckets = buckets
        self._database = spark.catalog.currentDatabase()
        self._registered: dict[str, set[str]] = defaultdict(set)
        self._declaring = threading.Lock()

    @property
    def buckets(self) -> int | None:
        """The bucket count, or ``None`` if it has not been determined yet."""
        if folders := self.version().folders:
            return _parse_bucket_count(folders[0])
        return (
            self._buckets.buckets
            if isinstance(self._buckets, BucketedTable)
            else self._buckets
        )

    def stored_bytes(self) -> int:
        """Return the total size in bytes of the current version's files."""
        folders = (self.folder / name for name in self.version().folders)
        return sum(folder.usage()[0] for folder in folders if folder.exists())

    def rebucket(self, buckets: int) -> None:
        """Rewrite the table as one folder with ``buckets`` buckets, unless the count is unchanged.

        This requires one shuffle. Like compaction, it changes neither the rows nor the revision.
        """
        version = self._written_version()
        if self.keys and buckets != self.buckets:
            folder = _new_partition_dir_name(buckets, self.revision())
            self._write(self.combined().repartition(buckets, *self.keys), folder)
            self._commit(version, folders=(folder,))

    def read(self) -> DataFrame:
        """Read the current version through the table's view."""
        return self._shown(self._written_version())

    def read_published(self) -> DataFrame:
        """Read the last published version through the table's view."""
        if (version := self.published()).number == 0:
            raise FileNotFoundError(f"{self.folder.path} has not been published")
        return self._shown(version)

    def combined(self) -> DataFrame:
        """Merge the stored rows into one row per key, using a single scan and no shuffle."""
        return self._combined(self.stored())

    def of_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return :meth:`combined` for the keys in ``keys_df``. The last key column must be an integer.

        Only the lookup keys are shuffled, and each bucket probes its own hash table. The files
        are sorted, so on large tables a range filter skips wide gaps between the keys.
        """
        lookup_df = keys_df.select(self.keys).distinct()
        stored_df = self.stored()
        if is_large(stored_df):
            stored_df = stored_df.filter(build_range_filter(lookup_df, self.keys[-1]))
        lookup_df = lookup_df.repartition(self.buckets, *self.keys).hint("shuffle_hash")
        return self._combined(stored_df.join(lookup_df, self.keys, "left_semi"))

    def revision(self) -> int:
        """Return the revision, which starts at 0 and increases on writes but not on compaction."""
        return max(map(revision_of, self.version().folders), default=0)

    def written_since(self, revision: int) -> DataFrame:
        """Return all unmerged rows written after ``revision``, possibly along with older rows."""
        return self._scan(self._folders_since(revision), self._written_version().schema)

    def combined_since(self, revision: int) -> DataFrame:
        """Merge :meth:`written_since` to one row per key. Earlier writes may still take precedence."""
        rows = self.written_since(revision)
        return self._combined(rows) if self._folders_since(revision)[1:] else rows

    def stored_sql(
        self, folders: Sequence[str], schema: StructType, ids_expr: str = ""
    ) -> str:
        """Build a subquery over ``folders``, or over the partition IDs in the SQL array ``ids_expr``."""
        ids = _ids(folders) or "NULL"
        predicate = (
            f"array_contains({ids_expr}, {PARTITION})"
            if ids_expr
            else f"{PARTITION} IN ({ids})"
        )
        buckets = _parse_bucket_count(folders[0]) if folders else self.buckets
        table_name = self._declared(schema, buckets, folders)
        return f"(SELECT {quote_identifiers(schema.names)} FROM {table_name} WHERE {predicate})"

    def view_sql(
        self, folders: Collection[str], schema: StructType, ids_expr: str
    ) -> str:
        """Build the view query over :meth:`stored_sql`, with one UNION ALL branch per bucket count."""
        by_bucket_count = defaultdict(list)
        for folder in sorted(folders):
            by_bucket_count[_parse_bucket_count(folder)].append(folder)
        branches = (
            self.stored_sql(group, schema, ids_expr)
            for group in by_bucket_count.values() or [()]
        )
        return " UNION ALL ".join(
            self.view(subquery, schema.names) for subquery in branches
        )

    def _folders_since(self, revision: int) -> list[str]:
        return [
            folder
            for folder in self.version().folders
            if revision_of(folder) > revision
        ]

    def _shown(self, version: Version) -> DataFrame:
        subquery = self.stored_sql(version.folders, version.schema)
        return self.spark.sql(self.view(subquery, version.schema.names))

    def _combined(self, rows: DataFrame) -> DataFrame:
        version = self.version()
        return (self.combine(rows) if version.folders[1:] else rows).select(
            version.schema.names
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.sql(self.stored_sql(folders, schema))

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Repartition to one task per bucket, so that a write adds one file to each bucket."""
        if not self.keys:
            return rows
        stored_schema = self.version().schema
        if stored_schema and any(
            stored_schema[key].dataType != rows.schema[key].dataType
            for key in self.keys
        ):
            raise TypeError(
                f"the keys of the bucketed {self.folder.path} cannot change type"
            )
        self._buckets = self.buckets or _estimate_bucket_count(rows)
        return rows.repartition(self._buckets, *self.keys)

    def _new_folder(self, revision: int) -> str:
        return _new_partition_dir_name(self.buckets if self.keys else 0, revision)

    def _write(self, rows: DataFrame, folder: str) -> None:
        table_name = self._declared(rows.schema, _parse_bucket_count(folder), ())
        insert_sql = f"INSERT INTO {table_name} {_partition_clause(folder)} SELECT * FROM {{rows}}"
        rows.sparkSession.sql(insert_sql, rows=rows)
        self._registered[table_name].add(folder)

    def _commit(self, base_version: Version, **changes: object) -> Version:
        if len(set(map(_parse_bucket_count, changes.get("folders", ())))) > 1:
            raise ValueError(
                f"{self.folder.path} was rebucketed after these rows were staged"
            )
        return super()._commit(base_version, **changes)

    def _declared(
        self, schema: StructType, buckets: int | None, folders: Sequence[str]
    ) -> str:
        """Ensure a catalog table exists with ``schema`` and ``folders`` as partitions; return its name."""
        keys = quote_identifiers(self.keys)
        buckets = self.keys and buckets
        bucket_clause = (
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS"
        )
        definition = (
            f"({schema.toNullable().toDDL()}, {PARTITION} STRING) USING parquet "
            f"PARTITIONED BY ({PARTITION}) {bucket_clause if buckets else ''} "
            f"LOCATION {quote_literal(self.folder.qualified())}"
        )
        digest = hashlib.sha256(definition.encode()).hexdigest()[:24]
        table_name = f"{identifier(self._database)}.lakeline_stored_{digest}"
        with self._declaring:
            if table_name not in self._registered:
                self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {definition}")
            if missing := set(folders) - self._registered[table_name]:
                partitions = " ".join(map(_partition_clause, missing))
                self.spark.sql(
                    f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partitions}"
                )
                self._registered[table_name] |= missing
        return table_name


def get_revisions(tables: Mapping[str, BucketedTable]) -> dict[str, int]:
    """Return each table's current revision, for downstream jobs to record as a high-water mark."""
    return {name: table.revision() for name, table in tables.items()}


def get_keys_written_since(
    tables: Mapping[str, BucketedTable], since: Mapping[str, int], key: str
) -> DataFrame:
    """Return the ``key`` values written to ``tables`` after ``since`` (see :func:`get_revisions`).

    Only newer folders are read. The result may contain duplicates and, after a compaction, keys
    that were written earlier.
    """
    key_dfs = (
        t.written_since(since[name]).select(key)
        for name, t in tables.items()
        if t.exists()
    )
    return reduce(DataFrame.union, key_dfs)


def get_required_bucket_count(tables: Collection[BucketedTable]) -> int:
    """Return the bucket count that existing ``tables`` must share for bucketed joins.

    The count is unchanged until the largest table's buckets reach ``BUCKET_GROWTH_FACTOR`` times
    the target size. This keeps the total data rewritten over a table's lifetime close to its
    final size.
    """
    buckets = max(table.buckets for table in tables)
    target_buckets = max(table.stored_bytes() for table in tables) // BUCKET_BYTES
    max_buckets = int(
        next(iter(tables)).spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )
    return (
        min(target_buckets, max_buckets)
        if target_buckets >= BUCKET_GROWTH_FACTOR * buckets
        else buckets
    )


def publish_views_atomically(
    tables: Mapping[str, BucketedTable], pointer_view: str, **metadata: int
) -> None:
    """Publish each table's current rows as a named view, switching all views atomically.

    Rather than hardcode folders, the views look them up in the single-row ``pointer_view``, which
    also exposes ``metadata``. If the job is interrupted, readers therefore see either all old rows
    or all new rows. A query that is still being resolved while its table is rebucketed fails
    instead of silently missing rows.
    """
    spark = next(iter(tables.values())).spark

    def update_pointer(
        versions: Mapping[str, Version], values: Mapping[str, int]
    ) -> None:
        entries = (
            f"{quote_literal(name)}, array({_ids(v.folders)})"
            for name, v in versions.items()
        )
        folders_expr = (
            f"CAST(map({', '.join(entries)}) AS MAP<STRING, ARRAY<STRING>>) AS folders"
        )
        columns = [f"{value}L AS {identifier(name)}" for name, value in values.items()]
        catalog.define_view(
            spark, pointer_view, f"SELECT {', '.join([*columns, folders_expr])}"
        )

    def define_table_view(name: str, folders: Collection[str]) -> None:
        lookup_expr = f"folders[{quote_literal(name)}]"
        bucket_counts = sorted({0, *map(_parse_bucket_count, folders)})
        is_rebucketed = f"int(split_part(get({lookup_expr}, 0), '-', 1)) NOT IN ({', '.join(map(str, bucket_counts))})"
        message = quote_literal(f"{name} was rebucketed meanwhile; run the query again")
        guarded_expr = f"if({is_rebucketed}, raise_error({message}), {lookup_expr})"
        ids_expr = f"(SELECT {guarded_expr} FROM {pointer_view})"
        schema = current_versions[name].schema
        catalog.define_view(
            spark, name, tables[name].view_sql(folders, schema, ids_expr)
        )

    if not spark.catalog.tableExists(pointer_view):
        update_pointer({}, dict.fromkeys(metadata, 0))
    published_ids = spark.table(pointer_view).first().folders
    current_versions = {name: table.version() for name, table in tables.items()}
    view_folders = {
        name: {
            *version.folders,
            *(f"{PARTITION}={folder_id}" for folder_id in published_ids.get(name, ())),
        }
        for name, version in current_versions.items()
    }
    for name, folders in view_folders.items():
        define_table_view(name, folders)
    update_pointer(current_versions, metadata)
    for name, table in tables.items():
        table.mark_published(current_versions[name])
        if len(set(map(_parse_bucket_count, view_folders[name]))) > 1:
            # Drop the old UNION ALL branch so that joins on the views can use bucketing again.
            define_table_view(name, current_versions[name].folders)


def _estimate_bucket_count(rows: DataFrame) -> int:
    spark = rows.sparkSession
    target_buckets = max(
        estimate_size_bytes(rows) // BUCKET_BYTES, spark.sparkContext.defaultParallelism
    )
    return min(target_buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _new_partition_dir_name(buckets: int, revision: int) -> str:
    return f"{PARTITION}={buckets}-{uuid.uuid4().hex}.{revision}"


def _parse_bucket_count(folder: str) -> int:
    return int(_parse_partition_id(folder).partition("-")[0])


def _parse_partition_id(folder: str) -> str:
    return folder.partition("=")[2]


def _ids(folders: Collection[str]) -> str:
    return ", ".join(
        quote_literal(_parse_partition_id(folder)) for folder in sorted(folders)
    )


def _partition_clause(folder: str) -> str:
    return f"PARTITION ({PARTITION} = {quote_literal(_parse_partition_id(folder))})"
