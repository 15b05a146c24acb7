"""Publish stored tables as catalog views with stable names, queryable without this package."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from lakeline.sources.versioned import VersionedTable


def publish(name: str, table: VersionedTable, where: str = "TRUE") -> None:
    """Publish a snapshot of the table's current version as the view ``name``.

    The SQL predicate ``where`` is part of the view definition, so every query re-evaluates it.
    """
    version = table.version()
    if len(version.folders) != 1:
        raise ValueError(f"{table.folder.path} is not stored as one folder")
    location = (table.folder / version.folders[0]).qualified()
    define_view(
        table.spark, name, f"SELECT * FROM parquet.{identifier(location)} WHERE {where}"
    )
    table.mark_published(version)


def define_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a persistent view, or alter it atomically so that readers never find it missing."""
    command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{command} VIEW {name} AS {query}")


def quote_literal(value: object) -> str:
    """Quote and escape ``value`` as a Spark SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def identifier(name: str) -> str:
    """Quote and escape ``name`` as a single Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Format ``names`` as a comma-separated list of quoted Spark SQL identifiers."""
    return ", ".join(map(identifier, names))
