"""Predefined reports and job runs over a directory of registry tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. The run date and other parameters
are fixed so that results are reproducible; call ``plans`` and ``jobs`` directly to use other
values. Queries that write tables use a new directory under ``spark.checkpoint.dir``.

Each constant ending in ``_SQL`` is the DuckDB equivalent of the query above it, written against
views named after the tables. The tests compare their results.
"""

# Modules that define queries.
QUERY_MODULES = (
    "access",
    "analytics",
    "changes",
    "estimates",
    "gold",
    "layers",
    "learning",
    "matching",
    "quality",
    "steps",
)
