"""Skew-resistant exact deduplication using only DataFrame operations.

Duplicates are aggregated in three stages: within each input partition, then per salt, and finally
across salts. Every stage groups by the full content as well as its digest, so the digest is only
used for routing rows and a hash collision never merges different texts.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeline.llm.tables import NUM_SALTS, WHITE_SPACE, select_id_and_text, salt, store


def without_white_space(text: Column) -> Column:
    """Remove spaces, tabs and line breaks from ``text``."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group documents whose texts are equal after ``normalise`` and pick one to keep per group.

    Returns one row per input row, with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the
    ``digest`` of the normalised text. The longest text by character count is kept, with ties
    broken by smallest id, nulls last.

    Null, empty and blank texts are treated as equal. Repeated input rows each count towards
    ``group_size`` and get the same result. Texts are compared in full, regardless of length.
    Extra columns are ignored, and empty input produces no rows.
    """
    content = normalise(F.col("text"))
    # Spark would add a null check on a nullable digest before the join, computing it twice.
    non_null_digest = F.coalesce(digest(F.col("content")).cast("string"), F.lit(""))
    hashed_docs = (
        select_id_and_text(docs)
        .select("doc_id", F.length("text").alias("chars"), content.alias("content"))
        .withColumns({"digest": non_null_digest, "lane": salt("doc_id")})
    )
    content_groups = _aggregate_by_content(hashed_docs)
    groups = store(content_groups.drop("content"), "copy-groups")
    join_keys = ["digest"]
    if not groups.groupBy("digest").count().filter(F.col("count") > 1).isEmpty():
        # Hash collision: different texts share a digest, so join on the content as well.
        groups = content_groups
        join_keys = ["digest", "content"]

    # Salted join: replicate each group per non-empty salt bucket to spread hot keys across tasks.
    salt_buckets = F.filter(
        F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)), lambda n: F.getbit("lanes", n) == 1
    )
    return hashed_docs.join(
        groups.withColumn("lane", F.explode(salt_buckets)), [*join_keys, "lane"]
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest",
    )


def _aggregate_by_content(hashed_docs: DataFrame) -> DataFrame:
    """Return the id to keep, group size and salt bucket bitmask (``lanes``) per distinct content."""
    sort_key = F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id")
    # Salt by partition id so map-side aggregation collapses duplicates before the shuffle.
    partial_aggregates = (
        hashed_docs.withColumn("salt", F.spark_partition_id() % NUM_SALTS)
        .groupBy("digest", "content", "salt")
        .agg(
            F.min(sort_key).alias("winner"),
            F.count("*").alias("group_size"),
            F.bit_or(F.expr("shiftleft(1L, lane)")).alias("lanes"),
        )
    )
    return partial_aggregates.groupBy("digest", "content").agg(
        F.min("winner")["doc_id"].alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.bit_or("lanes").alias("lanes"),
    )
