import hashlib

import pytest
from pyspark.sql import functions as F

from lakeline.llm import queries
from lakeline.llm.exact_dedup import find_exact_duplicates
from tests.comparison import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_conflicting_columns


def reference_exact_dedup(rows):
    def remove_whitespace(text):
        return "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")

    results = []
    for doc_id, text in rows:
        duplicates = [
            (i, t) for i, t in rows if remove_whitespace(t) == remove_whitespace(text)
        ]
        keep_id = min(
            duplicates, key=lambda doc: (-len(doc[1] or ""), doc[0] is None, doc[0])
        )[0]
        results.append((doc_id, keep_id, len(duplicates), doc_id == keep_id))
    return sorted(results, key=str)


ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, "a b c"),
    (21, "abc"),
    (19, "a\tb\nc"),
    (None, "ab  c"),
    (22, "a bc"),
    (23, "ABC"),
    (24, "twice"),
    (24, "twice"),
    (25, "éé"),
    (26, "é é"),
    (None, "no id"),
]


def test_edge_case_grouping_matches_reference(spark):
    result = find_exact_duplicates(
        add_conflicting_columns(documents(spark, ROWS))
    ).collect()
    assert sorted((row[:4] for row in result), key=str) == reference_exact_dedup(ROWS)
    empty_digest = hashlib.sha256().hexdigest()
    assert {row.digest for row in result if row.doc_id in (0, 1, 2)} == {empty_digest}


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    result = find_exact_duplicates(
        documents(spark, ROWS), digest=lambda content: F.length(content) % 2
    )
    assert sorted(
        (row[:4] for row in result.collect()), key=str
    ) == reference_exact_dedup(ROWS)


def test_hot_key_does_not_cause_partition_skew(spark):
    text = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    docs = spark.range(60_000, numPartitions=6).withColumns(
        {"doc_id": F.col("id"), "text": text}
    )
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        result = find_exact_duplicates(docs).withColumn("task", F.spark_partition_id())
        hot_key_counts = (
            result.filter("keep_id = 0").groupBy("task", "group_size").count().collect()
        )
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert (
        {row.group_size for row in hot_key_counts}
        == {20_000}
        == {sum(row["count"] for row in hot_key_counts)}
    )
    assert max(row["count"] for row in hot_key_counts) < 6_000


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus", "empty_corpus"])
def test_query_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        queries.exact_copies(spark, data_dir), queries.EXACT_COPIES_SQL, data_dir
    )
