import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakeline.llm import queries
from lakeline.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    fingerprint,
    simhash_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_table,
    add_conflicting_columns,
)

ALL_BITS = (1 << 64) - 1


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints: dict[int, int]) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    labels = {doc_id: doc_id for doc_id in fingerprints}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS, "Two words", "a b c d", prose(1)], ids=range(12)
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint((text or "").encode(), 3) & ALL_BITS == reference_simhash(text)


@pytest.mark.parametrize(
    "distance, limit", [(0, 256), (1, 256), (2, 256), (2, 16), (3, 300)]
)
def test_finds_all_pairs_in_oversized_buckets(spark, distance, limit):
    rng = random.Random(distance)
    centroids = [0, ALL_BITS, rng.getrandbits(64)]
    flippable_bits = [0, 1, 5, 15, 16, 17, 31, 32, 40, 47, 48, 63]
    fingerprints = {
        centroid
        ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 6)))
        for centroid in centroids
        for _ in range(500)
    }
    fingerprints |= {centroids[2] ^ mask for mask in range(400)}
    signed_values = sorted(value - (value >> 63 << 64) for value in fingerprints)
    df = spark.createDataFrame(
        [(value,) for value in signed_values * 2], "fingerprint bigint"
    )
    pairs = combinations(signed_values, 2)
    expected = [
        (a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= distance
    ]
    assert (
        sorted(map(tuple, find_near_duplicate_pairs(df, distance, limit).collect()))
        == expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = prose(1, 3_000)
    rows = [
        (5, long_text),
        (3, f"{long_text} end"),
        (None, long_text.upper()),
        (7, None),
        (8, " "),
    ]
    rows += [
        (9, prose(2)),
        (9, prose(2)),
        (None, prose(3)),
        (None, prose(4)),
        (3, prose(5)),
    ]
    docs = add_conflicting_columns(documents(spark, rows))

    groups = [(row.doc_id, row.component_id) for row in simhash_groups(docs).collect()]
    expected_groups = [
        (5, 3),
        (3, 3),
        (None, 3),
        (7, 7),
        (8, 7),
        (9, 9),
        (9, 9),
        (3, 3),
    ]
    assert sorted(groups, key=str) == sorted(
        [*expected_groups, (None, None), (None, None)], key=str
    )
    expected = add_conflicting_columns(
        documents(spark, [rows[n] for n in (1, 3, 5, 7, 8, 9)])
    )
    deduplicated_rows = drop_near_duplicates(docs).collect()
    assert sorted(deduplicated_rows, key=str) == sorted(expected.collect(), key=str)


def test_groups_many_exact_duplicates_without_pairwise_comparison(spark):
    text = F.when(F.col("id") % 3 == 1, "the same old text").otherwise(
        F.sha1(F.hex("id"))
    )
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    group_sizes = (
        simhash_groups(docs)
        .groupBy("component_id")
        .count()
        .filter("count > 1")
        .collect()
    )
    assert [tuple(row) for row in group_sizes] == [(1, 10_000)]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_groups_match_reference(spark, sample_dir):
    docs = read_table(sample_dir, "documents")
    fingerprints = {doc["doc_id"]: reference_simhash(doc["text"]) for doc in docs}
    components = reference_components(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        sorted(map(tuple, queries.near_copies(spark, sample_dir).collect())) == expected
    )
