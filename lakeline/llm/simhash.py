"""Near-duplicate detection with 64-bit SimHash fingerprints.

Fingerprints within Hamming distance k match on at least two of any k + 2 blocks, so joining on
every pair of blocks finds them all (Manku, Jain and Das Sarma, "Detecting near-duplicates for web
crawling", 2007). Identical fingerprints are deduplicated before the join. Oversized buckets are
split by applying the same scheme recursively to the remaining bits, which keeps buckets small
without missing any pairs.
"""

from functools import partial, reduce
from itertools import batched, combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakeline.llm.tables import (
    document_key,
    salt,
    store,
    text_or_empty,
    with_group_summary,
)
from lakeline.llm.workers import map_values
from lakeline.operators.components import connected_components

FINGERPRINT_BITS = 64
SEED = 42

# Buckets with more fingerprints than this are split further instead of self-joined.
MAX_BUCKET_SIZE = 256

# Number of shingles processed per batch when fingerprinting a long text.
SHINGLES_PER_BATCH = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed SimHash of UTF-8 ``text`` by a strict majority vote on each hash bit.

    Only ASCII letters are lowercased. Every occurrence of a shingle is hashed with XXH64. A text
    with fewer than ``shingle_words`` words is a single shingle, and one with no words returns zero.
    """
    words = text.lower().split()
    size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, i, None) for i in range(size)), strict=False)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(SEED)), SHINGLES_PER_BATCH
    ):
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_distance`` bits, transitively.

    Returns one row per input row with ``doc_id``, ``fingerprint`` (a signed bigint) and
    ``component_id``, the smallest id in the group, which is null only if all its ids are null.
    Null and blank texts have fingerprint zero and are matched like any other text. Duplicate rows
    get identical results. Texts are never truncated. Other columns are ignored, and empty input
    returns no rows.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per ``simhash_groups`` group, preserving all its columns.

    The row with the smallest id is kept (nulls last). If that row is duplicated, one copy is kept.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    retained_keys = (
        grouped.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("component")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("document"))
    )
    return (
        docs.select(document_key(), F.struct("*").alias("row"))
        .join(retained_keys, "document", "left_semi")
        .withColumn(
            "copy",
            F.row_number().over(Window.partitionBy("document").orderBy("document")),
        )
        .filter(F.col("copy") == 1)
        .select("row.*")
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return distinct ``fingerprint`` pairs ``a`` < ``b`` within ``max_distance`` bits."""
    if not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(
            f"max_distance must be at least 0 and below {FINGERPRINT_BITS // 2}"
        )
    # ``rest`` holds the ``width`` bits on which fingerprints in the same bucket may still differ.
    pending = fingerprints.select("fingerprint").distinct()
    pending = pending.withColumns({"bucket": F.lit(0), "rest": F.col("fingerprint")})
    width, pair_dfs = FINGERPRINT_BITS, []
    while True:
        block_combos, next_width = _block_combinations(width, max_distance)
        bucketed = store(
            pending.select("fingerprint", F.inline(block_combos)), "blocks"
        )
        candidates = with_group_summary(
            bucketed, ["bucket"], ["fingerprint"], min_size=2
        )
        candidates = store(candidates, "buckets")
        is_last_round = 1 << next_width <= max_bucket_size or next_width == width
        is_joinable = F.lit(is_last_round) | (F.col("group_size") <= max_bucket_size)
        pair_dfs.append(
            _verify_candidate_pairs(candidates.filter(is_joinable), max_distance)
        )
        pending = candidates.filter(~is_joinable)
        width = next_width
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, pair_dfs).distinct()


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's key and fingerprint, with its component's arbitrary label and min id."""
    fingerprint_fn = partial(_fingerprint_batch, shingle_words=shingle_words)
    fingerprint_udf = map_values(docs.sparkSession, fingerprint_fn, "bigint")
    hashed_docs = docs.select(
        document_key(), fingerprint_udf(text_or_empty()).alias("fingerprint")
    )
    hashed_docs = store(hashed_docs.select("document.*", "fingerprint"), "fingerprints")
    edges = find_near_duplicate_pairs(hashed_docs.select("fingerprint"), max_distance)
    components = connected_components(edges).toDF("fingerprint", "component")

    # Salt the join key so that a very common fingerprint is spread across tasks, avoiding skew.
    hashed_docs = hashed_docs.withColumn("lane", salt("doc_id"))
    salted_groups = (
        hashed_docs.groupBy("fingerprint", "lane")
        .agg(F.min("doc_id").alias("least_id"))
        .join(components, "fingerprint", "left")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    labels = with_group_summary(
        store(salted_groups, "components"),
        ["component"],
        ["fingerprint", "lane"],
        {"component_id": (F.min, "least_id")},
    )
    return hashed_docs.join(labels, ["fingerprint", "lane"])


def _fingerprint_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return pa.array([fingerprint(text, shingle_words) for text in encoded], pa.int64())


def _block_combinations(width: int, max_distance: int) -> tuple[Column, int]:
    """Return a new ``bucket`` and ``rest`` per pair of blocks, and the maximum ``rest`` width."""
    num_blocks = max_distance + 2
    boundaries = [width * i // num_blocks for i in range(num_blocks + 1)]
    sizes = [end - start for start, end in pairwise(boundaries)]
    blocks = [
        F.shiftrightunsigned("rest", start).bitwiseAND((1 << size) - 1)
        for start, size in zip(boundaries, sizes, strict=False)
    ]
    block_combos, rest_widths = [], []
    for first, second in combinations(range(num_blocks), 2):
        rest, n_bits = F.lit(0).cast("bigint"), 0
        for other in sorted(set(range(num_blocks)) - {first, second}):
            rest = rest.bitwiseOR(F.shiftleft(blocks[other], n_bits))
            n_bits = n_bits + sizes[other]
        bucket = F.xxhash64(
            "bucket", F.lit(len(block_combos)), blocks[first], blocks[second]
        )
        block_combos.append(F.struct(bucket.alias("bucket"), rest.alias("rest")))
        rest_widths.append(n_bits)
    return F.array(*block_combos), max(rest_widths)


def _verify_candidate_pairs(buckets: DataFrame, max_distance: int) -> DataFrame:
    members = buckets.select("bucket", "fingerprint")
    a, b = F.col("a"), F.col("b")
    return (
        members.toDF("bucket", "a")
        .join(members.toDF("bucket", "b"), "bucket")
        .filter((a < b) & (F.bit_count(a.bitwiseXOR(b)) <= max_distance))
        .select("a", "b")
    )
