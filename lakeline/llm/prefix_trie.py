"""Build a trie of shared conversation prefixes and count the tokens saved by prefix sharing.

Each conversation is encoded as a path of turn digests. The sorted paths are range-partitioned into
shards using sampled paths, called splitters. A node's conversations are contiguous in sort order,
so a node can span shards only if it lies on a splitter's path. These few nodes form the skeleton,
which is broadcast. Each shard computes all other nodes locally in a single pass, and emits partial
aggregates for the skeleton nodes, which are then summed.

This also handles skew: a very common first turn or conversation is sampled as a splitter many
times, so it is spread across many shards.
"""

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeline.llm.tables import store, hash_uniform, text_or_empty
from lakeline.llm.workers import Batches, rows_to_batches, map_batches, iter_rows

# A turn is identified by the SHA-256 digest of its role and text.
TURN_DIGEST_BYTES = 32

# Approximate maximum turns per shard, and the number of paths sampled to pick each shard boundary.
TURNS_PER_SHARD = 1_000_000
SAMPLES_PER_SHARD = 16

# Maximum total turns across all splitters, which bounds the broadcast size. Above this limit the
# longest splitters are dropped, which makes some shards larger but does not affect the result.
SKELETON_TURNS = 1_000_000

# Ids that differ only in this many low bits are concatenated into one block for hashing.
ID_BLOCK_BITS = 12

# Node metrics computed by summing the per-shard partial aggregates.
SUM_COLUMNS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens")

_NODE_SCHEMA = pa.schema(
    [("node_id", pa.binary()), ("parent_id", pa.binary())]
    + [
        (name, pa.int64())
        for name in ("depth", "tokens", "conv_id", *SUM_COLUMNS, "parent_conv_id")
    ]
    + [("in_skeleton", pa.bool_())]
)


class PrefixTrie(NamedTuple):
    """``nodes`` has one row per node; ``ends`` maps each ``conv_id`` to its terminal ``node_id``.

    Each node has ``node_id``, ``parent_id``, ``depth``, ``tokens`` (for its last turn), and:

    - ``conv_id``: the smallest conversation id under the node, whose first ``depth`` turns are the
      node's prefix. ``parent_conv_id`` is the same value for the parent node.
    - ``n_convs``: the number of conversations with this prefix, of which ``n_ends`` end here.
    - ``n_children`` and ``n_leaves``: the number of direct children and of leaves in the subtree.
    - ``saved_tokens``: the tokens saved in the subtree if every node is processed only once.
    """

    nodes: DataFrame
    ends: DataFrame


class Skeleton(NamedTuple):
    """The (path, id) lower bound of every shard after the first, and the trie of those paths.

    ``owners`` maps each node of that trie to the last shard it spans. If the node has children,
    that shard contains one of them, so only that shard counts the node as a child or a leaf.
    """

    splitters: list[tuple[bytes, int]]
    owners: dict[bytes, int]

    @classmethod
    def of(cls, splitters: Iterable[tuple[bytes, int]]) -> "Skeleton":
        """Build the skeleton from ``splitters``, which must be conversations in the input table."""
        sorted_splitters, owners = sorted(splitters), {}
        for shard, (path, _) in enumerate([(b"", None), *sorted_splitters]):
            prefix_hash = hashlib.sha256()
            for digest in (b"", *_split_path(path)):
                prefix_hash.update(digest)
                owners[prefix_hash.digest()] = shard
        return cls(sorted_splitters, owners)


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Callable[[Column], Column] = F.length,
    shards: int | None = None,
) -> PrefixTrie:
    """Build the prefix trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    The root is the empty prefix. ``conversations`` may supply additional ``conv_id`` values; those
    without turns end at the root. ``tokens`` counts the tokens in a text and defaults to counting
    code points. By default, ``shards`` is derived from the input size.

    Turns are ordered by ``turn``, nulls first, with ties broken by digest. Duplicate rows count as
    separate turns, a null role or text is treated as empty, and rows with a null ``conv_id`` are
    dropped. Other columns are ignored. Texts are hashed before the shuffle, so a conversation takes
    40 bytes per turn regardless of text length. Empty input yields no nodes, not even the root.
    """
    spark = turns.sparkSession
    paths_df = store(_build_paths(turns, conversations, tokens), "conversation-paths")
    skeleton = spark.sparkContext.broadcast(
        Skeleton.of(_compute_shard_boundaries(paths_df, shards))
    )

    sharded_df = (
        map_batches(
            paths_df,
            partial(_assign_shards, skeleton),
            f"{paths_df.schema.toDDL()}, shard int",
        )
        .repartitionById(len(skeleton.value.splitters) + 1, "shard")
        .sortWithinPartitions("shard", "path", "conv_id")
    )
    shard_nodes_df = store(
        map_batches(sharded_df, partial(_build_node_batches, skeleton), _NODE_SCHEMA),
        "trie-nodes",
    )

    skeleton_df = shard_nodes_df.filter("in_skeleton").groupBy(
        "node_id", "parent_id", "depth", "tokens"
    )
    skeleton_df = skeleton_df.agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(n).alias(n) for n in SUM_COLUMNS)
    )
    parents_df = skeleton_df.select(
        F.col("node_id").alias("parent_id"), F.col("conv_id").alias("least")
    )
    nodes_df = (
        shard_nodes_df.filter("NOT in_skeleton")
        .unionByName(skeleton_df, allowMissingColumns=True)
        .join(F.broadcast(parents_df), "parent_id", "left")
        .withColumn("parent_conv_id", F.coalesce("least", "parent_conv_id"))
        .select(_NODE_SCHEMA.names[:-1])
    )
    return PrefixTrie(
        nodes_df,
        paths_df.select("conv_id", F.unhex(F.sha2("path", 256)).alias("node_id")),
    )


def hash_conversation_ids(ends: DataFrame) -> DataFrame:
    """Return the hex SHA-256 of the sorted, comma-separated ids that end at each ``node_id``.

    Ids are first sorted and concatenated in parallel, in blocks of adjacent ids. SHA-256 is
    sequential, so a single task then streams each node's blocks through it one block at a time.
    """

    def iter_digests(batches: Batches) -> Iterator[tuple]:
        for node_id, blocks in groupby(iter_rows(batches), key=itemgetter(0)):
            hasher = hashlib.sha256(next(blocks)[1].encode())
            for _, ids in blocks:
                hasher.update(f",{ids}".encode())
            yield node_id, hasher.hexdigest()

    ids_csv = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    blocks_df = (
        ends.groupBy("node_id", F.shiftright("conv_id", ID_BLOCK_BITS).alias("block"))
        .agg(ids_csv.alias("ids"))
        .repartition("node_id")
        .sortWithinPartitions("node_id", "block")
        .select("node_id", "ids")
    )
    schema = pa.schema([("node_id", pa.binary()), ("ends_sha256", pa.string())])
    return map_batches(
        blocks_df,
        lambda batches: rows_to_batches(iter_digests(batches), schema),
        schema,
    )


def _build_paths(
    turns: DataFrame, conversations: DataFrame | None, tokens: Callable
) -> DataFrame:
    """Aggregate each ``conv_id`` into a ``path`` of turn digests and per-turn ``tokens`` counts."""
    conv_id = F.col("conv_id").cast("bigint")
    role = text_or_empty("role")
    text = text_or_empty()
    turn_struct = F.struct(
        "turn",
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias(
            "digest"
        ),
        F.coalesce(tokens(text), F.lit(0)).cast("bigint").alias("tokens"),
    )
    steps_df = turns.select(conv_id, turn_struct.alias("step"))
    if conversations is not None:
        steps_df = steps_df.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    path_hex = F.array_join(
        F.transform("steps.digest", lambda digest: F.hex(digest)), ""
    )
    return (
        steps_df.filter(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .select(
            "conv_id",
            F.unhex(path_hex).alias("path"),
            F.col("steps.tokens").alias("tokens"),
        )
    )


def _compute_shard_boundaries(
    paths: DataFrame, shards: int | None
) -> list[tuple[bytes, int]]:
    """Sample splitters that range-partition ``paths`` into shards with similar turn counts."""
    path_size = F.size("tokens") + 1
    total_size = paths.agg(F.sum(path_size)).first()[0] or 1
    min_shards = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = min(
        shards or max(min_shards, total_size // TURNS_PER_SHARD), SKELETON_TURNS
    )

    # Sample paths in proportion to their turn count, so sample size depends only on the shard count.
    sample_df = paths.filter(
        hash_uniform("conv_id") < path_size * (SAMPLES_PER_SHARD * shards / total_size)
    )
    path_window = Window.orderBy("path", "conv_id")
    size_window = Window.orderBy(path_size, "conv_id")
    weight = F.greatest(
        path_size * (SAMPLES_PER_SHARD * shards / total_size), F.lit(1.0)
    )
    splitters_df = (
        sample_df.withColumn(
            "shard", F.floor(F.sum(weight).over(path_window) / SAMPLES_PER_SHARD)
        )
        .withColumn(
            "starts", F.col("shard") > F.lag("shard", default=0).over(path_window)
        )
        .filter("starts")
        .withColumn("turns", F.sum(path_size).over(size_window))
        .filter(F.col("turns") <= SKELETON_TURNS)
    )
    return [
        (bytes(path), conv_id)
        for path, conv_id in splitters_df.select("path", "conv_id").collect()
    ]


def _assign_shards(skeleton: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        keys = zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist())
        shard_ids = [bisect_right(skeleton.value.splitters, key) for key in keys]
        yield batch.append_column("shard", pa.array(shard_ids, pa.int32()))


def _build_node_batches(skeleton: Broadcast, batches: Batches) -> Batches:
    rows_by_shard = groupby(iter_rows(batches), key=itemgetter(-1))
    shard_nodes = (
        _build_shard_nodes(shard, rows, skeleton.value.owners)
        for shard, rows in rows_by_shard
    )
    return rows_to_batches(chain.from_iterable(shard_nodes), _NODE_SCHEMA)


@dataclass(slots=True)
class _OpenNode:
    """A node on the current path. ``waiting`` buffers child rows until its ``conv_id`` is final."""

    prefix: "hashlib._Hash"
    step: bytes
    tokens: int
    conv_id: int
    n_convs: int = 0
    n_ends: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    waiting: list[tuple] = field(default_factory=list)


def _build_shard_nodes(
    shard: int, rows: Iterable[tuple], owners: dict[bytes, int]
) -> Iterator[tuple]:
    """Yield the node rows of one sorted shard. Rows for skeleton nodes are partial aggregates."""
    stack: list[_OpenNode] = []

    def pop_node() -> Iterator[tuple]:
        node = stack.pop()
        node_id = node.prefix.digest()
        is_owner = owners.get(node_id, shard) == shard
        node.n_leaves += is_owner and node.n_convs == node.n_ends
        node.saved_tokens += (node.n_convs - is_owner) * node.tokens
        yield from ((*child, node.conv_id, False) for child in node.waiting)

        parent_id = stack[-1].prefix.digest() if stack else None
        sums = (getattr(node, name) for name in SUM_COLUMNS)
        row = (node_id, parent_id, len(stack), node.tokens, node.conv_id, *sums)
        if node_id in owners or parent_id in owners:
            yield *row, None, node_id in owners
        else:
            stack[-1].waiting.append(row)
        if stack:
            parent = stack[-1]
            parent.conv_id = min(parent.conv_id, node.conv_id)
            parent.n_convs += node.n_convs
            parent.n_children += is_owner
            parent.n_leaves += node.n_leaves
            parent.saved_tokens += node.saved_tokens

    for conv_id, path, tokens, _ in rows:
        digests, prefix_len = [b"", *_split_path(path)], 0
        while (
            prefix_len < min(len(stack), len(digests))
            and stack[prefix_len].step == digests[prefix_len]
        ):
            prefix_len += 1
        while len(stack) > prefix_len:
            yield from pop_node()
        for digest, n_tokens in zip(digests[prefix_len:], [0, *tokens][prefix_len:]):
            prefix_hash = stack[-1].prefix.copy() if stack else hashlib.sha256()
            prefix_hash.update(digest)
            stack.append(_OpenNode(prefix_hash, digest, n_tokens, conv_id))
        terminal_node = stack[-1]
        terminal_node.conv_id = min(terminal_node.conv_id, conv_id)
        terminal_node.n_convs += 1
        terminal_node.n_ends += 1
    while stack:
        yield from pop_node()


def _split_path(path: bytes) -> list[bytes]:
    return [
        path[start : start + TURN_DIGEST_BYTES]
        for start in range(0, len(path), TURN_DIGEST_BYTES)
    ]
