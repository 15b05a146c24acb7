"""Test the prefix trie against an in-memory reference implementation, using synthetic conversations."""

import hashlib
import random
from bisect import bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakeline.llm import prefix_trie as module
from lakeline.llm.prefix_trie import hash_conversation_ids, build_prefix_trie
from tests.llm.corpus import read_table

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
METRIC_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)


def reference_trie_nodes(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    """Return each node's ``METRIC_COLUMNS`` and a hash of the conversation IDs that end at it."""
    conv_ids_by_node = defaultdict(list)
    children_by_node = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
            if depth:
                children_by_node[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))

    rows, leaf_counts, saved_tokens = [], {}, {}
    for node in sorted(conv_ids_by_node, key=len, reverse=True):
        ids, children = conv_ids_by_node[node], children_by_node[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in children) or 1
        saved_tokens[node] = sum(saved_tokens[child] for child in children)
        saved_tokens[node] += (len(ids) - 1) * len(node[-1][1]) if node else 0
        terminal_ids = ",".join(
            str(i) for i in ids if len(conversations[i]) == len(node)
        )
        parent_conv_id = conv_ids_by_node[node[:-1]][0] if node else None
        metrics = (
            ids[0],
            len(node),
            parent_conv_id,
            len(ids),
            len(children),
            leaf_counts[node],
            saved_tokens[node],
        )
        rows.append((*metrics, hashlib.sha256(terminal_ids.encode()).hexdigest()))
    return sorted(rows)


def collect_trie_nodes(trie) -> list[tuple]:
    nodes = trie.nodes.join(hash_conversation_ids(trie.ends), "node_id", "left")
    nodes = nodes.fillna({"ends_sha256": hashlib.sha256().hexdigest()})
    return sorted(map(tuple, nodes.select(*METRIC_COLUMNS, "ends_sha256").collect()))


def tables(spark, conversations: dict):
    rows = [
        (i, n, *turn)
        for i, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    return spark.createDataFrame(rows, TURN_SCHEMA).repartition(3), ids


def generate_overlapping_conversations(seed: int, count: int = 600) -> dict:
    rng = random.Random(seed)
    turns = [("user", "hi"), ("user", "hí😀"), ("use", "rhi"), ("", "")]
    ids = rng.sample(range(-20_000, 20_000), count)
    return {i: rng.choices(turns, [8, 2, 1, 1], k=rng.randint(0, 7)) for i in ids}


@pytest.mark.parametrize("shards", [1, 5, 37])
def test_trie_is_independent_of_shard_count(spark, shards):
    conversations = generate_overlapping_conversations(shards)
    trie = build_prefix_trie(*tables(spark, conversations), shards=shards)
    assert collect_trie_nodes(trie) == reference_trie_nodes(conversations)
    assert trie.nodes.agg(F.sum("n_ends")).first()[0] == len(conversations)


def test_preserves_all_nodes_when_skeleton_exceeds_turn_limit(spark, monkeypatch):
    monkeypatch.setattr(module, "SKELETON_TURNS", 12)
    long_conversation = [("user", str(n)) for n in range(1_500)]
    conversations = generate_overlapping_conversations(0) | {
        10**6: long_conversation,
        10**6 + 1: long_conversation[:1_200],
    }
    assert collect_trie_nodes(
        build_prefix_trie(*tables(spark, conversations))
    ) == reference_trie_nodes(conversations)


def test_skewed_conversations_are_balanced_across_shards(spark):
    shared_prefix = [("user", "hello"), ("assistant", "hello to you")]
    conversations = {
        i: shared_prefix + [("user", str(i))] * (i % 2) for i in range(6_000)
    }
    paths = module._build_paths(*tables(spark, conversations), F.length)
    boundaries = sorted(module._compute_shard_boundaries(paths, 20))
    shard_sizes = Counter(
        bisect_right(boundaries, (bytes(r.path), r.conv_id)) for r in paths.collect()
    )
    assert len(shard_sizes) >= 15 and max(shard_sizes.values()) < 750


def test_handles_edge_case_turns(spark):
    rows = [
        (1, 5, "user", "b"),
        (1, None, None, "a"),
        (1, 5, "user", "b"),
        (None, 0, "user", "x"),
    ]
    rows += [(2, -1, "", "a"), (2, 9, "user", None), (3, 0, "user", "x" * 2_000_000)]
    rows += [
        (n, 0, "user", text) for n, texts in [(4, "pq"), (5, "qp")] for text in texts
    ]
    turns = spark.createDataFrame(rows, TURN_SCHEMA).selectExpr(
        "*", "0 AS step", "0 AS path", "0 tokens"
    )
    first_turn = ("", "a")
    tied_turns = [("user", "p"), ("user", "q")]
    expected = {
        1: [first_turn, ("user", "b"), ("user", "b")],
        2: [first_turn, ("user", "")],
    }
    expected |= {3: [rows[6][2:]], 4: tied_turns, 5: tied_turns}
    assert collect_trie_nodes(build_prefix_trie(turns)) == reference_trie_nodes(
        expected
    )


def test_saved_tokens_uses_custom_token_counter(spark):
    turns, _ = tables(spark, {n: [("user", "one two three")] for n in range(5)})
    trie = build_prefix_trie(turns, tokens=lambda text: F.size(F.split(text, " ")))
    assert [row.saved_tokens for row in trie.nodes.collect()] == [12, 12]


def test_empty_input_returns_no_nodes_and_empty_conversations_return_root(spark):
    assert collect_trie_nodes(build_prefix_trie(*tables(spark, {}))) == []
    assert collect_trie_nodes(
        build_prefix_trie(*tables(spark, {7: [], 8: []}))
    ) == reference_trie_nodes({7: [], 8: []})


def test_sample_conversations_match_reference(spark, sample_dir):
    conversations = defaultdict(list)
    for row in sorted(
        read_table(sample_dir, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    trie = build_prefix_trie(spark.read.parquet(f"{sample_dir}/conversations.parquet"))
    assert collect_trie_nodes(trie) == reference_trie_nodes(conversations)
