"""Test the generic operators against pure Python, using low thresholds to exercise every split."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from lakeline.operators import components, joins, sequences
from lakeline.operators.quantiles import exact_quantiles
from lakeline.operators.ranking import latest_value, latest_per_key, top_n
from lakeline.operators.similarity import edit_distance_join
from lakeline.operators.skew import find_hot_keys
from lakeline.schema import record
from lakeline.session import materialize
from tests.brute_force import edit_distance, find_connected_components
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import create_df, make_row

EVENT_SCHEMA = record(key=LongType(), time=LongType(), id=LongType(), value=LongType())
ORDER = ["time", "id"]


def generate_skewed_events(heavy_copies: int = 0) -> list[dict]:
    """Generate rows skewed towards key 1 and the null key, with tied/null times and duplicates."""
    rng = random.Random(1)
    rows = [
        {
            "key": rng.choice([1, 1, 1, None, rng.randrange(2, 60)]),
            "time": rng.choice([None, 5, 5, rng.randrange(50)]),
            "id": row_id,
            "value": rng.choice([None, rng.randrange(1000), rng.randrange(1000)]),
        }
        for row_id in range(900)
    ]
    rows += rng.choices(rows, k=60) + [rows[0]] * heavy_copies
    return rng.sample(rows, len(rows))


def in_order(rows: list[dict]) -> list[list[dict]]:
    by_key = defaultdict(list)
    for row in {row["id"]: row for row in rows}.values():
        by_key[row["key"]].append(row)
    sort_key = lambda row: (row["time"] is not None, row["time"] or 0, row["id"])
    return [sorted(sequence, key=sort_key) for sequence in by_key.values()]


@pytest.mark.parametrize("partitions", [1, 7])
def test_latest_row_does_not_depend_on_partitioning(spark, partitions):
    df = create_df(spark, generate_skewed_events(), EVENT_SCHEMA).repartition(
        partitions
    )
    expected = [
        tuple(sequence[-1].values()) for sequence in in_order(generate_skewed_events())
    ]
    latest_df = latest_per_key(df, ["key"], ORDER)
    assert_same_rows(collect_rows(latest_df), expected)
    assert_same_rows(
        collect_rows(latest_per_key(latest_df.union(df), ["key"], ORDER)), expected
    )
    agg_df = df.groupBy("key").agg(
        latest_value(F.struct(*ORDER, "value"), ORDER).alias("row")
    )
    assert_same_rows(collect_rows(agg_df.select("key", "row.*")), expected)


def test_top_n_breaks_ties_by_smaller_key_with_null_last(spark):
    rows = [
        {"key": key, "value": value}
        for key, value in [(None, 9), (3, 9), (2, 9), (1, 1)]
    ]
    top_rows = top_n(
        create_df(spark, rows, EVENT_SCHEMA), "value", 2, ["key"]
    ).collect()
    assert [row.key for row in top_rows] == [2, 3]


def test_find_hot_keys_detects_skewed_keys(spark):
    df = create_df(spark, generate_skewed_events(), EVENT_SCHEMA)
    assert find_hot_keys(df, ["key"], ORDER) is None
    assert {
        row.key for row in find_hot_keys(df, ["key"], ORDER, 15).table.collect()
    } == {1, None}
    assert find_hot_keys(
        create_df(spark, generate_skewed_events(500), EVENT_SCHEMA), ["key"], ORDER, 15
    ).has_heavy_copies


SKEW_CASES = pytest.mark.parametrize(
    ("piece_rows", "heavy_copies"), [(10_000, 0), (40, 0), (7, 0), (1, 0), (15, 500)]
)


@SKEW_CASES
def test_previous_and_next_rows(spark, piece_rows, heavy_copies):
    df = create_df(spark, generate_skewed_events(heavy_copies), EVENT_SCHEMA)
    pairs = [
        (a or {}, b or {})
        for sequence in in_order(generate_skewed_events())
        for a, b in itertools.pairwise([None, *sequence, None])
    ]
    lag_df = sequences.with_previous(df, ["key"], ORDER, ["value"], piece_rows)
    assert_same_rows(
        collect_rows(
            lag_df.select("id", F.col("previous.id").alias("other"), "previous.value")
        ),
        [(b["id"], a.get("id"), a.get("value")) for a, b in pairs if b],
    )
    lead_df = sequences.with_next(df, ["key"], ORDER, ["value"], piece_rows)
    assert_same_rows(
        collect_rows(
            lead_df.select("id", F.col("next.id").alias("other"), "next.value")
        ),
        [(a["id"], b.get("id"), b.get("value")) for a, b in pairs if a],
    )


@SKEW_CASES
def test_as_of_join_returns_latest_state_at_event_time(spark, piece_rows, heavy_copies):
    rows = generate_skewed_events(heavy_copies)
    is_event = lambda row: row["id"] % 3 == 0 and row["time"] is not None
    expected = []
    for sequence in in_order(rows):
        states = [row for row in sequence if not is_event(row)]
        for event in filter(is_event, sequence):
            state = [
                {},
                *(row for row in states if (row["time"] or 0) <= event["time"]),
            ][-1]
            expected.append((*event.values(), state.get("id"), state.get("value")))
    events_df = create_df(spark, [row for row in rows if is_event(row)], EVENT_SCHEMA)
    states_df = create_df(
        spark, [row for row in rows if not is_event(row)], EVENT_SCHEMA
    )
    joined_df = sequences.as_of_join(
        events_df, states_df, "key", ("time", "id"), ("time", "id"), piece_rows
    )
    actual_df = joined_df.selectExpr(
        *EVENT_SCHEMA.names, "state.id AS state_id", "state.value AS state_value"
    )
    assert_same_rows(collect_rows(actual_df), expected)


def test_as_of_join_carries_state_forward_across_slices(spark):
    events_df = create_df(
        spark, [{"key": 1, "time": n, "id": n} for n in range(200)], EVENT_SCHEMA
    )
    states_df = create_df(
        spark, [{"key": 1, "time": 3, "id": 0, "value": 7}], EVENT_SCHEMA
    )
    joined_df = sequences.as_of_join(
        events_df, states_df, "key", ("time", "id"), ("time", "id"), 10
    )
    assert Counter(row.state and row.state.value for row in joined_df.collect()) == {
        None: 3,
        7: 197,
    }


@SKEW_CASES
def test_suffix_min_covers_current_and_following_rows(spark, piece_rows, heavy_copies):
    df = create_df(spark, generate_skewed_events(heavy_copies), EVENT_SCHEMA)
    expected = [
        (
            row["id"],
            min(
                (r["value"] for r in sequence[i:] if r["value"] is not None),
                default=None,
            ),
        )
        for sequence in in_order(generate_skewed_events())
        for i, row in enumerate(sequence)
    ]
    actual_df = sequences.with_suffix_min(
        df, ["key"], ORDER, "value", "least", piece_rows
    )
    assert_same_rows(collect_rows(actual_df.select("id", "least")), expected)


def test_hot_key_is_split_across_partitions(spark):
    df = spark.range(40_000).select(F.lit(1).alias("key"), F.lit(0).alias("time"), "id")
    lag_df = sequences.with_previous(df, ["key"], ORDER, [], piece_rows=200)
    partition_counts_df = lag_df.groupBy(F.spark_partition_id()).agg(
        F.count("previous")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_sizes = [row[1] for row in partition_counts_df.collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(partition_sizes) == 39_999 and max(partition_sizes) < 10_000


@pytest.mark.parametrize("piece_rows", [10_000, 10, 1])
def test_look_up_matches_left_join(spark, piece_rows):
    facts_df = create_df(spark, generate_skewed_events(), EVENT_SCHEMA)
    lookup_df = spark.range(1, 30).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    actual_df = joins.look_up(facts_df, lookup_df, "key", "id", piece_rows=piece_rows)
    assert_same_rows(
        collect_rows(actual_df), collect_rows(facts_df.join(lookup_df, "key", "left"))
    )


@pytest.mark.parametrize(
    ("bits", "most_strays"), [(2**27, 0), (2**10, 600), (64, 3000)]
)
def test_key_filter_has_no_false_negatives_even_if_saturated(
    spark, monkeypatch, bits, most_strays
):
    monkeypatch.setattr(joins, "KEY_FILTER_BITS", bits)
    keys = [None, -(2**63), *range(3000)]
    df, keys_df = (
        create_df(spark, [{"key": k} for k in ks], EVENT_SCHEMA)
        for ks in (keys, keys[:100])
    )
    splits = joins.split_by_keys(df, keys_df, ["key"])
    candidates, unmatched = (
        [row.key for row in split_df.collect()] for split_df in splits
    )
    assert Counter(candidates + unmatched) == Counter(keys)
    assert set(keys[:100]) <= set(candidates) and len(candidates) <= 100 + most_strays


def test_only_small_tables_are_broadcastable(spark):
    assert joins.is_broadcastable(spark.range(1000))
    assert not joins.is_broadcastable(spark.range(10**9))


@pytest.mark.parametrize("accuracy", [20, 100, 10_000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(2)
    groups = {
        "spread": [rng.lognormvariate(0, 3) - 2 for _ in range(3001)],
        "few values": [float(rng.randrange(3)) for _ in range(2000)],
        None: [float(i) for i in range(100)],
        "pair": [1.0, 2.0],
    }
    rows = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in values
    ]
    rows += [{"key": "spread", "value": None}, {"key": "nothing", "value": None}]
    df = create_df(
        spark, rows, record(key=StringType(), value=DoubleType())
    ).repartition(5)
    quantiles = {"least": 0.0, "median": 0.5, "p99": 0.99, "greatest": 1.0}
    actual_df = exact_quantiles(
        df, ["key"], "value", quantiles, F.count("value"), accuracy=accuracy
    )
    expected = [
        (key, len(values), *map(float, np.quantile(values, list(quantiles.values()))))
        for key, values in groups.items()
    ]
    assert_same_rows(
        collect_rows(actual_df), [*expected, ("nothing", 0, None, None, None, None)]
    )


def test_quantile_brackets_narrow_until_within_size_limit(spark, monkeypatch):
    hashed_id = F.pmod(F.xxhash64("id"), F.lit(10**9))
    df = spark.range(200_000).select(
        F.when(F.col("id") % 4 > 0, F.col("id") % 4 == 1).alias("key"),
        F.when(F.col("id") % 4 == 1, hashed_id % 3)
        .when(F.col("id") % 50 > 0, hashed_id)
        .alias("value"),
    )
    quantiles = {
        "least": 0.0,
        "third": 1 / 3,
        "median": 0.5,
        "high": 0.999,
        "most": 1.0,
    }
    passes = []

    def materialize_spy(brackets_df):
        passes.append(materialize(brackets_df))
        return passes[-1]

    monkeypatch.setattr("lakeline.operators.quantiles.materialize", materialize_spy)
    actual_df = exact_quantiles(
        df, ["key"], "value", quantiles, accuracy=100, bracket_values=300
    )
    expected_df = df.groupBy("key").agg(
        *(F.percentile("value", p) for p in quantiles.values())
    )
    assert {row[0]: row[1:] for row in actual_df.collect()} == {
        row[0]: pytest.approx(row[1:], rel=1e-12) for row in expected_df.collect()
    }

    bounds = passes[-1].filter(~F.col("key")).first()["_edges"]
    bracket_counts = [
        F.count_if(F.col("value").between(*bounds[i : i + 2]))
        for i in range(0, len(bounds), 2)
    ]
    assert (
        len(passes) == 3
        and max(df.filter(~F.col("key")).agg(*bracket_counts).first()) <= 300
    )


def test_connected_components_of_chains_stars_and_cycles(spark, monkeypatch):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001 + i) for i in range(200)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)
    ]
    edges += [(-(2**63), 2**63 - 1), (5000, 5000), (0, 1)]
    df = create_df(
        spark, [{"a": a, "b": b} for a, b in edges], record(a=LongType(), b=LongType())
    )
    # Each tiny chunk holds only a small part of the graph, which forces multiple passes.
    monkeypatch.setattr(components, "BATCHES_PER_CHUNK", 1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        labels = components.connected_components(df).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    vertices_by_component = defaultdict(set)
    for vertex, component in labels:
        vertices_by_component[component].add(vertex)
    assert max(Counter(row.vertex for row in labels).values()) == 1
    assert set(
        map(frozenset, vertices_by_component.values())
    ) == find_connected_components(edges)


def generate_texts(seed: int, count: int) -> list[tuple[int, str]]:
    """Generate (block, short text) pairs over a small alphabet, many sharing a prefix or suffix."""
    rng = random.Random(seed)

    def random_text():
        stem = "".join(rng.choices("abé😀", k=rng.randrange(7)))
        return rng.choice(["", "maria "]) + stem + rng.choice(["", " ltda"])

    return sorted({(rng.randrange(2), random_text()) for _ in range(count)})


@pytest.mark.parametrize(("max_distance", "budget"), [(2, 10**6), (2, 40), (1, 10)])
@pytest.mark.parametrize("with_itself", [True, False])
def test_edit_distance_join_matches_brute_force(
    spark, with_itself, max_distance, budget
):
    left = generate_texts(4, 260)
    right = generate_texts(5, 150)
    schema = record(block=LongType(), text=StringType())
    dfs = [
        create_df(spark, [make_row(schema, *row) for row in rows], schema)
        for rows in (left, right)
    ]
    actual_df = edit_distance_join(
        dfs[0], None if with_itself else dfs[1], max_distance, budget
    )
    expected = [
        (block_a, a, b, distance)
        for (block_a, a), (block_b, b) in itertools.product(
            left, left if with_itself else right
        )
        if block_a == block_b and (not with_itself or (len(a), a) <= (len(b), b))
        if (distance := edit_distance(a, b)) <= max_distance
    ]
    assert_same_rows(collect_rows(actual_df), expected)
