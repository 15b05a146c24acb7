"""Connected components by randomised contraction.

Each iteration maps every vertex to a representative, the reachable vertex with the lowest random
priority, then relabels the edges with those representatives. The graph shrinks by a constant
factor per iteration in expectation, so a path of any length takes a logarithmic number of
iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
Representatives are chosen from the whole component within a task's edges, rather than from direct
neighbours only, which saves most of the late iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.functions.values import explode_rows
from lakeline.session import materialize

# Number of Arrow batches of edges that a task processes at once. This bounds its memory usage.
BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex of ``edges`` (bigint columns ``a`` and ``b``) with its component.

    Returns ``vertex`` and ``component``, where ``component`` is an arbitrary member vertex.
    """
    mappings = []
    edges = materialize(edges.select("a", "b"))
    while not edges.isEmpty():
        representatives = materialize(_find_representatives(edges, seed=len(mappings)))
        mappings.append(representatives)
        edges = materialize(_contract_edges(edges, representatives))

    if not mappings:
        return edges.toDF("vertex", "component")
    labels = mappings.pop().toDF("vertex", "component")
    for representatives in reversed(mappings):
        labels = representatives.join(
            labels.toDF("leader", "component"), "leader", "left"
        ).select("vertex", F.coalesce("component", "leader").alias("component"))
    return labels


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to the lowest-priority vertex it is connected to in any chunk of edges."""
    batches_per_chunk = BATCHES_PER_CHUNK

    # Nested so that it is serialised by value and executors need not import this package.
    def find_local_representatives(batches):
        from itertools import islice

        import numpy as np
        import pyarrow as pa

        while chunk := list(islice(batches, batches_per_chunk)):
            a, b, priority_a, priority_b = (
                c.to_numpy() for c in pa.Table.from_batches(chunk)
            )
            vertices, first_index, endpoints = np.unique(
                np.r_[a, b], return_index=True, return_inverse=True
            )
            by_priority = np.argsort(
                np.r_[priority_a, priority_b][first_index], kind="stable"
            )
            vertices = vertices[by_priority]
            endpoints = np.argsort(by_priority)[endpoints].reshape(2, -1)

            parent = np.arange(len(vertices))
            while ((roots := parent[endpoints])[0] != roots[1]).any():
                np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
                while ((grandparent := parent[parent]) != parent).any():
                    parent = grandparent
            yield pa.record_batch({"vertex": vertices, "leader": vertices[parent]})

    def priority(column: str):
        return F.xxhash64(column, F.lit(seed))

    a, b = F.col("a"), F.col("b")
    return (
        edges.select(explode_rows([{"a": a, "b": b}, {"a": b, "b": a}]))
        .hint("rebalance", "a")
        .select("a", "b", priority("a"), priority("b"))
        .mapInArrow(find_local_representatives, "vertex bigint, leader bigint")
        .groupBy("vertex")
        .agg(F.min_by("leader", priority("leader")).alias("leader"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Relabel edges with their representatives, dropping self-loops and duplicates."""
    relabelled = edges.join(representatives.toDF("a", "x"), "a").join(
        representatives.toDF("b", "y"), "b"
    )
    return (
        relabelled.filter(F.col("x") != F.col("y"))
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )
