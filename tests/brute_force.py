"""Naive, single-process reference implementations of the library's distributed algorithms."""

import re
import unicodedata
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        row = [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
        prev_row = row
    return prev_row[-1]


def folded(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text.lower())
    unaccented = "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    )
    return re.sub(" +", " ", unaccented).strip(" ")


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of a graph."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))
