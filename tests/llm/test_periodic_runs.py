"""Test periodic run detection against a brute-force search over all periods, using synthetic text."""

import random
from fractions import Fraction

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeline.llm.periodic_runs import (
    collapse_runs,
    strongest_run,
    iter_tiles,
    z_function,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns


def reference_periodic_runs(words: list) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every run, keeping the smallest period for each span."""
    word_hashes = np.array([hash(word) for word in words])
    runs = {}
    for period in range(1, len(words) // 3 + 1):
        matches = np.concatenate(
            [[False], word_hashes[period:] == word_hashes[:-period], [False]]
        )
        starts, ends = np.flatnonzero(np.diff(matches)).reshape(-1, 2).T
        lengths = ends - starts + period
        is_long = lengths >= max(24, 3 * period)
        for span in zip(starts[is_long].tolist(), lengths[is_long].tolist()):
            runs.setdefault(span, period)
    return sorted(((*span, q) for span, q in runs.items()), key=lambda run: run[::2])


def remove_run_words(words: list, runs: list) -> list:
    removed_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in removed_indices]


def get_max_exponent_run(runs: list) -> tuple | None:
    return max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)


def looping(seed: int) -> str:
    """Generate nested repeats over a small vocabulary, many just below the minimum run length."""
    rng = random.Random(seed)

    def generate_segment(depth: int) -> list[str]:
        if depth == 0:
            return rng.choices("abcé"[: 2 + seed % 3], k=rng.randint(1, 9))
        pattern = [
            word
            for _ in range(rng.randint(1, 2))
            for word in generate_segment(rng.randrange(depth))
        ]
        length = max(24, 3 * len(pattern)) + rng.choice([-2, -1, 0, 0, 1, 17, 40])
        return (pattern * length)[:length]

    return " ".join(
        word
        for _ in range(rng.randint(1, 5))
        for word in generate_segment(rng.randint(0, 3))
    )


def generate_fibonacci_word(length: int) -> str:
    previous, word = "a", "ab"
    while len(word) < length:
        previous, word = word, word + previous
    return " ".join(word)


@given(st.text("ab", min_size=1, max_size=40))
def test_z_function_returns_longest_common_prefix_lengths(text):
    lcp_lengths = [
        max(n for n in range(41) if text[i:][:n] == text[:n])
        for i in range(1, len(text))
    ]
    assert z_function(text, len(text)) == [len(text), *lcp_lengths]


def test_nested_and_overlapping_runs_match_reference(spark):
    texts = [
        *map(looping, range(900)),
        generate_fibonacci_word(3_000),
        "a " * 23,
        "a " * 24,
        "a " * 5_000,
    ]
    result = collapse_runs(documents(spark, texts)).withColumn(
        "best", strongest_run(F.col("runs"))
    )
    rows = result.orderBy("doc_id").collect()
    assert len(rows) == len(texts) and sum(len(row.runs) for row in rows) > 3_000
    for text, row in zip(texts, rows):
        runs = reference_periodic_runs(text.split())
        assert [tuple(run) for run in row.runs] == runs
        assert row.text.split() == remove_run_words(text.split(), runs)
        assert row.best == get_max_exponent_run(runs)


def test_detects_run_with_very_long_period(spark):
    pattern = prose(1, 40_000)
    (row,) = collapse_runs(
        documents(spark, [f"FIRST {pattern} {pattern} {pattern} LAST"])
    ).collect()
    assert row.runs == [(1, 120_000, 40_000)] and row.text == f"FIRST {pattern} LAST"


def test_preserves_whitespace_around_retained_words(spark):
    text = "\n Title\n\n" + "ha\tho  " * 15 + "\nThe end.\r\n"
    (row,) = collapse_runs(documents(spark, [text])).collect()
    assert row.text == "\n Title\n\nha\tho  \nThe end.\r\n"


def test_non_repetitive_text_yields_no_tiles():
    assert not any(
        iter_tiles(np.random.default_rng(0).integers(50, size=100_000, dtype=np.uint32))
    )


def test_preserves_rows_and_columns_of_edge_case_documents(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x " * 30),
        (1, "y " * 30),
        (1, "y " * 30),
    ]
    docs = add_conflicting_columns(documents(spark, rows)).withColumn(
        "runs", F.lit("old")
    )
    collapsed = [
        *rows[:-4],
        (rows[-4][0], "long word list"),
        (None, "x"),
        (1, "y"),
        (1, "y"),
    ]
    expected = add_conflicting_columns(documents(spark, collapsed))
    result = collapse_runs(docs)
    assert result.columns == docs.columns
    assert sorted(result.drop("runs").collect(), key=str) == sorted(
        expected.collect(), key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert collapse_runs(documents(spark, [])).collect() == []
