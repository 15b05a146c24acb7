import random

import pytest
from pyspark.sql import functions as F

from lakeline.llm import queries
from lakeline.llm.line_dedup import line_chunks, remove_repeated_chunks
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns


def generate_lines(start_seed: int, count: int) -> list[str]:
    return [prose(seed, 6) for seed in range(start_seed, start_seed + count)]


def collect_chunks(docs) -> list:
    chunks = line_chunks(F.coalesce("text", F.lit(""))).alias("chunks")
    return docs.select("doc_id", "text", chunks).orderBy("doc_id").collect()


def get_non_blank_indices(lines: list[str]) -> list[int]:
    return [i for i, line in enumerate(lines) if line.encode().strip()]


def reference_line_dedup(docs, window: int = 2) -> dict:
    """Scan documents in ID order and remove each window of lines that has already occurred."""
    first_occurrence_end, cleaned = {}, {}
    for row in docs.orderBy("doc_id").collect():
        lines, removed_indices = (row.text or "").split("\n"), set()
        indices = get_non_blank_indices(lines)
        for start, end in zip(indices, indices[window - 1 :]):
            window_lines = tuple(lines[start : end + 1])
            if first_occurrence_end.setdefault(window_lines, (row.doc_id, end)) < (
                row.doc_id,
                start,
            ):
                removed_indices.update(range(start, end + 1))
        remaining = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        cleaned[row.doc_id] = (
            row.text
            if not removed_indices
            else remaining if remaining.encode().strip() else ""
        )
    return cleaned


PASSAGE = generate_lines(0, 40)
TEXTS = [
    "\n".join(generate_lines(100, 3) + PASSAGE + generate_lines(110, 4)),
    "\n".join(generate_lines(120, 8) + PASSAGE + generate_lines(130, 1)),
    "\n".join(generate_lines(100, 3) + PASSAGE + generate_lines(110, 4)),
    "\n".join(
        generate_lines(200, 30) + generate_lines(140, 5) + generate_lines(200, 30)
    ),
    "\n".join(generate_lines(150, 5) + [PASSAGE[20]] + generate_lines(160, 5)),
    PASSAGE[3],
    PASSAGE[3],
    "again\n" * 30_001,
    "\n" * 50,
    *EDGE_CASE_TEXTS,
]


def test_chunking_preserves_non_blank_lines(spark):
    for row in collect_chunks(documents(spark, TEXTS)):
        lines, rejoined = (row.text or "").split("\n"), "\n".join(row.chunks).split(
            "\n"
        )
        assert [rejoined[i] for i in get_non_blank_indices(rejoined)] == [
            lines[i] for i in get_non_blank_indices(lines)
        ]


def test_chunk_boundaries_are_content_defined(spark):
    rows = collect_chunks(
        documents(spark, ["\n".join(generate_lines(seed, 400)) for seed in (0, 400)])
    )
    sizes_a, sizes_b = ([chunk.count("\n") + 1 for chunk in row.chunks] for row in rows)
    assert sizes_a != sizes_b and len(set(sizes_a)) > 5 and 70 < len(sizes_a) < 130


def test_inserting_lines_shifts_only_adjacent_boundaries(spark):
    lines = generate_lines(0, 200)
    texts = [
        lines[:pos] + generate_lines(500, count) + lines[pos:]
        for count in range(6)
        for pos in (0, 77)
    ]
    baseline, *shifted = (
        row.chunks for row in collect_chunks(documents(spark, map("\n".join, texts)))
    )
    assert len(baseline) > 30
    assert all(len(set(baseline) - set(chunks)) <= 2 for chunks in shifted)


def test_boundary_matching_removes_duplicate_lines_missed_by_chunks(spark):
    passage = generate_lines(0, 200)
    texts = [
        "\n".join(generate_lines(n, 3) + passage + generate_lines(n + 5, 3))
        for n in (300, 400)
    ]
    docs = documents(spark, texts)
    chunks_only, with_boundaries = (
        dict(remove_repeated_chunks(docs, seams=match_boundaries).collect())[1].split(
            "\n"
        )
        for match_boundaries in (False, True)
    )
    assert with_boundaries == generate_lines(400, 3) + generate_lines(405, 3)
    assert set(with_boundaries) < set(chunks_only) and len(chunks_only) < 40


def test_drops_row_only_if_dedup_shortens_it_below_min_words(spark):
    texts = ["a\nb", "a\nb", "one two\na\nb", "one two three\na\nb", None]
    cleaned = remove_repeated_chunks(documents(spark, texts), min_words=3)
    assert dict(cleaned.collect()) == {0: "a\nb", 3: "one two three", 4: None}


def test_removes_only_later_occurrences_of_multiline_passages(spark):
    docs = documents(spark, TEXTS)
    cleaned = dict(remove_repeated_chunks(docs).collect())
    assert cleaned == reference_line_dedup(docs)
    assert [cleaned[n] for n in (0, 2, 4, 5, 6)] == [
        TEXTS[0],
        "",
        TEXTS[4],
        TEXTS[5],
        TEXTS[6],
    ]
    assert (
        cleaned[1].startswith("\n".join(generate_lines(120, 8)))
        and cleaned[1].count("\n") < 20
    )
    assert (
        cleaned[3].startswith("\n".join(generate_lines(200, 30)))
        and cleaned[3].count("\n") < 45
    )
    assert cleaned[7].count("again") < 10


@pytest.mark.parametrize("gap", ["\n", "\n\n"])
def test_fully_removes_short_duplicate_passages_at_any_position(spark, gap):
    texts, expected = [], []
    for size in range(2, 7):
        passage = [prose(10 * size + n, 30) for n in range(size)]
        for occurrence, (before, after) in enumerate(
            [(2, 2), (1, 1), (0, 3), (3, 0), (4, 1), (2, 5)]
        ):
            unique_lines = generate_lines(1_000 + 10 * len(texts), before + after)
            texts.append(
                "\n".join(
                    [*unique_lines[:before], gap.join(passage), *unique_lines[before:]]
                )
            )
            expected.append("\n".join(unique_lines) if occurrence else texts[-1])
    cleaned = dict(remove_repeated_chunks(documents(spark, texts)).collect())
    assert cleaned == dict(enumerate(expected))


def test_keeps_first_pair_of_consecutive_identical_lines(spark):
    texts = ["a\na\na", "b\nb\nb\nb\nb", "x\na\na\na\ny", "\nc\nd\n\n", "\nc\nd\n\n"]
    cleaned = dict(remove_repeated_chunks(documents(spark, texts)).collect())
    assert cleaned == dict(enumerate([texts[0], "b\nb", "x\ny", texts[3], ""]))


@pytest.mark.parametrize("window", [2, 3])
def test_overlapping_duplicates_match_reference(spark, window):
    rng = random.Random(window)
    line_pools = [["", " ", *(f"{n // 3}{c}" for c in "abc")] for n in range(300)]
    docs = documents(
        spark,
        ["\n".join(rng.choices(pool, k=rng.randint(1, 14))) for pool in line_pools],
    )
    assert dict(remove_repeated_chunks(docs, window).collect()) == reference_line_dedup(
        docs, window
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    docs = documents(spark, TEXTS[:7])
    cleaned = remove_repeated_chunks(docs, digest=lambda chunk: F.length(chunk) % 2)
    assert dict(cleaned.collect()) == reference_line_dedup(docs)


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (1, "c\nd"),
        (None, "e\nf"),
        (2, "c\nd"),
        (3, "e\nf"),
    ]
    cleaned = remove_repeated_chunks(add_conflicting_columns(documents(spark, rows)))
    expected = add_conflicting_columns(documents(spark, [*rows[:4], (2, ""), (3, "")]))
    assert cleaned.columns == expected.columns
    assert sorted(cleaned.collect(), key=str) == sorted(expected.collect(), key=str)


def test_documents_are_shuffled_once(spark, sample_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cleaned = remove_repeated_chunks(queries.load(spark, sample_dir, "documents"))
        cleaned.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = (
        cleaned._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan parquet [doc_id") == 1 and "ReusedExchange" in plan


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = queries.without_repeated_lines(spark, sample_dir).collect()
    expected = reference_line_dedup(queries.load(spark, sample_dir, "documents"))
    assert {row.doc_id: row.text for row in rows} == expected
    assert 0.03 < sum(row.removed_chars > 0 for row in rows) / len(rows) < 0.3
