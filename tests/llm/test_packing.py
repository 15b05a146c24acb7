import zlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeline.llm import queries
from lakeline.llm.packing import (
    OpenWindows,
    Piece,
    pack_documents,
    explode_sequence_pieces,
)
from lakeline.llm.tokens import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    pack_ids,
    prose,
    read_table,
    unpack_ids,
    add_conflicting_columns,
)

TOKENIZER = get_tokenizer_path("word_bpe_49k.json")


def make_piece(doc_id: int, length: int) -> Piece:
    return Piece(doc_id, 0, length, pack_ids(list(range(length))))


def contents(windows) -> list[list[tuple[int, int]]]:
    return [[(p.doc_id, p.length) for p in window.pieces] for window in windows]


def reference_pack_windows(
    sizes: list[int], length: int, limit: int, max_padding: int
) -> list[list[tuple]]:
    """Pack by brute-force best fit and return each window's (doc_id, length) pairs in emit order."""
    emitted, windows = [], []

    def free_space(window: list) -> int:
        return length - sum(size for _, size in window)

    for doc_id, size in enumerate(sizes):
        emitted += [[(doc_id, length)]] * (size // length)
        size %= length
        while size:
            candidates = [window for window in windows if free_space(window) >= size]
            window = min(
                candidates or (windows if len(windows) == limit else [[]]),
                key=free_space,
            )
            windows = [other for other in windows if other is not window]
            fits = free_space(window) >= size
            if fits or free_space(window) > max_padding:
                window.append((doc_id, min(size, free_space(window))))
                size -= window[-1][1]
            (windows if fits and free_space(window) else emitted).append(window)
    return emitted + sorted(windows, key=free_space)


@given(st.lists(st.integers(1, 40), max_size=60), st.integers(1, 5), st.integers(0, 6))
def test_placement_matches_reference_packer(sizes, limit, max_padding):
    windows = OpenWindows(16, limit, max_padding)
    emitted = [
        window
        for doc_id, size in enumerate(sizes)
        for window in windows.place(make_piece(doc_id, size))
    ]
    assert contents([*emitted, *windows.leftovers()]) == reference_pack_windows(
        sizes, 16, limit, max_padding
    )


def test_places_document_in_best_fit_window():
    windows = OpenWindows(length=10, limit=3, max_padding=10)
    assert not [
        w
        for doc_id, n in enumerate([5, 7, 6, 2])
        for w in windows.place(make_piece(doc_id, n))
    ]
    assert contents(windows.leftovers()) == [[(1, 7), (3, 2)], [(2, 6)], [(0, 5)]]


@pytest.mark.parametrize("max_padding, emitted", [(2, [(1, 8)]), (1, [(1, 8), (2, 2)])])
def test_evicts_fullest_window_and_fills_it_if_over_max_padding(max_padding, emitted):
    windows = OpenWindows(length=10, limit=2, max_padding=max_padding)
    finished = [
        w
        for doc_id, n in enumerate([6, 8, 9])
        for w in windows.place(make_piece(doc_id, n))
    ]
    assert contents(finished) == [emitted]


@settings(deadline=None)
@given(st.lists(st.integers(1, 100)), st.integers(1, 5), st.integers(0, 8))
def test_places_every_token_once_with_bounded_padding(lengths, limit, max_padding):
    windows = OpenWindows(32, limit, max_padding)
    finished = [
        w
        for doc_id, n in enumerate(lengths)
        for w in windows.place(make_piece(doc_id, n))
    ]
    drained = list(windows.drain())
    assert len(drained) <= limit
    finished += drained
    assert all(
        window.free == 32 - sum(p.length for p in window.pieces) >= 0
        for window in finished
    )
    assert all(window.free <= max_padding for window in finished[:-1])
    pieces = [p for window in finished for p in window.pieces]
    assert all(
        unpack_ids(p.ids) == list(range(p.start, p.start + p.length)) for p in pieces
    )
    placed = sorted((p.doc_id, i) for p in pieces for i in unpack_ids(p.ids))
    assert placed == [(doc_id, i) for doc_id, n in enumerate(lengths) for i in range(n)]


def test_edge_case_documents_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, seed) for seed in range(60))]
    docs = add_conflicting_columns(documents(spark, texts, partitions=9))
    sequences = pack_documents(
        docs, TOKENIZER, end_id=1, length=100, pad_id=9, open_windows=4
    )

    rows = sequences.collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    for row in rows:
        padding = 0 if row.n_tokens.bit_count() == 1 else 100 - row.n_tokens
        assert unpack_ids(row.ids)[row.n_tokens :] == [9] * padding

    reconstructed = defaultdict(list)
    for row in explode_sequence_pieces(sequences).orderBy("doc_id", "start").collect():
        reconstructed[row.doc_id] += unpack_ids(row.ids)
    assert list(reconstructed.values()) == reference_token_ids(texts, 1)


def test_packs_duplicate_rows_and_null_doc_ids(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (None, "c")])
    pieces = (
        explode_sequence_pieces(pack_documents(docs, TOKENIZER, end_id=1))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.length) for row in pieces] == [(None, 2), (1, 3), (1, 3)]


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, []), TOKENIZER, end_id=1).count() == 0


def test_packs_sample_corpus_losslessly_with_minimal_padding(spark, sample_dir):
    docs = read_table(sample_dir, "documents")
    ids_by_doc = dict(
        zip(
            (d["doc_id"] for d in docs),
            reference_token_ids([d["text"] for d in docs], 1),
        )
    )
    rows = queries.packed_pieces(spark, sample_dir).collect()

    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.start):
        assert (row.start, row.doc_tokens) == (
            doc_lengths[row.doc_id],
            len(ids_by_doc[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            pack_ids(ids_by_doc[row.doc_id][row.start :][: row.length])
        )
        doc_lengths[row.doc_id] += row.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 2048
    assert sum(sequence_lengths.values()) / (2048 * len(sequence_lengths)) > 0.99
