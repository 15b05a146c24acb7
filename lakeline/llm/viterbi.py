"""Segment batches of words into SentencePiece ids with a vectorised Viterbi search in NumPy.

Words of equal length are processed together, one character at a time. At each end position, the
hashes of all substrings ending there are looked up in the sorted piece hashes, and the best-scoring
candidate gives each word's backpointer.

Long words, as in scripts without spaces, would each end up in a batch of their own. To avoid this,
they are first split between characters that are never adjacent in a piece, which does not change
the result. Chunks that are still long are padded into four length buckets per doubling of length.

A unigram model scores a path by the sum of its pieces' log-probabilities. A BPE model's scores are
only merge priorities, so a transition instead scores zero if BPE would leave the two adjacent
pieces unmerged, and negative infinity otherwise. Exactly one path remains, and it matches the BPE
tokenization (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeline.llm.piece_model import NORMAL, UNKNOWN, PieceModel
from lakeline.llm.tokens import to_list_array

# Odd base of the polynomial hash, which is computed modulo 2 ** 64.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

# In a unigram model, an unknown character scores this far below the least likely piece.
UNKNOWN_PENALTY = 10

# Words with more characters than this are split and padded.
LONG_WORD_LENGTH = 24

# Maximum number of words and characters in one vectorised batch.
WORDS_PER_GROUP = 1 << 14
CHARACTERS_PER_GROUP = 1 << 20

# Log2 of the number of slots in the cache of piece-pair merge checks.
PAIR_CACHE_BITS = 20

# The first code points that take two, three and four bytes in UTF-8.
UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)


class SortedLookup:
    """Vectorised lookup from integer keys to values, using binary search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        order = np.argsort(keys)
        self._keys = np.append(
            keys[order], np.array(np.iinfo(keys.dtype).max, keys.dtype)
        )
        self._values = np.append(values[order], default)
        self._missing = default

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = self._keys.searchsorted(keys)
        return np.where(
            self._keys[indices] == keys, self._values[indices], self._missing
        )


class BpeMerges:
    """Determines which pieces a BPE model can produce and which adjacent pairs stay unmerged.

    For each piece, this records the merges that build it and its leftmost and rightmost symbols
    after each merge. Two adjacent pieces stay unmerged if merging the symbols at their boundary
    never takes priority over the next merge within either piece.
    """

    def __init__(self, model: PieceModel):
        ids = model.normal_ids()
        self._count = len(model.pieces)
        scores = {
            piece: model.scores[piece_id].item() for piece, piece_id in ids.items()
        }
        shape = self._count, max(map(len, ids))
        self._next_merge = np.full(shape, -np.inf, np.float32)
        self._left = np.full(shape, model.ids_of(UNKNOWN)[0], np.int32)
        self._right = self._left.copy()
        self.producible = model.kinds == UNKNOWN

        pair_scores = {}
        for piece, piece_id in ids.items():
            self._follow_merges(piece, ids, scores)
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    pair_scores[
                        ids[piece[:split]] * self._count + ids[piece[split:]]
                    ] = scores[piece]
        self._merge_score = SortedLookup(
            np.array(list(pair_scores), np.int64),
            np.array(list(pair_scores.values())),
            -np.inf,
        )
        self._verdicts = np.full(1 << PAIR_CACHE_BITS, -1, np.int64)

    def stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether BPE tokenizes each pair's concatenation into exactly those two pieces."""
        pair_keys = left_ids.astype(np.int64) * self._count + right_ids
        slots = pair_keys.view(np.uint64) * HASH_BASE >> np.uint64(64 - PAIR_CACHE_BITS)
        entries = self._verdicts[slots]
        if (is_miss := entries >> 1 != pair_keys).any():
            entries[is_miss] = pair_keys[is_miss] << 1 | self._replay(
                left_ids[is_miss], right_ids[is_miss]
            )
            self._verdicts[slots[is_miss]] = entries[is_miss]
        return entries & 1 == 1

    def _follow_merges(
        self, piece: str, ids: dict[str, int], scores: dict[str, float]
    ) -> None:
        piece_id, symbols = ids[piece], list(piece)
        if any(symbol not in ids for symbol in symbols):
            return
        for step in range(len(piece)):
            self._left[piece_id, step], self._right[piece_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            merge_scores = [scores.get(a + b, -np.inf) for a, b in pairwise(symbols)]
            if (best_score := max(merge_scores, default=-np.inf)) == -np.inf:
                break
            self._next_merge[piece_id, step], pos = best_score, merge_scores.index(
                best_score
            )
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        self.producible[piece_id] = len(symbols) == 1

    def _replay(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in priority order, breaking ties in favour of the leftmost."""
        is_unmerged = np.ones(len(left_ids), bool)
        pending = np.arange(len(left_ids))
        i, j = np.zeros((2, len(left_ids)), np.int64)
        while len(pending):
            left = left_ids[pending]
            right = right_ids[pending]
            boundary_keys = (
                self._right[left, i].astype(np.int64) * self._count
                + self._left[right, j]
            )
            boundary_score = self._merge_score[boundary_keys]
            left_score = self._next_merge[left, i]
            right_score = self._next_merge[right, j]
            is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_unmerged[pending[is_merged]] = False
            active = ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            pending = pending[active]
            i = (i + (left_score >= right_score))[active]
            j = (j + (left_score < right_score))[active]
        return is_unmerged


class WordSegmenter:
    """Segments normalised words into a model's piece ids."""

    def __init__(self, model: PieceModel):
        ids = model.normal_ids()
        self._longest = max(map(len, ids))
        self._powers = HASH_BASE ** np.arange(self._longest + 1, dtype=np.uint64)
        self._unknown = model.ids_of(UNKNOWN)[0]
        self._byte_ids = model.byte_ids()

        padded = "".join(piece.ljust(self._longest) for piece in ids)
        hashes = _prefix_hashes(_code_points(padded).reshape(len(ids), self._longest))
        keys = hashes[np.arange(len(ids)), [len(piece) for piece in ids]]
        self._piece_with_hash = SortedLookup(keys, np.array(list(ids.values())), -1)

        bigram_codes = _code_points(
            "".join({a + b for piece in ids for a, b in pairwise(piece)})
        )
        bigram_keys = _pair_keys(bigram_codes[::2], bigram_codes[1::2])
        self._is_joined = SortedLookup(
            bigram_keys, np.ones(len(bigram_keys), bool), False
        )

        self._merges = BpeMerges(model) if model.is_bpe else None
        if self._merges:
            scores = np.where(self._merges.producible, 0, -np.inf)
        else:
            scores = model.scores.copy()
            scores[self._unknown] = scores[model.ids_of(NORMAL)].min() - UNKNOWN_PENALTY
        # Out-of-vocabulary substrings have id -1, which indexes this trailing sentinel score.
        self._scores = np.append(scores, -np.inf)

    def segment(self, words: pa.Array) -> pa.ListArray:
        """Return the piece ids of each word. ``words`` must not be empty."""
        lengths = pc.utf8_length(words).to_numpy()
        codes = _code_points("".join(words.to_pylist()))
        char_to_word = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        starts = self._independent_parts(codes, char_to_word, lengths)
        sizes = np.diff(starts, append=len(codes))

        # Id of the piece that ends at each character, or -1 if there is none.
        id_by_end = np.full(len(codes), -1, np.int32)
        for batch in _bucket_by_size(sizes):
            char_indices = starts[batch, None] + np.arange(sizes[batch].max())
            last_ids, backpointers = self._search(codes.take(char_indices, mode="clip"))
            rows = np.arange(len(batch))
            positions = sizes[batch]
            while len(rows):
                id_by_end[char_indices[rows, positions - 1]] = last_ids[rows, positions]
                positions = backpointers[rows, positions]
                rows = rows[positions > 0]
                positions = positions[positions > 0]
        ends = np.flatnonzero(id_by_end >= 0)
        word_indices, ids = self._with_unknowns_spelt(
            char_to_word[ends], id_by_end[ends], codes[ends]
        )
        return to_list_array(np.bincount(word_indices, minlength=len(lengths)), ids)

    def _independent_parts(
        self, codes: np.ndarray, char_to_word: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return chunk offsets: word starts, plus splits in long words at bigrams no piece contains."""
        is_start = np.diff(char_to_word, prepend=-1) != 0
        interior = np.flatnonzero(
            (lengths > LONG_WORD_LENGTH)[char_to_word] & ~is_start
        )
        is_start[interior] = ~self._is_joined[
            _pair_keys(codes[interior - 1], codes[interior])
        ]
        return np.flatnonzero(is_start)

    def _search(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the best path's last piece id and backpointer for each word and end position."""
        hashes = _prefix_hashes(codes)
        rows = np.arange(len(codes))
        best_scores = np.zeros(hashes.shape)
        last_ids, backpointers = np.full((2, *hashes.shape), self._unknown, np.int32)
        for end in range(1, hashes.shape[1]):
            # Candidates are ordered longest first, so the longest wins ties.
            min_start = max(end - self._longest, 0)
            shifted = hashes[:, min_start:end] * self._powers[end - min_start : 0 : -1]
            pieces = self._piece_with_hash[hashes[:, end, None] - shifted]
            pieces[pieces[:, -1] < 0, -1] = self._unknown
            path_scores = best_scores[:, min_start:end] + self._scores[pieces]
            if self._merges:
                word, start = np.nonzero(path_scores > -np.inf)
                is_unmerged = self._merges.stay_apart(
                    last_ids[word, min_start + start], pieces[word, start]
                )
                path_scores[word[~is_unmerged], start[~is_unmerged]] = -np.inf
            best_index = path_scores.argmax(axis=1)
            best_scores[:, end], last_ids[:, end] = (
                path_scores[rows, best_index],
                pieces[rows, best_index],
            )
            backpointers[:, end] = min_start + best_index
        return last_ids, backpointers

    def _with_unknowns_spelt(
        self, word_indices: np.ndarray, ids: np.ndarray, last_codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices and ids after applying byte fallback or collapsing unknown runs."""
        is_unknown = ids == self._unknown
        if len(self._byte_ids):
            unknown_codes = last_codes[is_unknown]
            repeats = np.ones(len(ids), np.int64)
            repeats[is_unknown] += np.searchsorted(
                UTF8_LENGTH_BOUNDARIES, unknown_codes, side="right"
            )
            word_indices, ids, is_unknown = (
                np.repeat(x, repeats) for x in (word_indices, ids, is_unknown)
            )
            utf8_bytes = unknown_codes.tobytes().decode("utf-32-le").encode()
            ids[is_unknown] = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        elif len(ids):
            # Collapse consecutive unknown characters within a word into one unknown piece.
            is_repeat = np.r_[
                False,
                is_unknown[1:]
                & is_unknown[:-1]
                & (word_indices[1:] == word_indices[:-1]),
            ]
            word_indices, ids = word_indices[~is_repeat], ids[~is_repeat]
        return word_indices, ids


def _bucket_by_size(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield bounded batches of indices, bucketed by exact size if short and similar size if long."""
    log_buckets = np.ceil(4 * np.log2(sizes / LONG_WORD_LENGTH)).astype(np.int64)
    buckets = np.where(log_buckets > 0, LONG_WORD_LENGTH + log_buckets, sizes)
    for bucket in np.flatnonzero(np.bincount(buckets)):
        indices = np.flatnonzero(buckets == bucket)
        batch_size = np.clip(
            CHARACTERS_PER_GROUP // sizes[indices].max(), 1, WORDS_PER_GROUP
        )
        yield from np.split(indices, range(batch_size, len(indices), batch_size))


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.int64) << 32 | second


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Compute the hash of every prefix of each row, from the empty prefix to the full row."""
    hashes = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
    for end in range(codes.shape[1]):
        hashes[:, end + 1] = hashes[:, end] * HASH_BASE + codes[:, end] + np.uint64(1)
    return hashes
