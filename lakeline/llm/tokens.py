"""Executor-side tokenisation, with a cache so that each distinct word is encoded only once."""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lakeline.llm.workers import kept_between_tasks

# Token id format in binary columns: little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

ID_LIST_TYPE = pa.list_(pa.int32())

# Per-worker memory limit for cached words and their token ids.
CACHED_BYTES = 64 << 20

# The cache is stored in chunks of at least this size, so that appending never copies all of it.
PART_BYTES = 1 << 20

# Maximum uncached words per tokenizer call. Its results use a lot of memory until they are freed.
WORDS_PER_CALL = 2_000

# A tokenizer is assumed to ignore whitespace if it encodes this the same whole and word by word.
SPACING_PROBE = " It's one,  two\nthree\t4 5\x0b.\x0c\r\nof the end. "


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file. Its size depends on the vocabulary, not on the data volume."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def to_list_array(lengths: np.ndarray, ids: np.ndarray) -> pa.ListArray:
    """Split ``ids`` into consecutive lists of the given lengths."""
    offsets = np.r_[0, np.cumsum(lengths)].astype(np.int32)
    return pa.ListArray.from_arrays(offsets, ids.astype(np.int32, copy=False))


class WordCache:
    """Encodes texts already split into words, calling ``encode_words`` only on cache misses."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]):
        self._encode_words = encode_words
        self._words = [pa.array([], pa.string())]
        self._ids = [pa.array([], ID_LIST_TYPE)]

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the concatenated token ids for each list of words."""
        dict_encoded = texts.flatten().cast(pa.string()).dictionary_encode()
        ids_by_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        word_offsets = pc.subtract(texts.offsets, texts.offsets[0])
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_offsets), ids_by_word.values
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        # Build the hash table on the input words, which is cheap, and probe it with the cache.
        matches = pc.index_in(pa.chunked_array(self._words), distinct_words)
        hit_indices = matches.drop_null().to_numpy()
        is_new = np.ones(len(distinct_words), bool)
        is_new[hit_indices] = False
        ids = pa.chunked_array(self._ids).filter(matches.is_valid()).chunks
        if is_new.any():
            new_words = distinct_words.filter(is_new)
            ids.append(self._encode_words(new_words))
            self._add(new_words, ids[-1])
        take_indices = np.empty(len(distinct_words), np.int64)
        take_indices[np.r_[hit_indices, np.flatnonzero(is_new)]] = np.arange(
            len(distinct_words)
        )
        return pa.chunked_array(ids, ID_LIST_TYPE).combine_chunks().take(take_indices)

    def _add(self, words: pa.Array, ids: pa.ListArray) -> None:
        # Frequent words appear early, so a full cache skips new entries instead of evicting.
        if (
            sum(chunk.nbytes for chunk in (*self._words, *self._ids, words, ids))
            > CACHED_BYTES
        ):
            return
        if self._words[-1].nbytes + self._ids[-1].nbytes < PART_BYTES:
            words = pa.concat_arrays([self._words.pop(), words])
            ids = pa.concat_arrays([self._ids.pop(), ids])
        self._words.append(words)
        self._ids.append(ids)


class TextEncoder:
    """Wraps a ``tokenizers`` model, encoding without special tokens, truncation or padding."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._cache = WordCache(self._encode_words)
        probe = pa.array([SPACING_PROBE])
        self._by_word = self._encode_by_word(probe) == self._encode_whole(probe)

    def documents(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """Yield each text's token ids followed by ``end_id``. ``texts`` must not contain nulls."""
        encoded = (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy().astype(ID_TYPE), offsets[1:], end_id)
        for start, end in pairwise((offsets + np.arange(len(offsets))).tolist()):
            yield ids[start:end]

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode
        return pa.array(
            [encode(t, add_special_tokens=False).ids for t in texts.to_pylist()],
            ID_LIST_TYPE,
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        return self._cache.encode(pc.ascii_split_whitespace(texts))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        chunks = []
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                " ".join(batch.to_pylist()), add_special_tokens=False
            )
            token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            word_ends = np.cumsum(pc.utf8_length(batch).to_numpy() + 1)
            lengths = np.diff(token_starts.searchsorted(word_ends), prepend=0)
            chunks.append(to_list_array(lengths, np.array(encoding.ids, np.int32)))
        return pa.concat_arrays(chunks)


@kept_between_tasks
def text_encoder(definition: bytes) -> TextEncoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return TextEncoder(definition)
