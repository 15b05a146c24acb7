import weakref
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeline.llm import tokens, workers
from lakeline.llm.tokens import (
    TextEncoder,
    WordCache,
    to_list_array,
    text_encoder,
    get_tokenizer_path,
)
from lakeline.llm.toxicity import window_gains
from tests.llm.corpus import EDGE_CASE_TEXTS, reference_token_ids, prose

WORD_TOKENIZER = get_tokenizer_path("word_bpe_49k.json")
DEFINITION = Path(WORD_TOKENIZER).read_bytes()
LIBRARY = Tokenizer.from_file(WORD_TOKENIZER)


def encode_texts(encoder, texts):
    return [
        ids.tolist()
        for ids in encoder.documents(pa.array(texts, pa.string()), end_id=7)
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_match_reference_tokenizer_regardless_of_whitespace_handling(name):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    encoder = TextEncoder(Path(get_tokenizer_path(name)).read_bytes())
    assert encode_texts(encoder, texts) == reference_token_ids(texts, 7, name)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" \n'sS.")), max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    expected = [
        [*LIBRARY.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert encode_texts(text_encoder(DEFINITION), texts) == expected


def test_ids_are_unchanged_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_BYTES", 4_000)
    encoder = TextEncoder(DEFINITION)
    texts = [prose(seed) for seed in range(20)]
    assert [encode_texts(encoder, [text])[0] for text in texts] == reference_token_ids(
        texts, 7
    )


def test_slice_bounds_cover_all_rows_and_limit_slice_size(monkeypatch):
    monkeypatch.setattr(workers, "SLICE_BYTES", 10)
    texts = pa.array(["aaaa", None, "bbbb", "cccc", "d" * 50, "", "e"])
    assert list(workers.slice_bounds(texts)) == [(0, 4), (4, 5), (5, 7)]


def test_worker_caches_one_operator_at_a_time():
    gains_ref = weakref.ref(window_gains(b" rude ", b" kind "))
    assert window_gains(b" rude ", b" kind ") is gains_ref()
    encoder_ref = weakref.ref(text_encoder(DEFINITION))
    assert gains_ref() is None and text_encoder(DEFINITION) is encoder_ref()
    window_gains(b" rude ", b" kind ")
    assert encoder_ref() is None


def test_cache_growth_does_not_double_peak_memory():
    def encode_as_integers(words):
        return to_list_array(
            np.ones(len(words), int), words.cast(pa.int32()).to_numpy()
        )

    cache = WordCache(encode_as_integers)
    pool = pa.proxy_memory_pool(pa.default_memory_pool())
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pool)
    try:
        for batch_start in range(0, 300_000, 5_000):
            expected_ids = [
                0,
                batch_start // 2,
                *range(batch_start, batch_start + 5_000),
            ]
            words = pa.array([[f"{token_id:0100}" for token_id in expected_ids]])
            assert cache.encode(words).to_pylist() == [expected_ids]
        allocated_bytes = pool.bytes_allocated()
        peak_bytes = pool.max_memory()
    finally:
        pa.set_memory_pool(original_pool)
        # Release the buffers first, since the memory pool must outlive its allocations.
        cache = words = None
    assert peak_bytes < 1.5 * allocated_bytes
