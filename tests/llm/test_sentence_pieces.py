import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lakeline.llm import queries
from lakeline.llm.piece_model import BPE, CONTROL, NORMAL, UNIGRAM, UNKNOWN, PieceModel
from lakeline.llm.sentence_pieces import (
    PieceCodec,
    decode_pieces,
    encode_pieces,
    piece_codec,
)
from lakeline.llm.tokens import get_tokenizer_path
from lakeline.llm.viterbi import WordSegmenter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_table,
    add_conflicting_columns,
)

MODEL_PATH = get_tokenizer_path("piece_bpe_32k.model")
MODEL_BYTES = Path(MODEL_PATH).read_bytes()
REFERENCE_PROCESSOR = SentencePieceProcessor(model_proto=MODEL_BYTES)


def build_model_proto(model_type: int, scores: dict[str, float]) -> bytes:
    """Serialize a model with the given pieces, no byte fallback and whitespace normalization."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        numeric_fields = b"\x15" + struct.pack("<f", score) + bytes([0x18, piece_type])
        return encode_field(1, encode_field(1, text.encode()) + numeric_fields)

    special = (
        encode_piece("<unk>", 0, UNKNOWN)
        + encode_piece("<s>", 0, CONTROL)
        + encode_piece("</s>", 0, CONTROL)
    )
    normal = b"".join(
        encode_piece(text, score, NORMAL) for text, score in scores.items()
    )
    return (
        special
        + normal
        + encode_field(2, bytes([0x18, model_type]))
        + encode_field(3, encode_field(1, b"identity"))
    )


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
@pytest.mark.parametrize("seed", range(5))
def test_random_models_match_sentencepiece(kind, seed):
    rng = random.Random(seed)
    multi_char_pieces = (
        rng.choice("▁abc") + "".join(rng.choices("abc", k=k)) for k in [1, 2, 3, 4] * 15
    )
    pieces = dict.fromkeys([*"▁abc", *multi_char_pieces])
    # Scores are exactly representable in float32. BPE uses few distinct scores to force merge ties.
    score_levels = 8 if kind == BPE else 4096
    model = build_model_proto(
        kind, {piece: -rng.randint(1, score_levels) / 512 for piece in pieces}
    )
    texts = ["".join(rng.choices("aabbcc ?", k=rng.randint(0, 40))) for _ in range(500)]
    texts += ["".join(rng.choices("aaabbbccc?", k=size)) for size in range(20, 400, 3)]
    reference = SentencePieceProcessor(model_proto=model)
    codec = PieceCodec(model)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert codec.decode(ids).to_pylist() == reference.decode(ids.to_pylist())


@settings(max_examples=200, deadline=None)
@given(st.text(st.characters(codec="utf-8") | st.sampled_from("   \n=-the▁")))
def test_arbitrary_text_matches_sentencepiece_and_round_trips(text):
    ids = piece_codec(MODEL_BYTES).encode(pa.array([text]))
    assert ids.to_pylist() == [REFERENCE_PROCESSOR.encode(text)]
    assert piece_codec(MODEL_BYTES).decode(ids).to_pylist() == [text.replace("▁", " ")]


def test_text_without_spaces_needs_few_search_steps(monkeypatch):
    rng, step_counts = random.Random(0), []
    # Random characters simulate Chinese paragraphs and long identifiers.
    alphabets = ["".join(map(chr, range(0x4E00, 0x5200))) + "，。", "thearnoisd"]
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in alphabets
        for n in range(700, 900)
    ]

    def search_spy(self, codes, original_search=WordSegmenter._search):
        step_counts.append(codes.shape[1])
        return original_search(self, codes)

    monkeypatch.setattr(WordSegmenter, "_search", search_spy)
    assert piece_codec(MODEL_BYTES).encode(
        pa.array(texts)
    ).to_pylist() == REFERENCE_PROCESSOR.encode(texts)
    assert sum(step_counts) < sum(map(len, texts)) / 100


def test_very_long_word_matches_sentencepiece():
    word = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz漢", k=100_000))
    assert piece_codec(MODEL_BYTES).encode(pa.array([word])).to_pylist() == [
        REFERENCE_PROCESSOR.encode(word)
    ]


def test_decode_skips_control_ids_and_nulls_and_replaces_invalid_utf8():
    hello_ids = REFERENCE_PROCESSOR.encode("hello")
    lead_byte_id = REFERENCE_PROCESSOR.piece_to_id("<0xC3>")
    ids = pa.array(
        [[1, *hello_ids, 2], None, [None, *hello_ids], [lead_byte_id]],
        pa.list_(pa.int32()),
    )
    assert piece_codec(MODEL_BYTES).decode(ids).to_pylist() == [
        "hello",
        "",
        "hello",
        "�",
    ]
    with pytest.raises(IndexError):
        piece_codec(MODEL_BYTES).decode(pa.array([[32_000]]))


def test_rejects_model_with_pieces_spanning_words():
    with pytest.raises(ValueError, match="span words"):
        PieceModel.parse(build_model_proto(UNIGRAM, {"a": -1, "a▁a": -1}))


def test_edge_case_documents_round_trip(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    docs = add_conflicting_columns(documents(spark, rows))
    encoded = encode_pieces(
        docs.withColumn("ids", docs.doc_id), MODEL_PATH, verify=True
    )
    assert encoded.columns == [*docs.columns, "ids", "round_trip"]
    encoded_rows = encoded.collect()
    assert len(encoded_rows) == len(rows)
    assert all(
        row.ids == REFERENCE_PROCESSOR.encode(row.text or "") and row.round_trip
        for row in encoded_rows
    )

    pairs = [(row.text or "", row.ids) for row in encoded_rows]
    ids_df = spark.createDataFrame(pairs, "was string, ids array<int>")
    assert all(
        row.text == row.was for row in decode_pieces(ids_df, MODEL_PATH).collect()
    )


def test_empty_input_returns_no_rows(spark):
    encoded = encode_pieces(documents(spark, []), MODEL_PATH)
    assert decode_pieces(encoded, MODEL_PATH).collect() == []


def test_sample_corpus_matches_sentencepiece(spark, sample_dir):
    expected = {
        d["doc_id"]: REFERENCE_PROCESSOR.encode(d["text"])
        for d in read_table(sample_dir, "documents")
    }
    rows = queries.sentence_piece_ids(spark, sample_dir).collect()
    assert {row.doc_id: row.ids for row in rows} == expected
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
