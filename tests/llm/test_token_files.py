import json
import zlib
from itertools import accumulate

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from lakeline.llm import queries, token_files
from lakeline.llm.token_files import read_token_files, write_token_files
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
TEXTS = [*EDGE_CASE_TEXTS, *(prose(seed, 12) for seed in range(600))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("token files")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs = add_conflicting_columns(documents(spark, TEXTS))
        write_token_files(docs, str(path), TOKENIZER, end_id=2, dictionary_bytes=8_000)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return path


def test_round_trip_preserves_document_order_across_shards(spark, folder):
    assert len(list(folder.glob("shard-*.bin"))) > 1
    rows = read_token_files(spark, str(folder)).orderBy("doc_id").collect()
    expected = reference_token_ids(TEXTS, 2)
    assert [unpack_ids(row.ids) for row in rows] == expected
    assert [row.start for row in rows] == [0, *accumulate(map(len, expected))][:-1]


def test_shard_count_scales_with_input_size_beyond_shuffle_partitions(spark, tmp_path):
    texts = TEXTS[len(EDGE_CASE_TEXTS) :]
    shard_bytes = len("".join(texts).encode()) // 20 + 1
    write_token_files(
        documents(spark, texts), str(tmp_path), TOKENIZER, 2, shard_bytes=shard_bytes
    )
    assert len(list(tmp_path.glob("shard-*.bin"))) == 20
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [unpack_ids(row.ids) for row in rows] == reference_token_ids(texts, 2)


def test_reads_only_documents_matching_predicate(spark, folder):
    rows = read_token_files(
        spark, str(folder), F.col("doc_id").isin(20, 22, 500)
    ).collect()
    expected = reference_token_ids([TEXTS[20], TEXTS[22], TEXTS[500]], 2)
    assert [unpack_ids(row.ids) for row in sorted(rows)] == expected


@pytest.mark.parametrize(
    "texts, kind",
    [(["few words"] * 3, "raw samples"), (["same " * 200] * 16, "trained")],
)
def test_manifest_records_dictionary_kind(spark, tmp_path, texts, kind):
    write_token_files(documents(spark, texts), str(tmp_path), TOKENIZER, end_id=2)
    assert (
        json.loads((tmp_path / "manifest.json").read_text())["dictionary_kind"] == kind
    )


def test_dictionary_improves_compression_of_short_documents(spark, folder):
    index = spark.read.parquet(str(folder / "index")).filter(
        F.col("doc_id") >= len(EDGE_CASE_TEXTS)
    )
    stored_bytes = index.agg(F.sum("size")).first()[0]
    compress_without_dictionary = zstandard.ZstdCompressor(write_checksum=True).compress
    token_ids = reference_token_ids(TEXTS[len(EDGE_CASE_TEXTS) :], 2)
    payloads = (b"".join(i.to_bytes(2, "little") for i in ids) for ids in token_ids)
    assert stored_bytes < 0.85 * sum(
        len(compress_without_dictionary(payload)) for payload in payloads
    )


@pytest.mark.parametrize(
    "bound", [{}, {"training_bytes": 20_000}], ids=["default", "tight"]
)
def test_trains_dictionary_on_untruncated_documents(
    spark, tmp_path, monkeypatch, bound
):
    training_samples = []
    original_train = token_files._train_dictionary

    def train_spy(samples, *args):
        training_samples.extend(samples)
        return original_train(samples, *args)

    monkeypatch.setattr(token_files, "_train_dictionary", train_spy)
    texts = [prose(0, 20_000), *(prose(seed, 800) for seed in range(1, 12))]
    write_token_files(
        documents(spark, texts), str(tmp_path), TOKENIZER, end_id=2, **bound
    )
    payloads = {
        b"".join(i.to_bytes(2, "little") for i in ids)
        for ids in reference_token_ids(texts, 2)
    }
    if bound:
        unused_bytes = bound["training_bytes"] - sum(map(len, training_samples))
        assert set(training_samples) < payloads and 0 <= unused_bytes < min(
            map(len, payloads - set(training_samples))
        )
    else:
        assert sorted(training_samples) == sorted(payloads)


def test_preserves_large_token_ids_null_doc_ids_and_duplicate_rows(spark, tmp_path):
    docs = documents(spark, [(5, "b"), (5, "b"), (None, "a"), (-1, None)])
    write_token_files(docs, str(tmp_path), TOKENIZER, end_id=70_000)
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [(row.doc_id, row.start) for row in rows] == [
        (None, 0),
        (-1, 2),
        (5, 3),
        (5, 5),
    ]
    assert [unpack_ids(row.ids) for row in rows] == reference_token_ids(
        ["a", None, "b", "b"], 70_000
    )


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), TOKENIZER, end_id=2)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_rejects_non_empty_output_directory(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["a"]), str(folder), TOKENIZER, end_id=2)


@pytest.mark.parametrize(
    "position, message", [(10, "this dictionary"), (-2, "checksum")]
)
def test_detects_corrupted_shard(spark, tmp_path, position, message):
    write_token_files(documents(spark, [prose(1)]), str(tmp_path), TOKENIZER, end_id=2)
    [shard] = tmp_path.glob("shard-*.bin")
    # Flip one bit to deliberately corrupt the shard.
    content = bytearray(shard.read_bytes())
    content[position] ^= 1
    shard.write_bytes(content)
    with pytest.raises(PythonException, match=message):
        read_token_files(spark, str(tmp_path)).collect()


def test_stores_sample_corpus_losslessly(spark, sample_dir):
    docs = sorted(read_table(sample_dir, "documents"), key=lambda doc: doc["doc_id"])
    ids = reference_token_ids([doc["text"] for doc in docs], 2)
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (doc["doc_id"], start, len(token_ids), zlib.crc32(pack_ids(token_ids)))
        for doc, token_ids, start in zip(docs, ids, starts)
    ]
    assert (
        sorted(map(tuple, queries.stored_token_ids(spark, sample_dir).collect()))
        == expected
    )
