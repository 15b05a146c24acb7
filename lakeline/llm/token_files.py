"""Compressed token id files with random access to individual documents.

Short documents compress poorly on their own, so all documents share one zstandard dictionary
trained on serialised token id arrays. An output folder contains:

- ``dictionary.zstd``;
- ``shard-NNNNNN.bin``: a header with the dictionary's SHA-256, then one frame per document;
- ``index``: a Parquet table with each document's shard, byte range and token offset;
- ``manifest.json``: the token id dtype, the dictionary's SHA-256 and the number of shards. It is
  written last, so a folder without it is incomplete.
"""

import hashlib
import json
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.llm.files import create_output_folder, open_file, whole_file
from lakeline.llm.tables import bounded_sample, select_id_and_text, store
from lakeline.llm.tokens import ID_TYPE, broadcast_file, text_encoder
from lakeline.llm.workers import SLICE_BYTES, Batches, map_batches, slice_batches
from lakeline.sources.folders import Folder

MAGIC = b"TOKZ\x01"
DICTIONARY = "dictionary.zstd"
INDEX = "index"
MANIFEST = "manifest.json"
INDEX_SCHEMA = "doc_id bigint, shard int, offset bigint, size bigint, n_tokens bigint, start bigint"

# Minimum sample size that zstandard needs to train a dictionary.
MIN_TRAINING_DOCUMENTS = 16
MIN_TRAINING_BYTES = 4096


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    dictionary_bytes: int = 112_640,
    training_documents: int = 2_000,
    level: int = 3,
    training_bytes: int = 16 << 20,
    shard_bytes: int = 256 << 20,
) -> None:
    """Tokenise ``docs``, append ``end_id`` to each and write them to ``path`` in ``doc_id`` order.

    The dictionary is trained on the full token arrays of up to ``training_documents`` documents,
    totalling at most ``training_bytes``; sampled documents that do not fit are skipped. The
    dictionary affects only file size, never the decoded content. If the sample is too small to
    train on, it is used as a raw dictionary; the manifest's ``dictionary_kind`` records which.

    The shard count is chosen so that shards average at most ``shard_bytes`` of input text.

    Null or empty text is written as just ``end_id``, and each text is one frame regardless of
    length. Every row is written: null ids sort first, and rows with the same id are adjacent. Empty
    input produces files with no documents. Other columns are ignored. ``path`` must be new or
    empty.
    """
    spark = docs.sparkSession
    folder = create_output_folder(spark, path)
    tokenizer_broadcast = broadcast_file(spark, tokenizer_path)
    max_token_id = max(text_encoder(tokenizer_broadcast.value).largest_id, end_id)
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"
    texts = select_id_and_text(docs)

    def tokenize(column: pa.Array) -> list[np.ndarray]:
        token_arrays = text_encoder(tokenizer_broadcast.value).documents(column, end_id)
        return [ids.astype(id_type) for ids in token_arrays]

    def build_training_samples(batches: Batches) -> Batches:
        remaining_bytes = training_bytes
        for batch in slice_batches(batches, "text"):
            samples = []
            for ids in tokenize(batch["text"]):
                if ids.nbytes <= remaining_bytes:
                    samples.append(ids.tobytes())
                    remaining_bytes -= ids.nbytes
            yield pa.record_batch({"ids": pa.array(samples, pa.binary())})

    # Coalesce to one partition so that ``training_bytes`` limits the whole sample.
    sample_df = bounded_sample(texts, "doc_id", training_documents).coalesce(1)
    rows = map_batches(sample_df, build_training_samples, "ids binary").collect()
    kind, dictionary = _train_dictionary(
        [bytes(r.ids) for r in rows], dictionary_bytes, level
    )
    folder.create_file(DICTIONARY, dictionary)
    dict_broadcast = spark.sparkContext.broadcast(dictionary)
    folder_path = folder.path

    def write_shard(batches: Batches) -> Batches:
        slices = slice_batches(batches, "text")
        if (first_batch := next(slices, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        dict_data = dict_broadcast.value
        compressor = zstandard.ZstdCompressor(
            level,
            zstandard.ZstdCompressionDict(dict_data),
            write_checksum=True,
            write_dict_id=False,
        )
        token_offset = 0
        with whole_file(_shard_path(folder_path, shard)) as file:
            offset = file.write(_build_header(dict_data))
            for batch in chain([first_batch], slices):
                token_arrays = tokenize(batch["text"])
                sizes = np.array(
                    [file.write(compressor.compress(ids)) for ids in token_arrays]
                )
                token_counts = np.array([len(ids) for ids in token_arrays])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": np.full(len(batch), shard, np.int32),
                        "offset": offset + sizes.cumsum() - sizes,
                        "size": sizes,
                        "n_tokens": token_counts,
                        "start": token_offset + token_counts.cumsum() - token_counts,
                    }
                )
                offset, token_offset = (
                    offset + sizes.sum(),
                    token_offset + token_counts.sum(),
                )

    partitioned = _partition_into_shards(texts, shard_bytes)
    frame_index = store(
        map_batches(partitioned, write_shard, INDEX_SCHEMA), "token-frames"
    )
    _with_global_starts(frame_index).write.parquet((folder / INDEX).path)
    manifest = {
        "id_type": id_type,
        "dictionary_kind": kind,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "shards": frame_index.select("shard").distinct().count(),
    }
    folder.create_file(MANIFEST, json.dumps(manifest).encode())


def read_token_files(
    spark: SparkSession, path: str, where: Column | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset) and ``ids`` from ``path``.

    ``ids`` holds little-endian unsigned 32-bit integers. ``where`` is a predicate on the index,
    for example on ``doc_id`` or ``n_tokens``; only the bytes of matching documents are read. A
    dictionary that does not match the shards, or a corrupt frame, raises an error.
    """
    folder = Folder(spark, Folder(spark, path).qualified())
    manifest = json.loads(folder.read_bytes(MANIFEST))
    dictionary = folder.read_bytes(DICTIONARY)
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"the dictionary in {path} is not the one that its manifest names"
        )
    dict_broadcast = spark.sparkContext.broadcast(dictionary)
    folder_path = folder.path

    def read_frames(batches: Batches) -> Batches:
        for batch in batches:
            for shard, entries in groupby(batch.to_pylist(), itemgetter("shard")):
                shard_path = _shard_path(folder_path, shard)
                yield from _read_shard(
                    shard_path, entries, dict_broadcast, manifest["id_type"]
                )

    index = spark.read.schema(INDEX_SCHEMA).parquet((folder / INDEX).path)
    index = index if where is None else index.filter(where)
    # The index is tiny compared with the shards, so its input splits would give too few tasks.
    index = index.repartitionByRange(max(manifest["shards"], 1), "start")
    index = index.sortWithinPartitions("start")
    return map_batches(index, read_frames, "doc_id bigint, start bigint, ids binary")


def _partition_into_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Range-partition and sort by id. Spark coalesces small partitions but never adds more."""
    sort_keys = ["doc_id", F.xxhash64("text")]
    num_shards = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // shard_bytes + 1
    if num_shards > int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return texts.repartitionByRange(num_shards, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
    return texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def _train_dictionary(samples: list[bytes], size: int, level: int) -> tuple[str, bytes]:
    if (
        len(samples) < MIN_TRAINING_DOCUMENTS
        or sum(map(len, samples)) < MIN_TRAINING_BYTES
    ):
        return "raw samples", b"".join(samples)[:size]
    return (
        "trained",
        zstandard.train_dictionary(size, samples, k=256, d=6, level=level).as_bytes(),
    )


def _with_global_starts(frame_index: DataFrame) -> DataFrame:
    """Add the token count of preceding shards to ``start``. The window sees one row per shard."""
    preceding = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shard_offsets = (
        frame_index.groupBy("shard")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select(
            "shard",
            F.coalesce(F.sum("tokens").over(preceding), F.lit(0)).alias("before"),
        )
    )
    return (
        frame_index.join(shard_offsets, "shard")
        .withColumn("start", F.col("start") + F.col("before"))
        .select(*frame_index.columns)
        .sortWithinPartitions("shard", "offset")
    )


def _read_shard(
    path: str, entries: Iterator[dict], dictionary: Broadcast, id_type: str
) -> Batches:
    header = _build_header(dictionary.value)
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary.value)
    )
    with open_file(path) as file:
        if file.read_at(len(header), 0) != header:
            raise ValueError(f"{path} was not written with this dictionary")
        for group in _group_adjacent_frames(entries):
            base_offset = group[0]["offset"]
            data = memoryview(
                file.read_at(sum(entry["size"] for entry in group), base_offset)
            )
            frames = (
                data[entry["offset"] - base_offset :][: entry["size"]]
                for entry in group
            )
            arrays = (
                np.frombuffer(decompressor.decompress(frame), id_type)
                for frame in frames
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        [entry["doc_id"] for entry in group], pa.int64()
                    ),
                    "start": [entry["start"] for entry in group],
                    "ids": [ids.astype(ID_TYPE).tobytes() for ids in arrays],
                }
            )


def _group_adjacent_frames(entries: Iterator[dict]) -> Iterator[list[dict]]:
    """Yield groups of contiguous frames to fetch in one read, each with a bounded token count."""
    group, end_offset, num_tokens = [], None, 0
    for entry in entries:
        if group and (
            entry["offset"] != end_offset or num_tokens * ID_TYPE.itemsize > SLICE_BYTES
        ):
            yield group
            group, num_tokens = [], 0
        group.append(entry)
        end_offset = entry["offset"] + entry["size"]
        num_tokens = num_tokens + entry["n_tokens"]
    yield group


def _build_header(dictionary: bytes) -> bytes:
    return MAGIC + hashlib.sha256(dictionary).digest()


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.bin"
