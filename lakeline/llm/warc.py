"""Write web pages as WARC archives and read any ``.warc.gz`` file in parallel.

Each record is a separate gzip member, so an archive is splittable without an index. A task scans
its byte range for the gzip magic bytes, validates each candidate by decoding it, and reads the
records that start within its range, even if they end beyond it.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.llm.files import create_output_folder, open_file, whole_file
from lakeline.llm.tables import store, text_or_empty, with_group_summary
from lakeline.llm.workers import SLICE_BYTES, Batches, map_batches, slice_batches
from lakeline.operators.joins import is_broadcastable, split_by_keys
from lakeline.sources.folders import Folder

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"

# WARC extension fields that link records to their source rows.
PAGE_ID = "WARC-Page-ID"
REFERRED_PAGE_ID = "WARC-Refers-To-Page-ID"

# Characters that are not percent-encoded in a URI.
URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;=~"

# Deflate stores incompressible data verbatim, in blocks of at most this many bytes. An archive
# nested in a payload can therefore look like valid records, but never for longer than this.
STORED_BLOCK_BYTES = 65_535

# Marker files indicating that a write to an archive folder has started and has completed.
STARTED, COMPLETE = "_STARTED", "_SUCCESS"

# The ``record_type`` of a corrupt byte range that was skipped.
DAMAGED = "damaged"

READ_BYTES = 1 << 20
INFLATE_BYTES = 1 << 13

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "headers": pa.map_(pa.string(), pa.string()),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured: datetime | None = None,
    level: int = 4,
) -> None:
    """Write each row of ``pages`` as a WARC record under ``path``, one archive per partition.

    The payload is ``html`` encoded as UTF-8. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest ``page_id`` is stored as a response, and the others as
    revisit records that refer to it. All records are dated ``captured``, which defaults to now.

    A null ``html`` becomes an empty payload, and a null ``url`` becomes ``urn:page:<page_id>``. Rows
    with a null id are always responses, and duplicate rows produce identical records. Each page is
    one record regardless of length, and empty input produces no archives. Other columns are ignored.

    ``path`` must be a new location, and cannot be read until the write completes.
    """
    folder = create_output_folder(pages.sparkSession, path)
    folder.create_file(STARTED, b"")
    output_dir = folder.path
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_archive(batches: Batches) -> Batches:
        slices = slice_batches(batches, "payload")
        if (first_slice := next(slices, None)) is None:
            return
        file_path = f"{output_dir}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        with whole_file(file_path) as file:
            for batch in chain([first_slice], slices):
                for page in batch.to_pylist():
                    file.write(
                        zlib.compress(_serialize_record(page, date), level, GZIP_WBITS)
                    )
        yield pa.record_batch({"file": [file_path]})

    records = attach_originals(pages, min_revisit_bytes)
    map_batches(records, write_archive, "file string").write.format("noop").mode(
        "append"
    ).save()
    folder.create_file(COMPLETE, b"")


def attach_originals(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Return each page with its ``payload``, ``content`` digest, and any ``original`` it revisits.

    If the revisits are too large to broadcast, a key filter lets the other pages bypass the join so
    that their payloads are not shuffled. The filter has a fixed size, so it excludes few pages once
    there are hundreds of millions of revisits. The result is the same either way.
    """
    payload = text_or_empty("html").cast("binary").alias("payload")
    df = pages.select(F.col("page_id").cast("bigint"), "url", payload)
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    revisits = _find_revisits(df, min_revisit_bytes)
    join_keys = ["page_id", "content"]
    if is_broadcastable(revisits):
        return df.join(revisits, join_keys, "left")
    candidates, unmatched = split_by_keys(df, revisits, ["page_id"])
    return candidates.join(revisits, join_keys, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def read_archives(
    spark: SparkSession,
    path: str,
    split_bytes: int = 16 << 20,
    skip_damage: bool = False,
) -> DataFrame:
    """Recursively read all records from the ``.warc.gz`` files under ``path``, split by byte range.

    The result follows ``RECORD_SCHEMA``. ``headers`` holds the WARC fields under lowercase names.
    ``payload`` is the body for HTTP messages and the whole block otherwise; its size and unprefixed
    base32 SHA-1 are computed from it. Revisits have no payload, so both come from their headers.
    ``page_id`` and ``refers_to`` are null for archives written by other tools.

    Corrupt bytes raise an error. With ``skip_damage``, each corrupt range instead produces a row of
    type ``damaged`` with its length in ``payload_bytes``, and the records on both sides are kept.
    Corrupt ranges less than ``STORED_BLOCK_BYTES`` apart are merged. A partially written folder
    always raises an error.
    """
    if (folder := Folder(spark, path)).exists(STARTED) and not folder.exists(COMPLETE):
        raise ValueError(f"the archives in {path} were not written to their end")
    files = spark.read.format("binaryFile").options(pathGlobFilter="*.warc.gz")
    files = (
        files.option("recursiveFileLookup", "true")
        .load(path)
        .filter(F.col("length") > 0)
    )
    starts = F.sequence(
        F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(split_bytes)
    )
    ranges = store(
        files.select("path", F.explode(starts).alias("start")), "archive-ranges"
    )

    def read_ranges(batches: Batches) -> Batches:
        for batch in batches:
            for file_path, start in zip(*batch.to_pydict().values(), strict=True):
                with open_file(file_path) as file:
                    members = ArchiveReader(file, file_path).owned(
                        start, start + split_bytes, skip_damage
                    )
                    yield from _members_to_batches(file_path, members)

    partitioned_ranges = ranges.repartition(max(ranges.count(), 1))
    return map_batches(partitioned_ranges, read_ranges, RECORD_SCHEMA)


class GzipMember(NamedTuple):
    """A gzip member containing one WARC record."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


class ArchiveReader:
    """Reads records from an open archive, starting at any byte offset."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer = memoryview(b"")
        self._buffer_start = 0

    def owned(self, start: int, end: int, skip_damage: bool) -> Iterator[GzipMember]:
        """Yield the records starting in ``[start, end)``, plus any that later ranges would miss."""
        end = min(end, self._size)
        offset = self._find_records(start, end) if start else 0
        if offset is None:
            return
        # Read past the end until a later range can sync, which it never can just before corruption.
        while offset < end or not self._starts_records(offset):
            if not (member := self._member_at(offset)):
                if not skip_damage:
                    raise ValueError(
                        f"{self._name} has no valid record at byte {offset}"
                    )
                resume_offset = self._find_records(offset + 1, self._size) or self._size
                member = GzipMember(offset, resume_offset, {"warc-type": DAMAGED}, b"")
            yield member
            offset = member.end

    def _find_records(self, start: int, end: int) -> int | None:
        for chunk_start in range(start, end, READ_BYTES):
            size = min(READ_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1
            data = self._file.read_at(min(size, self._size - chunk_start), chunk_start)
            for match in re.finditer(GZIP_MAGIC, data):
                if self._starts_records(chunk_start + match.start()):
                    return chunk_start + match.start()
        return None

    def _starts_records(self, start: int) -> bool:
        """Check that valid records run from ``start`` to EOF or for longer than a nested archive could."""
        offset = start
        while offset < min(start + STORED_BLOCK_BYTES + 1, self._size):
            if not (member := self._member_at(offset)):
                return False
            offset = member.end
        return True

    def _member_at(self, start: int) -> GzipMember | None:
        """Return the member at ``start``, or None if it fails its checksum or is malformed."""
        decompressor = zlib.decompressobj(GZIP_WBITS)
        content = bytearray()
        offset = start
        while not decompressor.eof:
            if not (data := self._bytes_at(offset)):
                return None
            offset += len(data)
            try:
                content += decompressor.decompress(data)
            except zlib.error:
                return None
            if len(content) >= 16 and not VERSION_LINE.match(content):
                return None
        raw_header, _, body = bytes(content).partition(BLANK_LINE)
        headers = _parse_header_fields(raw_header)
        length = _parse_int(headers.get("content-length"))
        if not VERSION_LINE.match(raw_header) or length is None or length > len(body):
            return None
        if body[length:].strip(b"\r\n"):
            raise ValueError(f"{self._name} is not compressed record by record")
        return GzipMember(
            start, offset - len(decompressor.unused_data), headers, body[:length]
        )

    def _bytes_at(self, offset: int) -> memoryview:
        if not 0 <= offset - self._buffer_start < len(self._buffer):
            data = self._file.read_at(min(READ_BYTES, self._size - offset), offset)
            self._buffer, self._buffer_start = memoryview(data), offset
        return self._buffer[offset - self._buffer_start :][:INFLATE_BYTES]


def _find_revisits(df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the pages with a duplicate payload, each with the ``original`` page that stores it."""
    eligible = df.filter(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    )
    eligible = eligible.select(
        "page_id", "content", F.struct("page_id", "url").alias("page")
    )
    duplicates = with_group_summary(
        store(eligible, "payloads"),
        ["content"],
        ["page_id"],
        {"original": (F.max, "page")},
        2,
    )
    revisits = duplicates.filter(F.col("page_id") != F.col("original.page_id"))
    return store(
        revisits.select("page_id", "content", "original").distinct(), "revisits"
    )


def _serialize_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, page["content"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{_sha1_base32(payload)}",
        PAGE_ID: page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, page["content"], date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            REFERRED_PAGE_ID: original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, BLANK_LINE])


def _make_record_id(page: dict, content_digest: bytes, date: str) -> str:
    """Build a deterministic id, so revisits can derive their original's id and retries reuse it."""
    name = f"{date} {page['page_id']} {page['url']} {content_digest.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or f"urn:page:{page['page_id']}", URI_SAFE_CHARACTERS)


def _sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_header_fields(raw_header: bytes) -> dict[str, str]:
    """Parse the fields that follow the first line of a WARC or HTTP header."""
    lines = re.sub(r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None


def _members_to_batches(name: str, members: Iterator[GzipMember]) -> Batches:
    rows, batch_bytes = [], 0
    for member in members:
        rows.append(_member_to_row(name, member))
        batch_bytes += len(member.block) + member.end - member.start
        if batch_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _member_to_row(name: str, member: GzipMember) -> dict:
    headers = member.headers
    http_header = b""
    payload = member.block
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(BLANK_LINE)
    if headers.get("warc-type") == "revisit":
        payload = None
        size = _parse_int(_parse_header_fields(http_header).get("content-length"))
        digest = (
            headers.get("warc-payload-digest", "").partition("sha1:")[2].upper() or None
        )
    elif headers.get("warc-type") == DAMAGED:
        payload = None
        size = member.end - member.start
        digest = None
    else:
        size, digest = len(payload), _sha1_base32(payload)
    return {
        "file": name,
        "offset": member.start,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_int(headers.get(PAGE_ID.lower())),
        "refers_to": _parse_int(headers.get(REFERRED_PAGE_ID.lower())),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
        "headers": headers,
    }
