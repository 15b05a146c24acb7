import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from lakeline.llm import queries
from lakeline.llm.files import whole_file
from lakeline.llm.warc import (
    ArchiveReader,
    read_archives,
    attach_originals,
    write_archives,
)
from lakeline.operators import joins
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, read_table, add_conflicting_columns
from tests.physical import (
    get_executed_plan_nodes,
    count_shuffled_rows,
    without_broadcasts,
)


def pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).repartition(3)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def member(block: bytes, level: int = 6) -> bytes:
    """Build a gzip member holding one WARC record, as a third-party writer might format it."""
    header = b"WARC/1.0\r\nwarc-type: resource\r\nNote: folded\r\n line\r\nContent-Length: %d\r\n\r\n"
    return gzip.compress(header % len(block) + block + b"\r\n\r\n", level)


def read_in_ranges(
    content: bytes, split_bytes: int, skip_damage: bool = False
) -> list[bytes]:
    reader = ArchiveReader(pa.BufferReader(content), "archive")
    splits = (
        reader.owned(start, start + split_bytes, skip_damage)
        for start in range(0, len(content), split_bytes)
    )
    return [record.block for records in splits for record in records]


@pytest.mark.parametrize("split", [1, 2, 3, 50, 101, 1000, 10**6])
def test_each_record_is_read_by_exactly_one_split(split):
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.0\r\n",
        *(prose(seed, 5 * seed).encode() for seed in range(12)),
    ]
    assert read_in_ranges(b"".join(map(member, blocks)), split) == blocks


@pytest.mark.parametrize("split", [997, 20_000, 70_000])
def test_nested_gzip_data_and_archives_are_not_parsed_as_records(split):
    rng = random.Random(0)
    nested_archive = b"".join(member(rng.randbytes(1_500)) for _ in range(120))
    blocks = [
        b"first",
        b"\x1f\x8b\x08" * 300,
        gzip.compress(b"plain") * 50,
        nested_archive,
        b"last",
    ]
    assert (
        read_in_ranges(b"".join(member(block, level=0) for block in blocks), split)
        == blocks
    )


@pytest.mark.parametrize("split", [5_000, 10_071, 10**6])
@pytest.mark.parametrize("damaged", [0, 1, 15, 29])
def test_corrupt_record_raises_unless_skipped(split, damaged):
    blocks = [random.Random(seed).randbytes(10_000) for seed in range(30)]
    members = [bytearray(member(block)) for block in blocks]
    # Flip one bit to corrupt the record.
    members[damaged][5_000] ^= 1
    content = b"".join(members)
    with pytest.raises(ValueError, match="byte"):
        read_in_ranges(content, split)
    actual = read_in_ranges(content, split, skip_damage=True)
    assert actual == [*blocks[:damaged], b"", *blocks[damaged + 1 :]]


def test_skipped_bytes_are_reported_as_damaged_record(spark, tmp_path):
    first_member = member(b"one")
    corrupt_bytes = b"damage made up for the test"
    (tmp_path / "a.warc.gz").write_bytes(first_member + corrupt_bytes + member(b"two"))
    records_df = read_archives(
        spark, str(tmp_path), split_bytes=20, skip_damage=True
    ).orderBy("offset")
    assert records_df.select("offset", "record_type", "payload_bytes").collect() == [
        (0, "resource", 3),
        (len(first_member), "damaged", len(corrupt_bytes)),
        (len(first_member + corrupt_bytes), "resource", 3),
    ]


def test_reading_partially_written_directory_raises(spark, tmp_path):
    with pytest.raises(Exception, match="compression level|initialization"):
        write_archives(pages(spark, [(1, "a", "abc")]), str(tmp_path), level=99)
    with pytest.raises(ValueError, match="not written to their end"):
        read_archives(spark, str(tmp_path))


def test_truncated_or_whole_file_gzipped_archive_raises():
    with pytest.raises(ValueError, match="no valid record"):
        read_in_ranges(member(b"one") + member(b"two")[:-3], 10**6)
    with pytest.raises(ValueError, match="record by record"):
        read_in_ranges(
            gzip.compress(gzip.decompress(member(b"one") + member(b"two"))), 10**6
        )


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [
        (n, f"http://example.com/é {n}\r\nX: y", text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (20, None, "copy"),
        (20, None, "copy"),
        (21, "u", "copy"),
        (None, "v", "copy"),
    ]
    output_dir = str(tmp_path / "with space")
    captured_at = datetime(2025, 7, 1, tzinfo=UTC)
    write_archives(
        add_conflicting_columns(pages(spark, rows)), output_dir, captured=captured_at
    )
    records = read_archives(spark, output_dir, split_bytes=300).collect()

    expected = []
    for page_id, _, text in rows:
        payload = (text or "").encode()
        refers_to = {0: 1, 20: 21}.get(page_id)
        record_type, stored_payload = (
            ("revisit", None) if refers_to else ("response", payload)
        )
        expected.append(
            (
                page_id,
                refers_to,
                len(payload),
                digest(payload),
                stored_payload,
                record_type,
            )
        )
    actual = [(*row[5:10], row.record_type) for row in records]
    assert sorted(actual, key=str) == sorted(expected, key=str)

    by_id = {row.page_id: row for row in records}
    assert by_id[20].headers["warc-refers-to"] == by_id[21].record_id
    assert by_id[20].url == "urn:page:20"
    assert by_id[3].url == "http://example.com/%C3%A9%203%0D%0AX:%20y"
    assert by_id[3].headers["warc-date"] == "2025-07-01T00:00:00Z"
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*/*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: ") == len(rows)


def test_duplicates_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "a", "abc"), (2, "b", "abc"), (3, "c", "abé"), (4, "d", "abé")]
    write_archives(pages(spark, rows), str(tmp_path), min_revisit_bytes=4)
    references = (
        read_archives(spark, str(tmp_path)).select("page_id", "refers_to").collect()
    )
    assert dict(references) == {1: None, 2: None, 3: 4, 4: None}


def test_unique_pages_are_not_shuffled_when_revisits_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rows = [(n, "u", f"page {n if n % 20 else 'copied'}") for n in range(2_000)]
    rows += [
        (None, "u", "page copied"),
        (0, "u", "the id of a revisit, but another text"),
    ]
    with without_broadcasts(spark):
        pages(spark, rows).write.parquet(str(tmp_path / "pages"))
        pages_df = spark.read.parquet(str(tmp_path / "pages"))
        assert (
            count_shuffled_rows(get_executed_plan_nodes(attach_originals(pages_df)))
            < 400
        )
        write_archives(pages_df, str(tmp_path / "archives"))
    records = read_archives(spark, str(tmp_path / "archives")).collect()
    assert len(records) == len(rows)
    revisits = sorted(
        (row.page_id, row.refers_to) for row in records if row.record_type == "revisit"
    )
    assert revisits == [(n, 1_980) for n in range(0, 1_980, 20)]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).collect() == []


def test_file_writes_are_atomic_and_idempotent(spark, tmp_path):
    path = f"file:{tmp_path}/part.warc.gz"
    with pytest.raises(ConnectionError), whole_file(path) as file:
        file.write(member(b"half")[:20])
        raise ConnectionError
    assert read_archives(spark, str(tmp_path)).count() == 0
    for _ in range(2):
        with whole_file(path) as file:
            file.write(member(b"whole"))
    [record] = read_archives(spark, str(tmp_path)).collect()
    assert (record.payload, record.page_id) == (b"whole", None)
    assert record.headers["note"] == "folded line"


def test_archived_sample_pages_match_source_sizes_and_digests(spark, sample_dir):
    payloads = {
        page["page_id"]: page["html"].encode()
        for page in read_table(sample_dir, "pages")
    }
    records = queries.archived_pages(spark, sample_dir).collect()
    expected = [
        (n, len(payload), digest(payload)) for n, payload in sorted(payloads.items())
    ]
    assert sorted(row[:3] for row in records) == expected
