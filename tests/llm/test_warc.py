"""Tests for WARC serialization, indexing and write/read round trips."""

import gzip
import hashlib
import io
import shutil
import zlib
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, when

from tests.comparison import assert_same_rows
from tests.llm.corpora import make_text
from tracklag.llm.warc import index_archives, read_index, read_records, write_archives
from tracklag.llm.warc_records import (
    Capture,
    pack_record,
    payload_digest,
    read_ranges,
    scan_records,
    unpack_record,
)
from tracklag.session import create_small_dataframe

# The pages and URLs are synthetic. One payload and one URL attempt WARC header injection.
EMBEDDED_WARC_RECORD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
PAGES = [
    (1, "https://a.example/1", "<p>same</p>"),
    (9, "https://a.example/9", "<p>same</p>"),
    (None, "https://a.example/é", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    *[(4, "https://b.example/", EMBEDDED_WARC_RECORD)] * 2,
    (5, "https://c.example/\r\nWARC-Type: x", make_text(100_000, 5)),
    (None, None, "alone"),
]


def write_test_archive(spark, folder: Path, rows: list[tuple], **options) -> str:
    pages = create_small_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).repartition(2)
    conflicting_columns = dict.fromkeys(
        ["payload", "content", "original", "file"], lit("mine")
    )
    write_archives(pages.withColumns(conflicting_columns), str(folder), **options)
    return str(folder)


def make_external_record(record_type: str, block: bytes, *headers: str) -> bytes:
    """Build a gzipped WARC record as a third-party crawler might write it."""
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", mtime=0
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    noon = datetime(2025, 3, 9, 12, tzinfo=UTC)
    return write_test_archive(
        spark, tmp_path_factory.mktemp("warc"), PAGES, captured_at=noon, file_bytes=600
    )


def test_round_trip_preserves_all_pages(spark, folder):
    actual = read_records(read_index(spark, folder), folder)
    assert_same_rows(
        actual.select(
            "page_id", "url", "record_type", "refers_to", col("payload").cast("string")
        ),
        [
            (1, "https://a.example/1", "revisit", 9, "<p>same</p>"),
            (9, "https://a.example/9", "response", None, "<p>same</p>"),
            (None, "https://a.example/é", "revisit", 9, "<p>same</p>"),
            (2, None, "revisit", 3, ""),
            (3, "", "response", None, ""),
            *[(4, "https://b.example/", "response", None, EMBEDDED_WARC_RECORD)] * 2,
            (
                5,
                "https://c.example/%0D%0AWARC-Type:%20x",
                "response",
                None,
                make_text(100_000, 5),
            ),
            (None, None, "response", None, "alone"),
        ],
    )


def test_index_covers_files_contiguously_with_valid_records(spark, folder):
    entries = read_index(spark, folder).orderBy("offset").collect()
    files = {path.name: path.read_bytes() for path in Path(folder, "warc").iterdir()}
    assert len(files) > 2
    next_offsets = dict.fromkeys(files, 0)
    records = {}
    for entry in entries:
        assert entry.offset == next_offsets[entry.file]
        next_offsets[entry.file] += entry.length
        records[entry.page_id] = gzip.decompress(
            files[entry.file][entry.offset :][: entry.length]
        )
    assert next_offsets == {name: len(content) for name, content in files.items()}

    response, revisit = (records[page_id].decode().split("\r\n") for page_id in (9, 1))
    record_id = response[2].removeprefix("WARC-Record-ID: ")
    assert (
        response[:2] == ["WARC/1.1", "WARC-Type: response"]
        and "<p>same</p>" in response
    )
    assert {f"WARC-Refers-To: {record_id}", "WARC-Date: 2025-03-09T12:00:00Z"} < set(
        revisit
    )
    assert "<p>same</p>" not in revisit
    assert (
        b"WARC-Payload-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ\r\n" in records[3]
    )


def test_revisit_resolves_payload_when_response_is_filtered_out(spark, folder):
    actual = read_records(read_index(spark, folder).filter("url LIKE '%/1'"), folder)
    assert_same_rows(
        actual.select("page_id", "refers_to", "payload"), [(1, 9, b"<p>same</p>")]
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    index = read_index(
        spark, write_test_archive(spark, tmp_path, PAGES[:5], min_revisit_bytes=11)
    )
    assert_same_rows(
        index.filter("record_type = 'revisit'").select("page_id"), [(1,), (None,)]
    )


def test_nearby_ranges_are_coalesced_into_one_read():
    content, reads = bytes(range(200)), []

    def read_at(length: int, offset: int) -> bytes:
        reads.append((offset, length))
        return content[offset : offset + length]

    ranges = [(0, 10), (10, 5), (20, 10), (36, 4), (40, 70), (110, 1)]
    chunks = read_ranges(
        SimpleNamespace(read_at=read_at), ranges, max_gap=5, max_read=60
    )
    assert [bytes(chunk) for chunk in chunks] == [
        content[start : start + n] for start, n in ranges
    ]
    assert reads == [(0, 30), (36, 4), (40, 70), (110, 1)]


def test_unpack_raises_on_truncated_record():
    member = pack_record(
        Capture(1, "u", payload_digest(b"text")), b"text", "now", None, 1
    )
    with pytest.raises(zlib.error):
        unpack_record(member[:-3])
    with pytest.raises(ValueError):
        unpack_record(gzip.compress(gzip.decompress(member)[:-5]))


def test_read_raises_on_index_digest_mismatch(spark, folder):
    bad_index = read_index(spark, folder).withColumn(
        "payload_digest", lit(payload_digest(b"other"))
    )
    with pytest.raises(PythonException, match="contradicts the index"):
        read_records(bad_index.filter("page_id = 9"), folder).collect()


def test_index_can_be_rebuilt_from_the_files(spark, folder, tmp_path):
    shutil.copytree(Path(folder, "warc"), tmp_path / "warc")
    index_archives(spark, str(tmp_path))
    payload_size = when(col("record_type") == "response", col("payload_bytes"))
    expected = read_index(spark, folder).withColumn("payload_bytes", payload_size)
    assert_same_rows(read_index(spark, str(tmp_path)), expected)


def test_external_archives_are_indexed_and_read(spark, tmp_path):
    def make_http_record(
        record_type: str, path: str, message: bytes, *headers: str
    ) -> bytes:
        uri_header = f"WARC-Target-URI:\r\n https://d.example/{path}"
        return make_external_record(
            record_type, message, uri_header, "Content-Type: application/http", *headers
        )

    def make_digest_header(payload: bytes) -> str:
        return f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}"

    http_header = b"HTTP/1.1 200 OK\r\n\r\n"
    image = b"\xff\x00\r\n\r\n\xfe"
    files = {
        "_first.warc.gz": [
            make_external_record("warcinfo", b"software: none"),
            make_http_record("request", "a", b"GET /a HTTP/1.1\r\n\r\n"),
            b"made-up damage",
            make_http_record("response", "a", http_header + image),
        ],
        "later/day/2.warc.gz": [
            make_http_record("revisit", "b", http_header, make_digest_header(image)),
            make_http_record("revisit", "c", http_header, make_digest_header(b"")),
        ],
        "empty.warc.gz": [],
        "notes.txt": [b"no archive"],
    }
    (tmp_path / "warc/later/day").mkdir(parents=True)
    for name, members in files.items():
        (tmp_path / "warc" / name).write_bytes(b"".join(members))

    index_archives(spark, str(tmp_path))
    index = read_index(spark, str(tmp_path))
    assert_same_rows(index.filter("record_type = 'damaged'").select("length"), [(14,)])
    assert_same_rows(
        read_records(index, str(tmp_path)).select("record_type", "url", "payload"),
        [
            ("warcinfo", None, b"software: none"),
            ("request", "https://d.example/a", b""),
            ("response", "https://d.example/a", image),
            ("revisit", "https://d.example/b", image),
            ("revisit", "https://d.example/c", None),
        ],
    )


@pytest.mark.parametrize("buffer_size", [1, 7, 1 << 16])
def test_scan_recovers_records_adjacent_to_truncated_record(buffer_size):
    first, middle, last = (
        make_external_record("resource", make_text(9, n).encode()) for n in range(3)
    )
    for truncate_at in range(1, len(middle)):
        content = first + middle[:truncate_at] + last + middle[:truncate_at]
        entries = list(
            scan_records(io.BufferedReader(io.BytesIO(content), buffer_size))
        )
        assert (
            b"".join(content[start : start + n] for start, n, _ in entries) == content
        )
        assert [
            content[start : start + n] for start, n, record in entries if record
        ] == [first, last]


def test_empty_table(spark, tmp_path):
    folder = write_test_archive(spark, tmp_path, [])
    assert read_records(read_index(spark, folder), folder).isEmpty()
