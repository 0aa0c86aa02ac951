"""Serialise, scan and read individual WARC records (ISO 28500), stored one per gzip member."""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# The WARC revisit profile for an unchanged payload, and the placeholder for a missing URL (RFC 6694).
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:invalid"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_CHUNK_BYTES = 1 << 14


class Capture(NamedTuple):
    """The fields that identify a record."""

    page_id: int | None
    url: str | None
    digest: str

    @property
    def record_id(self) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(tuple(self))).urn}>"

    @property
    def target_uri(self) -> str:
        """The URL with spaces and control characters percent-encoded to keep the header valid."""
        if self.url is None:
            return NO_URL
        return re.sub(
            r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", self.url
        )


class Record(NamedTuple):
    """A parsed WARC record. Header names in `fields` are lowercase."""

    fields: dict[str, str]
    payload: bytes

    @property
    def page_id(self) -> int | None:
        return int(self.fields["page-id"]) if "page-id" in self.fields else None

    @property
    def url(self) -> str | None:
        uri = self.fields.get("warc-target-uri", NO_URL)
        return None if uri == NO_URL else uri

    @property
    def record_type(self) -> str:
        return self.fields["warc-type"]

    @property
    def stated_digest(self) -> str | None:
        """The header's payload digest in uppercase base32, or None if not a base32 or hex SHA-1."""
        header_digest = self.fields.get("warc-payload-digest", "").upper()
        if match := re.fullmatch(
            r"SHA-?1:(?:([A-Z2-7]{32})|([0-9A-F]{40}))", header_digest
        ):
            return match[1] or base64.b32encode(bytes.fromhex(match[2])).decode()
        return None


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 in uppercase base32, the conventional WARC format."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pack_record(
    capture: Capture,
    payload: bytes,
    date: str,
    refers_to: Capture | None,
    gzip_level: int,
) -> bytes:
    """Build a gzipped response record, or a revisit with no payload if `refers_to` is set."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d%s%s"
        % (len(payload), _BLANK_LINE, b"" if refers_to else payload)
    )
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target_uri,
        "WARC-Payload-Digest": f"sha1:{capture.digest}",
        "WARC-Profile": refers_to and IDENTICAL_PAYLOAD,
        "WARC-Refers-To": refers_to and refers_to.record_id,
        "WARC-Refers-To-Target-URI": refers_to and refers_to.target_uri,
        "WARC-Refers-To-Date": refers_to and date,
        "Page-ID": capture.page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), gzip_level, _GZIP_WBITS
    )


def unpack_record(member: bytes) -> Record:
    """Decompress and parse a record, reversing `pack_record`. Corrupt data raises an error."""
    return _parse_record(zlib.decompress(member, _GZIP_WBITS))


def _parse_record(content: bytes) -> Record:
    """Parse a record. The payload is the raw body for HTTP messages, otherwise the whole block."""
    header, _, rest = content.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    pairs = (line.split(":", 1) for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, value in pairs}
    if not version.startswith("WARC/") or not fields.keys() >= {
        "warc-type",
        "content-length",
    }:
        raise ValueError("not a WARC record")
    length = int(fields["content-length"])
    if rest[length:] != _BLANK_LINE:
        raise ValueError("not one whole WARC record")
    block = rest[:length]
    is_http = fields.get("content-type", "").startswith("application/http")
    return Record(fields, block.partition(_BLANK_LINE)[2] if is_http else block)


def scan_records(stream: io.BufferedReader) -> Iterator[tuple[int, int, Record | None]]:
    """Yield `(offset, length, record)` for each gzip member, keeping one in memory at a time.

    Unparseable data yields a None record whose range extends to the next possible gzip header.
    """
    size = stream.seek(0, io.SEEK_END)
    stream.seek(0)
    while (offset := stream.tell()) < size:
        try:
            record = _parse_record(_inflate_member(stream))
        except (zlib.error, ValueError):
            record = None
            stream.seek(offset + 1)
            _skip_to_member(stream)
        yield offset, stream.tell() - offset, record


def _inflate_member(stream: io.BufferedReader) -> bytes:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    while not decompressor.eof:
        if not (chunk := stream.read1(_CHUNK_BYTES)):
            raise ValueError("the file ends within a record")
        parts.append(decompressor.decompress(chunk))
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return b"".join(parts)


def _skip_to_member(stream: io.BufferedReader) -> None:
    buffer = b""
    while chunk := stream.read1(_CHUNK_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if (pos := buffer.find(_GZIP_MAGIC)) >= 0:
            stream.seek(pos - len(buffer), io.SEEK_CUR)
            return


def read_ranges(
    file, ranges: Iterable[tuple[int, int]], max_gap: int, max_read: int
) -> Iterator:
    """Yield the bytes of each `(offset, length)` range. Ranges must be sorted and disjoint.

    Ranges at most `max_gap` bytes apart are coalesced into reads of up to `max_read` bytes.
    """
    range_groups: list[list[tuple[int, int]]] = []
    for offset, length in ranges:
        end = offset + length
        if (
            not range_groups
            or offset - range_groups[-1][-1][1] > max_gap
            or end - range_groups[-1][0][0] > max_read
        ):
            range_groups.append([])
        range_groups[-1].append((offset, end))
    for spans in range_groups:
        read_start, read_end = spans[0][0], spans[-1][1]
        content = memoryview(file.read_at(read_end - read_start, read_start))
        yield from (
            content[start - read_start : end - read_start] for start, end in spans
        )
