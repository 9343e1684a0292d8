"""Serialisation and streaming parsing of WARC 1.1 (ISO 28500) records."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

MAX_HEADER_BYTES = 1 << 24
COPY_BYTES = 1 << 20
RECORD_END = b"\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


class MalformedArchive(ValueError):
    pass


class RecordHeader(NamedTuple):
    """A record header: the raw bytes, including the version line, and the fields keyed by lowercase name."""

    raw: bytes
    fields: dict[str, str]

    @property
    def block_bytes(self) -> int:
        return int(self.fields["content-length"])


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete record, omitting fields whose value is None."""
    fields = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + RECORD_END


def escape_uri(uri: str | None) -> str | None:
    """Percent-encode spaces and control characters so that a URI cannot terminate its header field."""
    return uri and _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), uri)


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse WARC or HTTP header fields, skipping the first line and unfolding continuation lines."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    parts = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t\r") for name, colon, value in parts if colon}


def read_header(stream: BinaryIO) -> RecordHeader | None:
    """Read the next record header, skipping leading blank lines. Return None at EOF."""
    while (line := stream.readline(MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise MalformedArchive(f"a record begins with {line[:40]!r}")
    raw = bytearray(line)
    while line not in (b"\r\n", b"\n"):
        if not (line := stream.readline(MAX_HEADER_BYTES - len(raw))):
            raise MalformedArchive("a record's head does not end")
        raw += line
    header = RecordHeader(bytes(raw), parse_fields(raw))
    if not header.fields.get("content-length", "").isdecimal():
        raise MalformedArchive("a record has no Content-Length")
    return header


def read_block(stream: BinaryIO, header: RecordHeader) -> Iterator[bytes]:
    """Yield the content block that follows `header` in chunks of at most `COPY_BYTES`."""
    remaining_bytes = header.block_bytes
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, COPY_BYTES))):
            raise MalformedArchive("a record is cut off")
        remaining_bytes -= len(chunk)
        yield chunk
