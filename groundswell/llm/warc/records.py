"""WARC record parsing and executor-side access to archive files."""

from collections.abc import Iterator
from typing import BinaryIO

from pyarrow import fs

# Terminates a WARC header, an HTTP header and a complete record.
BLANK_LINE = b"\r\n\r\n"

PAGE_ID_FIELD = "X-Page-ID"
INDEX_SUFFIX = ".idx"

# Maps each index column to the header field it is copied from.
INDEXED_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "page_id": PAGE_ID_FIELD.lower(),
    "refers_to_record": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}

READ_CHUNK_BYTES = 1 << 20

# Longer headers are assumed to be unterminated and must not be read into memory.
MAX_HEADER_BYTES = 16 << 20


class CorruptArchiveError(ValueError):
    """Raised when a WARC record is malformed or truncated."""


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for a Hadoop-style URI, which is not percent-encoded."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    scheme, _, remainder = location.partition("://")
    authority, _, path = remainder.partition("/")
    arrow_fs, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return arrow_fs, f"{root.rstrip('/')}/{path}"


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next raw record header and its fields keyed by lowercase name, or None at EOF."""
    while (line := stream.readline(READ_CHUNK_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"expected a record, found {line[:40]!r}")
    lines = [line]
    fields = {}
    name = ""
    remaining = MAX_HEADER_BYTES
    while line.strip(b"\r\n"):
        lines.append(line := stream.readline(remaining))
        remaining -= len(line)
        if not line.endswith(b"\n"):
            raise CorruptArchiveError(
                f"a header is {'cut short' if remaining else 'too long'}"
            )
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip(" \t\r\n")
        elif ":" in text:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t\r\n")
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record has no valid Content-Length")
    return b"".join(lines), fields


def read_block(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    """Yield the content block following a header in chunks of at most `READ_CHUNK_BYTES`."""
    remaining = int(fields["content-length"])
    while remaining:
        chunk = stream.read(min(remaining, READ_CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError("the archive ends inside a record")
        remaining -= len(chunk)
        yield chunk
