"""Encode and decode WARC 1.1 (ISO 28500) records, each stored as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

# WARC format constants. PAGE_FIELD is an extension field that holds the page's row id in the source table.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
PAGE_FIELD = "WARC-Page-ID"

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
# Higher levels take twice as long and make individual pages only a few percent smaller.
_COMPRESSION_LEVEL = 2
_READ_BYTES = 1 << 14


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(*parts: object) -> str:
    """Return a deterministic id derived from ``parts``, so a retried task writes the same id."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def build_http_headers(payload: bytes) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and compress a record, omitting fields whose value is None."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _HEADER_TERMINATOR
    )
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def decode_record(record: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Parse a decompressed record into its fields (keyed by lowercase name), HTTP headers and payload."""
    header, _, body = record.partition(_HEADER_TERMINATOR)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or fields.get("content-length") != str(
        len(body) - len(_HEADER_TERMINATOR)
    ):
        raise ValueError("a gzip member does not hold exactly one WARC record")
    http_headers, separator, payload = body[: -len(_HEADER_TERMINATOR)].partition(
        _HEADER_TERMINATOR
    )
    return fields, http_headers + separator, payload


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed size and content of each gzip member, keeping only one in memory at a time."""
    offset, chunk = 0, stream.read(_READ_BYTES)
    while chunk:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        compressed_size = 0
        while not decompressor.eof:
            if not chunk:
                raise ValueError(
                    f"the archive ends inside the record at offset {offset}"
                )
            parts.append(decompressor.decompress(chunk))
            compressed_size += len(chunk) - len(decompressor.unused_data)
            chunk = decompressor.unused_data or stream.read(_READ_BYTES)
        yield offset, compressed_size, b"".join(parts)
        offset += compressed_size
