"""Encode and decode WARC records. Each is written as its own gzip member for random access."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from io import BufferedReader
from string import punctuation
from urllib.parse import quote

GZIP = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b"
BLANK_LINE = b"\r\n\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# WARC requires a target URI, even for a page without a URL.
PLACEHOLDER_URL = "about:blank"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page_id: int, payload_digest: str) -> uuid.UUID:
    """Return a deterministic ID, so revisits can derive their response's ID and retries match."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"urn:page:{page_id}:{payload_digest}")


def encode_record(page: dict, captured_at: str) -> bytes:
    """Encode a response with its ``payload``, or a header-only revisit if ``refers_to`` is set."""
    digest = page["payload_digest"]
    original_id = page["refers_to"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        page["payload"] if original_id is None else b""
    )
    warc_headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": f"<{record_id(page['page_id'], digest).urn}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(page["url"] or PLACEHOLDER_URL, safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_id is not None:
        warc_headers["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        warc_headers["WARC-Refers-To"] = f"<{record_id(original_id, digest).urn}>"
        warc_headers["Refers-To-Page-ID"] = original_id
    return zlib.compress(
        _encode_headers("WARC/1.1", warc_headers) + block + BLANK_LINE, wbits=GZIP
    )


def decode_record(data: bytes) -> dict:
    """Decode a compressed or uncompressed record of any type, including other writers' records.

    The payload is the content block as transmitted, without its HTTP headers. Its size and digest
    are computed from the bytes read. Revisits have no payload, so their headers are trusted instead.
    """
    record = zlib.decompress(data, wbits=GZIP) if data.startswith(GZIP_MAGIC) else data
    warc_headers, body = _split_headers(record)
    block = body[: int(warc_headers["content-length"])]
    is_http = (
        warc_headers.get("content-type", "").lower().startswith("application/http")
    )
    http_headers, payload = _split_headers(block) if is_http else ({}, block)
    if warc_headers["warc-type"] == "revisit":
        payload = None
        size = _parse_int(http_headers.get("content-length"))
        digest = (
            warc_headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        )
    else:
        size, digest = len(payload), sha1_base32(payload)
    url = warc_headers.get("warc-target-uri")
    if url and record.startswith(b"WARC/1.0"):
        # The WARC 1.0 grammar wraps the target URI in angle brackets, and some writers follow it.
        url = url.removeprefix("<").removesuffix(">")
    return {
        "page_id": _parse_int(warc_headers.get("page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": warc_headers["warc-type"],
        "refers_to": _parse_int(warc_headers.get("refers-to-page-id")),
        "url": url,
        "payload": payload,
    }


def split_records(archive: BufferedReader) -> Iterator[tuple[int, bytes]]:
    """Yield the stored length and uncompressed bytes of each record."""
    read_record = (
        _read_gzip_member
        if archive.peek().startswith(GZIP_MAGIC)
        else _read_uncompressed_record
    )
    while archive.peek():
        yield read_record(archive)


def _read_gzip_member(archive: BufferedReader) -> tuple[int, bytes]:
    decompressor = zlib.decompressobj(GZIP)
    compressed_size = 0
    record = bytearray()
    size = None
    while not decompressor.eof and (chunk := archive.peek()):
        record += decompressor.decompress(chunk)
        compressed_size += len(archive.read(len(chunk) - len(decompressor.unused_data)))
        if (size := size or _parse_record_size(record)) and len(record) > size:
            raise ValueError(
                "Records that are compressed together cannot be read by byte range."
            )
    if not decompressor.eof or len(record) != size:
        raise ValueError("The record is cut short.")
    return compressed_size, bytes(record)


def _read_uncompressed_record(archive: BufferedReader) -> tuple[int, bytes]:
    record, size = b"", None
    while size is None and (line := archive.readline()):
        record += line
        size = _parse_record_size(record)
    record += archive.read(size - len(record)) if size else b""
    if len(record) != size:
        raise ValueError("The record is cut short.")
    return size, record


def _parse_record_size(prefix: bytes) -> int | None:
    """Return the total record size, or None if the headers are still incomplete."""
    if not b"WARC/".startswith(prefix[:5]):
        raise ValueError("No record starts here.")
    if BLANK_LINE not in prefix:
        return None
    content_length = int(_split_headers(prefix)[0]["content-length"])
    return prefix.index(BLANK_LINE) + content_length + 2 * len(BLANK_LINE)


def _encode_headers(start_line: str, headers: dict) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _split_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    """Return the WARC or HTTP headers, keyed by lowercase name, and the remaining bytes."""
    header_bytes, _, body = data.partition(BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None
