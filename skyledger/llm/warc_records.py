"""Build and parse WARC 1.1 (ISO 28500) response and revisit records for fetched pages."""

import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = b"\r\n\r\n"

_MAX_HEADER_BYTES = _CHUNK_BYTES = 2**20


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Build a response record, or a header-only revisit record if ``refers_to`` is a page ID."""
    digest = hashlib.sha1(payload).hexdigest()
    block = _build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is None:
        block += payload
    else:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record_id(refers_to, digest),
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _build_header(VERSION, fields) + block + RECORD_END


def split_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Yield each record's header fields and an iterator over its bytes in chunks.

    The caller must exhaust the chunk iterator before advancing to the next record. Records are
    delimited by ``Content-Length``, so payloads can have any content and size. Raises
    ``ValueError`` if the input is truncated or is not WARC.
    """
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        header = bytearray(line)
        while line.strip():
            if not (line := stream.readline(_MAX_HEADER_BYTES)):
                raise ValueError("a WARC header is cut off")
            header += line
        fields = parse_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a WARC record states no length")
        yield fields, _iter_record_chunks(
            bytes(header), stream, int(fields["content-length"])
        )


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict with lowercase keys, unfolding continuation lines."""
    unfolded = re.sub(rb"\r?\n[ \t]+", b" ", header)
    lines = (
        line.decode(errors="replace").partition(":")
        for line in unfolded.splitlines()[1:]
    )
    return {
        name.strip().lower(): value.strip() for name, colon, value in lines if colon
    }


def split_http(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split an HTTP message into header fields and body, allowing the bare LF some servers send."""
    header, *body = re.split(rb"\n\r?\n", message, maxsplit=1)
    return parse_fields(header), b"".join(body)


def _iter_record_chunks(
    header: bytes, stream: BinaryIO, remaining: int
) -> Iterator[bytes]:
    yield header
    while remaining:
        if not (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
            raise ValueError("a WARC block is cut off")
        remaining -= len(chunk)
        yield chunk
    yield RECORD_END


def _build_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + RECORD_END
