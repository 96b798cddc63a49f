"""Encode and decode WARC 1.1 (ISO 28500) records, with one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_COMPRESSION_LEVEL = 3


class DamagedRecord(ValueError):
    """Raised when a record is corrupt or doesn't match its index entry."""


class Record(NamedTuple):
    headers: dict[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def encode_warcinfo(record_id: str, date: str) -> bytes:
    """Encode the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<urn:uuid:{record_id}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        headers, b"software: curbside\r\nformat: WARC File Format 1.1\r\n"
    )


def encode_page(
    record_id: str,
    url: str | None,
    date: str,
    digest: str,
    payload: bytes,
    original_id: str | None,
) -> bytes:
    """Encode a response record, or a revisit record with no payload if ``original_id`` is set."""
    headers = {
        "WARC-Type": REVISIT if original_id else RESPONSE,
        "WARC-Record-ID": f"<urn:uuid:{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:uuid:{original_id}>",
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _encode_record(
        headers,
        _encode_headers("HTTP/1.1 200 OK", http_headers)
        + (b"" if original_id else payload),
    )


def decode_page(gzip_member: bytes) -> Record:
    """Decode one record, validating its framing and, for a response, its payload digest."""
    try:
        header_bytes, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
        version, *lines = header_bytes.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        content_length = int(headers["Content-Length"])
    except (OSError, EOFError, zlib.error, ValueError, KeyError) as error:
        raise DamagedRecord(f"not a WARC record: {error}") from error
    if not version.startswith("WARC/") or body[content_length:] != _BLANK_LINE:
        raise DamagedRecord("the record doesn't end where its header says")
    payload = body[:content_length].partition(_BLANK_LINE)[2]
    digest_matches = (
        headers.get("WARC-Payload-Digest") == f"sha1:{payload_digest(payload)}"
    )
    if headers["WARC-Type"] == RESPONSE and not digest_matches:
        raise DamagedRecord("the payload doesn't have its digest")
    return Record(headers, payload)


def parse_record_id(header: str | None) -> str | None:
    """Extract the UUID from a record ID header value."""
    return header and header.removeprefix("<urn:uuid:").removesuffix(">")


def _encode_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    record = (
        _encode_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)
