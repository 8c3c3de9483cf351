"""Serialize and parse WARC 1.1 records (ISO 28500) in Zstandard files that embed a dictionary."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

import zstandard

# The magic number of the skippable frame that holds an archive's dictionary.
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Non-alphanumeric characters that are valid in a URI and are not percent-encoded.
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_header(first_line: str, fields: Mapping[str, Any]) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"{first_line}\r\n{''.join(lines)}\r\n".encode()


def _target_uri(url: str | None) -> str:
    return quote(url, _URI_CHARACTERS) if url else "about:blank"


def _record_id(*key_parts: Any) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def serialize_record(
    page: Mapping[str, Any], date: str, duplicate_index: int = 0
) -> bytes:
    """Serialize a page's ``page_id``, ``url`` and ``payload`` as a WARC record.

    A page with an ``original`` becomes a revisit record. ``duplicate_index`` gives identical pages
    distinct record ids. Page ids are stored in extension fields.
    """
    payload = page["payload"]
    original = page.get("original")
    digest = _payload_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], digest, date, duplicate_index
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], digest, date, 0
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def dictionary_frame(dictionary: bytes) -> bytes:
    """Wrap a dictionary in the skippable frame that an archive starts with."""
    return (
        struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY_MAGIC, len(dictionary))
        + dictionary
    )


def _open_decompressed(archive: BinaryIO) -> BinaryIO:
    magic, length = struct.unpack(
        _FRAME_HEADER_FORMAT, archive.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("the archive doesn't start with a dictionary")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(archive.read(length))
    )
    return io.BufferedReader(
        decompressor.stream_reader(archive, read_across_frames=True), 1 << 16
    )


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().decode().strip():
        name, _, value = line.partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def iter_archived_pages(archive: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield one page per record. Raises ``ValueError`` on a truncated record or digest mismatch."""
    stream = _open_decompressed(archive)
    while version := stream.readline():
        fields = _read_header_fields(stream)
        block = io.BytesIO(stream.read(int(fields.get("content-length", 0))))
        if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
            raise ValueError("the archive holds a damaged record")
        block.readline()
        http_headers = _read_header_fields(block)
        payload = block.read()
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        is_response = fields["warc-type"] == "response"
        if is_response and _payload_digest(payload) != digest:
            raise ValueError(
                f"the payload of {fields['warc-record-id']} doesn't match its digest"
            )
        yield {
            "page_id": _parse_optional_int(fields.get("page-id")),
            "url": fields["warc-target-uri"],
            "record_type": fields["warc-type"],
            "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
            "payload_bytes": int(http_headers["content-length"]),
            "payload_digest": digest,
            "payload": payload if is_response else None,
        }
