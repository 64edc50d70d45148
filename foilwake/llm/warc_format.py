"""WARC 1.1 records and archives compressed with a Zstandard dictionary.

An archive starts with a skippable frame that holds the dictionary. One frame per record follows, so random
access to a record needs only its offset and the dictionary frame.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

import zstandard

# Skippable frame magic numbers: the WARC Zstandard format reserves the first for the dictionary; readers ignore the second.
DICTIONARY_MAGIC = 0x184D2A5D
EXTENSION_MAGIC = 0x184D2A50

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

_FRAME_HEADER = struct.Struct("<II")
_READ_BYTES = 1 << 14
_DOUBLE_CRLF = b"\r\n\r\n"


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no ``payload``, but carries the size and digest of the original payload."""

    page_id: int | None
    url: str
    record_type: str
    record_id: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def build_response_record(
    page_id: int | None, url: str | None, payload: bytes, date: str
) -> bytes:
    """Build a response record containing the full payload."""
    digest = hashlib.sha256(payload).hexdigest()
    return _build_record(
        "response",
        page_id,
        url,
        digest,
        date,
        {},
        _build_http_header(len(payload)) + payload,
    )


def build_revisit_record(
    page_id: int | None,
    url: str | None,
    size: int,
    digest: str,
    original_id: int,
    original_url: str | None,
    date: str,
) -> bytes:
    """Build a revisit record that refers to the response of an earlier page with the same payload."""
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original_id, original_url, digest),
        "WARC-Refers-To-Target-URI": _escape_uri(original_url),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original_id,
    }
    return _build_record(
        "revisit", page_id, url, digest, date, revisit_headers, _build_http_header(size)
    )


def parse_record(data: bytes) -> Record:
    """Parse a record written by this module, raising ``ValueError`` on a length or payload digest mismatch."""
    warc_header, _, body = data.partition(_DOUBLE_CRLF)
    headers = _parse_headers(warc_header)
    if len(body) != int(headers["Content-Length"]) + len(_DOUBLE_CRLF):
        raise ValueError(
            f"Record {headers['WARC-Record-ID']} does not have its stated length."
        )
    http_header, _, payload = body[: -len(_DOUBLE_CRLF)].partition(_DOUBLE_CRLF)
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    is_revisit = headers["WARC-Type"] == "revisit"
    if not is_revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"Record {headers['WARC-Record-ID']} does not have its stated digest."
        )
    return Record(
        page_id=int(headers["Page-ID"]) if "Page-ID" in headers else None,
        url=headers["WARC-Target-URI"],
        record_type=headers["WARC-Type"],
        record_id=headers["WARC-Record-ID"],
        refers_to=int(headers["Refers-To-Page-ID"]) if is_revisit else None,
        payload_bytes=(
            int(_parse_headers(http_header)["Content-Length"])
            if is_revisit
            else len(payload)
        ),
        payload_digest=digest,
        payload=None if is_revisit else payload,
    )


def train_dictionary(records: list[bytes], max_bytes: int) -> bytes:
    """Train a Zstandard dictionary of at most ``max_bytes``, returning an empty one if there are too few records."""
    try:
        return zstandard.train_dictionary(max_bytes, records, k=1024, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def build_skippable_frame(magic: int, content: bytes = b"") -> bytes:
    """Build a frame that Zstandard decoders skip."""
    return _FRAME_HEADER.pack(magic, len(content)) + content


def read_frames(archive: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each record in an archive."""
    data, offset = memoryview(archive), 0
    decompressor = zstandard.ZstdDecompressor()
    while offset < len(data):
        magic, size = _FRAME_HEADER.unpack_from(data, offset)
        if magic & ~0xF == EXTENSION_MAGIC:
            offset += _FRAME_HEADER.size + size
            if magic == DICTIONARY_MAGIC:
                dictionary = zstandard.ZstdCompressionDict(
                    bytes(data[offset - size : offset])
                )
                decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
            continue
        frame_decoder = decompressor.decompressobj()
        decompressed_chunks = []
        end = offset
        while not frame_decoder.eof:
            if end == len(data):
                raise ValueError(
                    f"The archive ends within the record at offset {offset}."
                )
            chunk = data[end : end + _READ_BYTES]
            decompressed_chunks.append(frame_decoder.decompress(chunk))
            end += len(chunk)
        end -= len(frame_decoder.unused_data)
        yield offset, end - offset, b"".join(decompressed_chunks)
        offset = end


def _build_record(
    record_type: str,
    page_id: int | None,
    url: str | None,
    digest: str,
    date: str,
    extra_headers: dict,
    block: bytes,
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        **extra_headers,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF


def _build_http_header(content_length: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % content_length
        + _DOUBLE_CRLF
    )


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """Return a deterministic record ID, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {_escape_uri(url)} {digest}').urn}>"


def _escape_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so the URL cannot break the header."""
    return quote(url or UNKNOWN_URL, safe=punctuation)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:])
