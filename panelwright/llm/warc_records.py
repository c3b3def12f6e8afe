"""Serialize and parse WARC 1.1 records and Zstandard archives with an embedded dictionary."""

import base64
import hashlib
import io
import string
import struct
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

import zstandard

# Constants defined by the WARC 1.1 and WARC Zstandard specifications.
VERSION_LINE = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)


def target_uri(page_id: int, url: str | None) -> str:
    """Return the URL percent-encoded for a header, or a page id URN if the URL is missing."""
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"


def build_record(
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    original_id: int | None = None,
    original_url: str | None = None,
) -> bytes:
    """Serialize a response record, or a revisit without the payload if ``original_id`` is set."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        payload if original_id is None else b""
    )
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page_id, url),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
    }
    if original_id is not None:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, original_id, digest),
            "WARC-Refers-To-Target-URI": target_uri(original_id, original_url),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original_id,
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_headers(VERSION_LINE, headers) + block + b"\r\n\r\n"


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build an archive's leading skippable frame, or empty bytes if there is no dictionary."""
    if not dictionary:
        return b""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(compressed)) + compressed


def open_archive(source: BinaryIO) -> zstandard.ZstdDecompressor:
    """Return a decompressor for the archive, leaving ``source`` positioned at the first record."""
    if source.read(4) != DICTIONARY_FRAME_MAGIC:
        source.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = source.read(struct.unpack("<I", source.read(4))[0])
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().stream_reader(dictionary).read()
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def parse_archive(source: BinaryIO) -> Iterator[dict]:
    """Yield an archive's response and revisit records, raising on a truncated or corrupt record."""
    stream = io.BufferedReader(
        open_archive(source).stream_reader(source, read_across_frames=True)
    )
    while stream.peek(1):
        if not stream.readline().startswith(b"WARC/"):
            raise ValueError("A record does not begin with a WARC version")
        headers = _read_headers(stream)
        block = stream.read(int(headers["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"Record {headers.get('warc-record-id')} is cut short")
        if headers["warc-type"] in ("response", "revisit"):
            yield _parse_record(headers, io.BytesIO(block))


def _record_id(date: str, page_id: int, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"


def _serialize_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers = {}
    while line := stream.readline().strip():
        name, _, value = line.decode(errors="replace").partition(":")
        headers[name.lower()] = value.strip()
    return headers


def _parse_record(headers: Mapping[str, str], block: BinaryIO) -> dict:
    def parse_int(text: str | None) -> int | None:
        return int(text) if text else None

    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers = _read_headers(block) if is_http else {}
    algorithm, _, encoded_digest = headers.get("warc-payload-digest", "").partition(":")
    digest = (
        base64.b32decode(encoded_digest).hex()
        if algorithm == "sha1" and len(encoded_digest) == 32
        else None
    )
    if headers["warc-type"] == "response":
        payload = block.read()
        size = len(payload)
        actual_digest = hashlib.sha1(payload).hexdigest()
        if digest not in (None, actual_digest):
            raise ValueError(
                f"Record {headers.get('warc-record-id')} does not match its digest"
            )
        digest = actual_digest
    else:
        payload = None
        size = parse_int(http_headers.get("content-length"))
    return {
        "page_id": parse_int(headers.get("page-id")),
        "url": headers.get("warc-target-uri"),
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "refers_to": parse_int(headers.get("refers-to-page-id")),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }
