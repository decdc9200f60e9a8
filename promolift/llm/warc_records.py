"""Parse and serialize WARC records (ISO 28500) and decode the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"
# Decompression stops at this size, and larger payloads are reported as malformed.
MAX_PAYLOAD_BYTES = 1 << 28
DIGEST_ALGORITHMS = frozenset({"md5", "sha1", "sha256", "sha512"})

_BLANK_LINE_RE = re.compile(rb"\n\r?\n")
_CHUNK_SIZE_RE = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\n]*\n")
_CHARSET_RE = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)


class MalformedRecordError(ValueError):
    """Raised when a WARC record or its HTTP response is malformed."""


class Message(NamedTuple):
    """A parsed WARC record or HTTP response: a start line, header fields and a body.

    ``fields`` lists all headers in their original order and case. ``named`` maps each lowercased name to its first value.
    """

    first_line: str
    fields: list[tuple[str, str]]
    named: dict[str, str]
    body: bytes


def parse_message(data: bytes, protocol: bytes) -> Message:
    """Parse a message whose first line starts with ``protocol``, unfolding multi-line headers."""
    if not (data.startswith(protocol) and (separator := _BLANK_LINE_RE.search(data))):
        raise MalformedRecordError(f"no complete {protocol.decode()} header")
    first_line, *lines = data[: separator.start()].decode(errors="replace").split("\n")
    fields: list[tuple[str, str]] = []
    for line in lines:
        if fields and line.startswith((" ", "\t")):
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    fields_by_name = {name.lower(): value for name, value in reversed(fields)}
    return Message(first_line.strip(), fields, fields_by_name, data[separator.end() :])


def parse_record(data: bytes) -> Message:
    """Parse a WARC record, using its content block as the message body."""
    record = parse_message(data, b"WARC")
    length = _parse_content_length(record)
    if len(record.body) < length:
        raise MalformedRecordError("the block is cut short")
    return record._replace(body=record.body[:length])


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty fields and adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    lines = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields.items()
        if value
    )
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), RECORD_END, block, RECORD_END]
    )


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the raw records of a WARC file. For a malformed record, yield the readable part and scan for the next."""
    for line in stream:
        if line.startswith(b"WARC/"):
            lines = [line]
            while lines[-1].strip():
                lines.append(stream.readline())
            header = b"".join(lines)
            try:
                length = _parse_content_length(parse_message(header, b"WARC"))
            except MalformedRecordError:
                length = 0
            block = stream.read(length)
            yield header + block + (RECORD_END if len(block) == length else b"")


def _parse_content_length(record: Message) -> int:
    length = record.named.get("content-length", "")
    if not (length.isdecimal() and len(length) <= 10):
        raise MalformedRecordError("no valid Content-Length")
    return int(length)


def digest(data: bytes) -> str:
    """Return the labelled Base32 SHA-1 digest conventionally used in WARC files."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def has_digest_mismatch(labelled_digest: str | None, data: bytes) -> bool:
    """Return whether a Base32 or hex digest fails to match the data. Missing or unsupported digests return False."""
    algorithm, _, expected = (
        (labelled_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in DIGEST_ALGORITHMS:
        return False
    actual = hashlib.new(algorithm, data).digest()
    return expected != actual.hex() and expected.rstrip("=") != base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def extract_payload(response: Message) -> bytes:
    """Return the HTTP body with chunked transfer encoding removed. A body mislabelled as chunked is returned as is."""
    if "chunked" not in response.named.get("transfer-encoding", "").lower():
        return response.body
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE_RE.match(response.body, offset)) and (
        chunk_size := int(size_match[1], 16)
    ):
        offset = size_match.end() + chunk_size
        chunks.append(response.body[size_match.end() : offset])
    return b"".join(chunks) if chunks or size_match else response.body


def decode_payload(response: Message) -> str:
    """Decompress and decode the payload, using the header's charset, then one in the first 1 KiB, then UTF-8."""
    content = extract_payload(response)
    content_encoding = response.named.get("content-encoding", "").lower()
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        content = _decompress(content)
    elif content_encoding not in ("", "identity"):
        raise MalformedRecordError(
            f"the content encoding {content_encoding} is not supported"
        )
    charset_match = _CHARSET_RE.search(
        response.named.get("content-type", "").encode()
    ) or _CHARSET_RE.search(content, 0, 1024)
    try:
        text = content.decode(
            charset_match[1].decode() if charset_match else "utf-8", errors="replace"
        )
    except (LookupError, ValueError):
        text = content.decode(errors="replace")
    return text.removeprefix("\N{BYTE ORDER MARK}")


def _decompress(content: bytes) -> bytes:
    """Decompress gzip, zlib or raw deflate data. Partial streams are accepted because crawlers truncate long payloads."""
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            decompressed = decompressor.decompress(content, MAX_PAYLOAD_BYTES)
        except zlib.error:
            continue
        if (
            decompressor.eof
            or not content
            or decompressed
            and not decompressor.unconsumed_tail
        ):
            return decompressed
    raise MalformedRecordError("the payload cannot be inflated")
