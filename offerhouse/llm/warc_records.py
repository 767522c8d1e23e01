"""Serialize and parse WARC 1.1 records, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 * 1024
_HEADER_LIMIT_BYTES = 16 * 1024 * 1024


class WarcRecord(NamedTuple):
    """A record parsed from one gzip member. Header names are lowercased."""

    offset: int
    headers: dict[str, str]
    payload: bytes | None
    problem: str | None


class MalformedRecordError(Exception):
    """Raised when a gzip member does not contain exactly one correctly framed record."""


def labelled_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def gzip_member(content: bytes, level: int = 4) -> bytes:
    return zlib.compress(content, level, _GZIP_WBITS)


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its length and block digest. Headers set to None are omitted."""
    headers = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield an archive's records in order, holding one in memory at a time.

    Digest and framing errors are reported in the record's ``problem`` and reading continues.
    Corrupt gzip data yields a final error record, because the next member cannot be located.
    """
    reader = _GzipMemberReader(stream)
    while reader.advance():
        offset = reader.offset
        try:
            if prefix := reader.read(1024):
                yield _record(offset, prefix, reader)
        except (zlib.error, EOFError):
            yield WarcRecord(offset, {}, None, "damaged or cut-off gzip member")
            return


class _GzipMemberReader:
    """Read the gzip members of a stream sequentially, decompressing on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._pending = b""
        self._taken = 0

    @property
    def offset(self) -> int:
        return self._taken - len(self._pending)

    def advance(self) -> bool:
        """Start the next member. Return False at the end of the stream."""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        return self._fill()

    def read(self, size: int) -> bytes:
        """Read ``size`` decompressed bytes, or fewer if the current member ends first."""
        chunks, inflater = [], self._inflater
        while size > 0 and not inflater.eof:
            if not self._fill():
                raise EOFError
            chunks.append(inflater.decompress(self._pending, min(size, 1 << 30)))
            self._pending = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            size -= len(chunks[-1])
        return b"".join(chunks)

    def _fill(self) -> bool:
        if not self._pending:
            self._pending = self._stream.read(_READ_BYTES)
            self._taken += len(self._pending)
        return bool(self._pending)


def _record(offset: int, prefix: bytes, reader: _GzipMemberReader) -> WarcRecord:
    """Parse a record whose ``prefix`` has already been read, consuming the rest of its member."""
    try:
        return _validate_record(offset, *_read_headers_and_block(prefix, reader))
    except MalformedRecordError as error:
        while reader.read(_READ_BYTES):
            pass
        return WarcRecord(offset, {}, None, str(error))


def _read_headers_and_block(
    prefix: bytes, reader: _GzipMemberReader
) -> tuple[dict[str, str], bytes]:
    """Read the headers and the content block, which must match Content-Length exactly."""
    while _BLANK_LINE not in prefix:
        chunk = reader.read(len(prefix))
        if not chunk or len(prefix) > _HEADER_LIMIT_BYTES:
            raise MalformedRecordError("headers do not end")
        prefix += chunk
    raw_headers, _, body = prefix.partition(_BLANK_LINE)
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    raw_length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not raw_length.isdecimal()
        or len(raw_length) > 18
    ):
        raise MalformedRecordError("no version or content length")
    length = int(raw_length)
    body += reader.read(length + len(_BLANK_LINE) + 1 - len(body))
    if body[length:] != _BLANK_LINE:
        raise MalformedRecordError("wrong content length")
    return headers, body[:length]


def _validate_record(offset: int, headers: dict[str, str], block: bytes) -> WarcRecord:
    payload = None
    if headers.get("warc-type") != "revisit":
        is_http = headers.get("content-type", "").startswith("application/http")
        payload = block.partition(_BLANK_LINE)[2] if is_http else block
    for name, content in (("block", block), ("payload", payload)):
        expected_digest = headers.get(f"warc-{name}-digest")
        if (
            expected_digest
            and content is not None
            and not _digest_matches(expected_digest, content)
        ):
            return WarcRecord(offset, headers, payload, f"wrong {name} digest")
    return WarcRecord(offset, headers, payload, None)


def _digest_matches(expected_digest: str, content: bytes) -> bool:
    """Check ``content`` against a base32 or hex digest such as ``sha1:...``."""
    label, _, value = expected_digest.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    encoded_digests = (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )
    return value.upper().rstrip("=") in encoded_digests
