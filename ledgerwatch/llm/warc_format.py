"""Encode and parse compressed WARC files, in which each record is a separate gzip member."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 15
_MAX_HEADER_BYTES = 1 << 24


@dataclass(frozen=True)
class Record:
    """A WARC record parsed at byte ``offset``. Header names are lowercase, and ``fault`` is None for a valid record."""

    offset: int
    fault: str | None
    headers: Mapping[str, str] = field(default_factory=dict)
    http_headers: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None


def digest(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in WARC headers."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding its length and block digest and omitting headers set to None."""
    headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    compressor = zlib.compressobj(wbits=_GZIP_WINDOW)
    return (
        compressor.compress(
            b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])
        )
        + compressor.flush()
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records sequentially, keeping one in memory at a time. Each corrupt region is reported once and skipped."""
    reader = _GzipMemberReader(stream)
    in_corrupt_region = False
    while reader.open_next():
        try:
            record = _read_record(reader)
            reader.skip_rest()
        except (zlib.error, EOFError):
            if not in_corrupt_region:
                yield Record(reader.offset, "bad_gzip")
            in_corrupt_region = True
            reader.seek_next_magic()
        else:
            in_corrupt_region = False
            yield record


class _GzipMemberReader:
    """Streaming reader that decompresses consecutive gzip members in chunks of bounded size."""

    def __init__(self, stream: BinaryIO) -> None:
        self.offset = 0
        self._stream = stream
        self._pending = b""
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)

    def open_next(self) -> bool:
        self._pending = self._pending or self._stream.read(_READ_BYTES)
        self.offset = self._stream.tell() - len(self._pending)
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)
        return bool(self._pending)

    def read(self) -> bytes:
        """Return the next decompressed chunk of the current member, or empty bytes once it is exhausted."""
        while not self._inflater.eof:
            compressed = self._pending or self._stream.read(_READ_BYTES)
            data = self._inflater.decompress(compressed, _READ_BYTES)
            self._pending = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            if data:
                return data
            if not compressed:
                raise EOFError
        return b""

    def skip_rest(self) -> None:
        while self.read():
            pass

    def seek_next_magic(self) -> None:
        self._stream.seek(self.offset + 1)
        buffer = b""
        while (magic_index := buffer.find(_GZIP_MAGIC)) < 0 and (
            chunk := self._stream.read(_READ_BYTES)
        ):
            buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        self._pending = buffer[magic_index:] if magic_index >= 0 else b""


def _read_record(reader: _GzipMemberReader) -> Record:
    data = bytearray()
    while (
        _BLANK_LINE not in data
        and len(data) < _MAX_HEADER_BYTES
        and (chunk := reader.read())
    ):
        data += chunk
    header_bytes, _, body = data.partition(_BLANK_LINE)
    headers = _parse_headers(header_bytes)
    if not header_bytes.startswith(b"WARC/") or not re.fullmatch(
        "[0-9]{1,19}", headers.get("content-length", "")
    ):
        return Record(reader.offset, "bad_header")

    length = int(headers["content-length"])
    while len(body) <= length + len(_BLANK_LINE) and (chunk := reader.read()):
        body += chunk
    if body[length:] != _BLANK_LINE:
        return Record(reader.offset, "bad_length", headers)

    block = payload = bytes(body[:length])
    http_header = b""
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    if headers.get("warc-type") == "revisit":
        payload = None
    is_valid = _digest_matches(
        headers.get("warc-block-digest"), block
    ) and _digest_matches(headers.get("warc-payload-digest"), payload)
    return Record(
        reader.offset,
        None if is_valid else "bad_digest",
        headers,
        _parse_headers(http_header),
        payload,
    )


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    lines = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines[1:])
    }


def _digest_matches(expected: str | None, data: bytes | None) -> bool:
    """Check ``data`` against a Base32 or hex digest such as ``sha1:...``. Return True if either is None."""
    if expected is None or data is None:
        return True
    label, _, value = expected.upper().partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, data).digest()
    return (
        value.rstrip("=") == base64.b32encode(actual).decode().rstrip("=")
        or value == actual.hex().upper()
    )
