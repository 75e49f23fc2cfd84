"""Encode and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain.

Files, blocks and messages are streamed, so none of them has to fit in memory.
"""

import gzip
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from itertools import groupby
from typing import NamedTuple

# Record blocks are emitted in fragments of this size.
PIECE_BYTES = 1 << 20

# Maximum header size, and maximum lookback when searching for the next record after corruption.
HELD_BYTES = 16 << 20

_HTTP_HEADER = b"\r\n".join(
    [
        b"HTTP/1.1 200 OK",
        b"Content-Type: text/html; charset=utf-8",
        b"Transfer-Encoding: chunked",
    ]
)
_HEADER_END = b"\r\n\r\n"
_GZIP_MAGIC = re.compile(b"\x1f\x8b\x08")
_INFLATE_BYTES = 1 << 13
_RECORD_START = re.compile(rb"WARC/1\.[01]\r\n")
_START_BYTES = len("WARC/1.1\r\n")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\n")
_EMPTY_LINE = re.compile(rb"\n\r?\n")


class HttpFramingError(ValueError):
    """Raised when an HTTP message has no header or its chunked encoding is malformed."""


class RecordFragment(NamedTuple):
    """A fragment of a record's block, with the record's header fields keyed by lowercase name."""

    fields: dict[str, str]
    offset: int
    data: bytes
    is_last: bool


def encode_gzip_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a standalone gzip member, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        header + _HEADER_END + block + _HEADER_END, compresslevel=4, mtime=0
    )


def read_fragments(
    content: Iterable[bytes], is_gzipped: bool = False
) -> Iterator[RecordFragment | None]:
    """Yield a file's record fragments, with a single None for each corrupt region.

    A record is valid only if its last fragment is yielded. The result does not depend on how the
    input is chunked. `is_gzipped` is a fallback for when the file's start is too corrupt to detect
    the format.
    """
    file = _StreamBuffer(content)
    is_plain = file.starts_with(_RECORD_START) or not (
        is_gzipped or file.starts_with(_GZIP_MAGIC)
    )
    fragments = _split_records(file) if is_plain else _split_members(file)
    for is_valid, group in groupby(fragments, bool):
        yield from group if is_valid else [None]


def parse_int_field(fields: Mapping[str, str], name: str) -> int | None:
    """Parse a field as a signed 64-bit integer, or return None if it is missing or invalid."""
    value = fields.get(name, "")
    is_int64 = re.fullmatch("-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
    return int(value) if is_int64 else None


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Wrap a payload in an HTTP response with chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])
    return _HTTP_HEADER + _HEADER_END + body


def decode_http_body(message: Iterable[bytes]) -> Iterator[bytes]:
    """Stream an HTTP body without its transfer framing. Input and output chunks can be any size.

    Raises:
        HttpFramingError: as soon as malformed framing is detected.
    """
    stream = _StreamBuffer(message)
    if not (header := stream.take_through(_EMPTY_LINE)):
        raise HttpFramingError
    if (
        not _parse_fields(header)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        yield from stream.take(1 << 62)
        return
    while size_line := _CHUNK_SIZE.fullmatch(stream.take_through(_LINE_END)):
        if not (n_bytes := int(size_line[1], 16)):
            return
        yield from stream.take(n_bytes)
        if stream.take_through(_LINE_END) not in (b"\r\n", b"\n"):
            break
    raise HttpFramingError


class _StreamBuffer:
    """A read-ahead buffer over a byte stream. Callers delete consumed bytes from `data`."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self.data = bytearray()
        self._pieces = filter(None, chunks)

    def fill(self, n_bytes: int) -> bool:
        """Buffer at least `n_bytes` bytes. Return False if the stream ends first."""
        while len(self.data) < n_bytes and (chunk := next(self._pieces, None)):
            self.data += chunk
        return len(self.data) >= n_bytes

    def starts_with(self, pattern: re.Pattern) -> bool:
        self.fill(_START_BYTES)
        return bool(pattern.match(self.data))

    def end_of(self, delimiter: re.Pattern) -> int:
        """Return the end offset of a short delimiter's first match within `HELD_BYTES`, or 0."""
        search_start = 0
        while not (match := delimiter.search(self.data, search_start, HELD_BYTES)):
            search_start = max(len(self.data) - _START_BYTES, 0)
            if len(self.data) >= HELD_BYTES or not self.fill(len(self.data) + 1):
                return 0
        return match.end()

    def take_through(self, delimiter: re.Pattern) -> bytes:
        return self._pop(self.end_of(delimiter))

    def take(self, n_bytes: int) -> Iterator[bytes]:
        """Consume up to `n_bytes` bytes, yielding chunks as they are read."""
        while n_bytes and self.fill(1):
            chunk = self._pop(n_bytes)
            n_bytes -= len(chunk)
            yield chunk

    def skip_to(self, pattern: re.Pattern) -> None:
        """Discard at least one byte, then everything before the next match of `pattern`."""
        del self.data[:1]
        while not (match := pattern.search(self.data)):
            del self.data[:-_START_BYTES]
            if not self.fill(len(self.data) + 1):
                break
        del self.data[: match.start() if match else None]

    def _pop(self, n_bytes: int) -> bytes:
        chunk = bytes(self.data[:n_bytes])
        del self.data[:n_bytes]
        return chunk


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\n"))
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in pairs
        if colon
    }


def _split_members(file: _StreamBuffer) -> Iterator[RecordFragment | None]:
    while file.fill(1):
        yield from _split_records(_StreamBuffer(_inflate_member(file)))


def _split_records(stream: _StreamBuffer) -> Iterator[RecordFragment | None]:
    while stream.fill(1):
        fragment = None
        for fragment in _read_record(stream):
            yield fragment
        if not (fragment and fragment.is_last):
            yield None
            stream.skip_to(_RECORD_START)


def _read_record(stream: _StreamBuffer) -> Iterator[RecordFragment]:
    """Yield the next record's fragments. Its tail stays buffered if the terminator is invalid."""
    start = stream.end_of(_EMPTY_LINE) if stream.starts_with(_RECORD_START) else 0
    fields = _parse_fields(header := stream.data[:start])
    length = parse_int_field(fields, "content-length")
    if length is None or length < 0 or _is_truncated_header(header):
        return
    for offset in range(0, max(length, 1), PIECE_BYTES):
        remaining = length - offset
        if not stream.fill(start + min(remaining, HELD_BYTES) + len(_HEADER_END)):
            return
        if remaining <= HELD_BYTES and not stream.data.startswith(
            _HEADER_END, start + remaining
        ):
            return
        end = start + min(remaining, PIECE_BYTES)
        is_last = remaining <= PIECE_BYTES
        data = bytes(stream.data[start:end])
        del stream.data[: end + is_last * len(_HEADER_END)]
        start = 0
        yield RecordFragment(fields, offset, data, is_last)


def _is_truncated_header(header: bytes) -> bool:
    """Return whether a header runs into the next record, which repeats some of its fields."""
    _, current, *others = _RECORD_START.split(header, maxsplit=2)
    return any(
        _parse_fields(current).keys() & _parse_fields(other).keys() for other in others
    )


def _inflate_member(file: _StreamBuffer) -> Iterator[bytes]:
    """Decompress the next gzip member, leaving the stream positioned at the following one.

    The last byte is withheld until the checksum is verified. A corrupt member ends with a NUL byte
    instead, which can never complete a record.
    """
    decompressor = zlib.decompressobj(wbits=31)
    consumed = 0
    pending = b""
    with suppress(zlib.error):
        while not decompressor.eof and (
            file.fill(consumed + _INFLATE_BYTES) or consumed < len(file.data)
        ):
            yield pending[:-1]
            compressed = file.data[consumed : consumed + _INFLATE_BYTES]
            pending = pending[-1:] + decompressor.decompress(compressed)
            consumed += len(compressed) - len(decompressor.unused_data)
            del file.data[: max(consumed - HELD_BYTES, 0)]
            consumed = min(consumed, HELD_BYTES)
    if decompressor.eof:
        del file.data[:consumed]
    else:
        file.skip_to(_GZIP_MAGIC)
    yield pending if decompressor.eof else b"\0"
