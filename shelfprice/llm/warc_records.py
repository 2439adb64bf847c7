"""Task-local parsing and serialization of WARC records (ISO 28500), plain or as gzip members."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_WBITS = 16 + zlib.MAX_WBITS

_TERMINATOR = b"\r\n\r\n"
_MAGIC_PATTERNS = {
    False: re.compile(rb"WARC/1\.[01]\r\n"),
    True: re.compile(rb"\x1f\x8b\x08"),
}
_HEADER_PATTERN = re.compile(
    _MAGIC_PATTERNS[False].pattern + rb"(?:(?:[!-9;-~]++:|[ \t])[^\r\n]*+\r\n)*+"
)
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?i)\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r")
_FIELD_PATTERN = re.compile(r"\n([!-9;-~]+):([^\r\n]*(?:\r\n[ \t][^\r\n]*)*)")

_INITIAL_READ_BYTES = 4 << 10
_MAX_READ_BYTES = 1 << 20


class WarcRecord(NamedTuple):
    """A parsed record: header ``fields`` by lowercase name, content block and end offset."""

    fields: dict[str, str]
    block: bytes
    successor: int


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
    ]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _TERMINATOR, block, _TERMINATOR]
    )


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header, keyed by lowercase name."""
    matches = _FIELD_PATTERN.findall(header.decode(errors="replace"))
    return {name.lower(): " ".join(value.split()) for name, value in matches}


class ArchiveSplit:
    """A byte range of an archive, buffered in memory. Its records may extend past the range."""

    def __init__(self, file: pa.NativeFile, start: int, end: int, compressed: bool):
        self._file = file
        self._size = file.size()
        self._compressed = compressed
        self.start, self.end = start, min(end, self._size)
        self._data = file.read_at(
            min(end + _INITIAL_READ_BYTES, self._size) - start, start
        )

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the offset and successor offset of each candidate record in the split, in order."""
        for match in _MAGIC_PATTERNS[self._compressed].finditer(self._data):
            offset = self.start + match.start()
            if offset < self.end and (successor := self._successor(offset)):
                yield offset, successor

    def record(self, offset: int) -> WarcRecord | None:
        """Return the record at ``offset``, or None if no complete record starts there."""
        if self._compressed:
            chunks = []
            successor = self._inflate(offset, chunks.append)
            data = b"".join(chunks)
        elif successor := self._successor(offset):
            data = self._read(offset, successor - offset)
        if (
            not successor
            or _record_size(data) != len(data)
            or not data.endswith(_TERMINATOR)
        ):
            return None
        header, _, body = data.partition(_TERMINATOR)
        return WarcRecord(
            parse_header_fields(header), body[: -len(_TERMINATOR)], successor
        )

    def _successor(self, offset: int) -> int | None:
        """Return where the complete record at ``offset`` ends, without buffering its payload."""
        if self._compressed:
            return self._member_end(offset)
        read_size = _INITIAL_READ_BYTES
        while header_match := _HEADER_PATTERN.match(
            data := self._read(offset, read_size)
        ):
            if len(data) < read_size or data.find(b"\n", header_match.end()) >= 0:
                size = _record_size(data)
                if not size or (end := offset + size) > self._size:
                    return None
                return (
                    end
                    if self._read(end - len(_TERMINATOR), len(_TERMINATOR))
                    == _TERMINATOR
                    else None
                )
            read_size *= 4
        return None

    def _member_end(self, offset: int) -> int | None:
        """Return where the gzip member at ``offset`` ends if it holds exactly one complete record."""
        head, tail, size = b"", b"", 0

        def inspect_chunk(chunk: bytes) -> None:
            nonlocal head, tail, size
            if b"WARC/".startswith(head[:5]) and _TERMINATOR not in head:
                head += chunk
            tail, size = (tail + chunk[-len(_TERMINATOR) :])[
                -len(_TERMINATOR) :
            ], size + len(chunk)

        end = self._inflate(offset, inspect_chunk)
        return end if tail == _TERMINATOR and _record_size(head) == size else None

    def _inflate(self, offset: int, on_chunk) -> int | None:
        """Stream a gzip member's decompressed chunks to ``on_chunk`` and return its end offset."""
        decompressor = zlib.decompressobj(GZIP_WBITS)
        read_size = _INITIAL_READ_BYTES
        while not decompressor.eof and (data := self._read(offset, read_size)):
            try:
                on_chunk(decompressor.decompress(data, _MAX_READ_BYTES))
            except zlib.error:
                return None
            offset += len(data) - len(
                decompressor.unused_data or decompressor.unconsumed_tail
            )
            read_size = min(2 * read_size, _MAX_READ_BYTES)
        return offset if decompressor.eof else None

    def _read(self, offset: int, size: int) -> bytes:
        size = max(min(size, self._size - offset), 0)
        buffer_offset = offset - self.start
        if buffer_offset + size <= len(self._data):
            return self._data[buffer_offset : buffer_offset + size]
        return self._file.read_at(size, offset)


def _record_size(data: bytes) -> int | None:
    """Return the total record size implied by the header at the start of ``data``."""
    header_match = _HEADER_PATTERN.match(data)
    if not header_match or not data.startswith(b"\r\n", header_match.end()):
        return None
    length_match = _CONTENT_LENGTH_PATTERN.search(data, 0, header_match.end())
    return length_match and header_match.end() + 2 + int(length_match[1]) + len(
        _TERMINATOR
    )
