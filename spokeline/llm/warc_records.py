"""Serialization and streaming parsing of WARC records (ISO 28500).

Compressed files have one gzip member per record. Members written here include the `sl` extra field
suggested in the standard's annex. It stores their compressed and uncompressed lengths, so a reader can
seek past a record without decompressing it.
"""

import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

BLANK_LINE = b"\r\n\r\n"

_GZIP_SIGNATURE = b"\x1f\x8b"
# Deflate method, FEXTRA flag, no mtime, unknown OS, and the header of the 12-byte `sl` extra field.
_GZIP_MEMBER_HEADER = (
    _GZIP_SIGNATURE + b"\x08\x04\x00\x00\x00\x00\x00\xff" + b"\x0c\x00sl\x08\x00"
)
_HAS_EXTRA_FIELD = 0x04
_EXTRA_FIELD_START = 10
_UINT32_PAIR = struct.Struct("<II")
_CONTROL_CHARACTER = re.compile(r"[\x00-\x08\x0a-\x1f\x7f]")
_FIELD_NAME = re.compile(r"[!#$%&'*+.^_`|~0-9A-Za-z-]+")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_HEADER_CHUNK_BYTES = 1024
_COMPRESSED_CHUNK_BYTES = 8192
_SKIP_CHUNK_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 24


class MalformedWarcError(ValueError):
    """Raised when a file is truncated or is not valid WARC."""


def serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record with its Content-Length, percent-encoding control characters to prevent header injection."""
    lines = ["WARC/1.1"]
    for name, value in {**fields, "Content-Length": str(len(block))}.items():
        if not _FIELD_NAME.fullmatch(name):
            raise ValueError(f"Not a valid header name: {name!r}")
        lines.append(
            f"{name}: {value if value.isprintable() else _CONTROL_CHARACTER.sub(_percent_encode, value)}"
        )
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def build_gzip_member(record: bytes, level: int) -> bytes:
    compressed = zlib.compress(record, level, -zlib.MAX_WBITS)
    lengths = _UINT32_PAIR.pack(
        len(_GZIP_MEMBER_HEADER) + len(compressed) + 2 * _UINT32_PAIR.size, len(record)
    )
    return b"".join(
        [
            _GZIP_MEMBER_HEADER,
            lengths,
            compressed,
            _UINT32_PAIR.pack(zlib.crc32(record), len(record)),
        ]
    )


class RecordScanner:
    """Scans the records between two record boundaries of a seekable file, uncompressed or gzipped."""

    def __init__(self, file: BinaryIO, start: int, stop: int):
        file.seek(start)
        is_gzipped = file.read(len(_GZIP_SIGNATURE)) == _GZIP_SIGNATURE
        file.seek(start)
        self._source = (
            _GzipReader(file, stop) if is_gzipped else _PlainReader(file, stop)
        )
        self._held = b""
        self._block_left = 0

    def headers(self) -> Iterator[dict[str, str]]:
        """Yield each record's header fields, keyed by lowercase name. Content is skipped unless `block` is called."""
        while header := self._next_header():
            version, *lines = _HEADER_CONTINUATION.sub(
                " ", header.decode(errors="replace")
            ).split("\r\n")
            fields: dict[str, str] = {}
            for line in lines:
                name, _, value = line.partition(":")
                name, value = name.lower(), value.strip(" \t")
                fields[name] = f"{fields[name]}, {value}" if name in fields else value
            if (
                not version.startswith("WARC/")
                or not fields.get("content-length", "").isdecimal()
            ):
                raise MalformedWarcError(f"Not a record header: {header[:80]!r}")
            self._block_left = int(fields["content-length"])
            yield fields
            bytes_to_skip, self._held = (
                self._block_left - len(self._held),
                self._held[self._block_left :],
            )
            if bytes_to_skip > 0:
                self._source.skip(bytes_to_skip)

    def block(self) -> bytes:
        """Read the content block of the record most recently yielded by `headers`."""
        chunks = [self._held]
        remaining = self._block_left - len(self._held)
        while remaining > 0:
            chunks.append(self._source.more(remaining))
            if not chunks[-1]:
                raise MalformedWarcError("The file ends inside a record")
            remaining -= len(chunks[-1])
        buffer = b"".join(chunks)
        block, self._held, self._block_left = (
            buffer[: self._block_left],
            buffer[self._block_left :],
            0,
        )
        return block

    def _next_header(self) -> bytes:
        while True:
            header, separator, rest = self._held.lstrip(b"\r\n").partition(BLANK_LINE)
            if separator:
                self._held = rest
                return header
            chunk = self._source.more(max(_HEADER_CHUNK_BYTES, len(header)))
            if not chunk and not header:
                return b""
            if not chunk or len(header) > _MAX_HEADER_BYTES:
                raise MalformedWarcError(
                    f"A record header does not end: {header[:80]!r}"
                )
            self._held = header + chunk


class _PlainReader:
    def __init__(self, file: BinaryIO, stop: int):
        self._file, self._stop = file, stop

    def more(self, size: int) -> bytes:
        return self._file.read(min(size, self._stop - self._file.tell()))

    def skip(self, size: int) -> None:
        if self._file.tell() + size > self._stop:
            raise MalformedWarcError("The file ends inside a record")
        self._file.seek(size, 1)


class _GzipReader:
    def __init__(self, file: BinaryIO, stop: int):
        self._file, self._stop = file, stop
        self._inflater = None
        self._member_end = self._member_left = 0

    def more(self, size: int) -> bytes:
        """Read up to `size` decompressed bytes from one member. The result is empty only at the end of the range."""
        while self._inflater or self._open_member():
            compressed = self._inflater.unconsumed_tail or self._file.read(
                _COMPRESSED_CHUNK_BYTES
            )
            try:
                decompressed = self._inflater.decompress(compressed, size)
            except zlib.error as error:
                raise MalformedWarcError(
                    f"A gzip member is damaged: {error}"
                ) from error
            self._member_left -= len(decompressed)
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), 1)
                self._inflater = None
            elif not decompressed and not compressed:
                raise MalformedWarcError("The file ends inside a gzip member")
            if decompressed:
                return decompressed
        return b""

    def skip(self, size: int) -> None:
        if (
            self._inflater
            and self._member_left == size + len(BLANK_LINE)
            and self._member_end <= self._stop
        ):
            self._file.seek(self._member_end)
            self._inflater, size = None, 0
        while size:
            skipped = len(self.more(min(size, _SKIP_CHUNK_BYTES)))
            if not skipped:
                raise MalformedWarcError("The file ends inside a record")
            size -= skipped

    def _open_member(self) -> bool:
        start = self._file.tell()
        if start >= self._stop:
            return False
        header = self._file.read(len(_GZIP_MEMBER_HEADER))
        lengths = self._file.read(_UINT32_PAIR.size)
        self._file.seek(start)
        has_lengths = (
            len(lengths) == _UINT32_PAIR.size
            and header[3] & _HAS_EXTRA_FIELD
            and header[_EXTRA_FIELD_START:] == _GZIP_MEMBER_HEADER[_EXTRA_FIELD_START:]
        )
        compressed_size, self._member_left = (
            _UINT32_PAIR.unpack(lengths) if has_lengths else (0, 0)
        )
        self._member_end = start + compressed_size
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        return True


def _percent_encode(match: re.Match) -> str:
    return quote(match[0])
