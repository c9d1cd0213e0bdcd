"""WARC record serialization and scanning, with lazy decoding of content blocks.

A compressed file has one gzip member per record. Members written here store their length in the ``sl`` extra field,
so a record can be skipped with a seek. A member without that field must be decompressed to find its end.
"""

import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

GZIP_MAGIC = b"\x1f\x8b"
BLANK_LINE = b"\r\n\r\n"
MAX_HEADER_BYTES = 16 << 20

# A gzip header with one extra field, "sl", which holds the member's compressed and uncompressed lengths.
_MEMBER_HEADER_PREFIX = GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_UINT32_PAIR = struct.Struct("<II")
_MEMBER_HEADER_BYTES = len(_MEMBER_HEADER_PREFIX) + _UINT32_PAIR.size
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or contains invalid WARC records."""


class Record(NamedTuple):
    """A WARC record with lowercase header names. ``read_block`` is only valid until the next record is fetched."""

    offset: int
    headers: dict[str, str]
    read_block: Callable[[], bytes]


def encode_record(headers: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a WARC record. Control characters in header values are percent-encoded to keep each on one line."""
    lines = (
        f"{name}: {_CONTROL_CHARS.sub(lambda match: quote(match[0]), str(value))}"
        for name, value in headers.items()
    )
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    record = b"".join([header_bytes, BLANK_LINE, block, BLANK_LINE])
    if not compress:
        return record
    body = zlib.compress(record, level=1, wbits=-zlib.MAX_WBITS) + _UINT32_PAIR.pack(
        zlib.crc32(record), len(record)
    )
    return (
        _MEMBER_HEADER_PREFIX
        + _UINT32_PAIR.pack(_MEMBER_HEADER_BYTES + len(body), len(record))
        + body
    )


def scan_records(file: BinaryIO, file_size: int) -> Iterator[Record]:
    """Yield the records of a plain or gzipped file of ``file_size`` bytes, parsing only their headers."""
    offset = 0
    while offset < file_size:
        file.seek(offset)
        start = file.read(_MEMBER_HEADER_BYTES)
        file.seek(offset)
        reader = (
            _GzipMemberReader(file, start)
            if start.startswith(GZIP_MAGIC)
            else _PlainRecordReader(file)
        )
        yield Record(offset, reader.read_headers(), reader.read_block)
        offset = reader.end()
    if offset > file_size:
        raise CorruptArchiveError("the last record is cut short")


class _PlainRecordReader:
    """Sequential reader for a single uncompressed record."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._offset = file.tell()
        self._front = b""
        self._block_start = self._block_end = 0

    def read_headers(self) -> dict[str, str]:
        while (header_end := self._front.find(BLANK_LINE)) < 0:
            chunk = self._read(max(len(self._front), 1024))
            self._front += chunk
            if not chunk or len(self._front) > MAX_HEADER_BYTES:
                raise CorruptArchiveError(
                    f"the header at byte {self._offset} does not end"
                )
        version, *lines = _FOLDED_LINE.sub(
            " ", self._front[:header_end].decode(errors="replace")
        ).split("\r\n")
        headers = {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        }
        if (
            not version.startswith("WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise CorruptArchiveError(f"no record starts at byte {self._offset}")
        self._block_start = header_end + len(BLANK_LINE)
        self._block_end = self._block_start + int(headers["content-length"])
        return headers

    def read_block(self) -> bytes:
        record_end = self._block_end + len(BLANK_LINE)
        self._front += self._read(max(record_end - len(self._front), 0))
        if self._front[self._block_end : record_end] != BLANK_LINE:
            raise CorruptArchiveError(
                f"the record at byte {self._offset} does not have its stated length"
            )
        return self._front[self._block_start : self._block_end]

    def end(self) -> int:
        return self._offset + self._block_end + len(BLANK_LINE)

    def _read(self, num_bytes: int) -> bytes:
        return self._file.read(num_bytes)


class _GzipMemberReader(_PlainRecordReader):
    """Reader for a single record in a gzip member. Decompresses only the bytes requested."""

    def __init__(self, file: BinaryIO, start: bytes):
        super().__init__(file)
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        self._inflated = 0
        has_lengths = (
            len(start) == _MEMBER_HEADER_BYTES
            and start[3] & 4
            and start[12:16] == _MEMBER_HEADER_PREFIX[12:]
        )
        self._stated_lengths = (
            _UINT32_PAIR.unpack_from(start, len(_MEMBER_HEADER_PREFIX))
            if has_lengths
            else (0, 0)
        )

    def end(self) -> int:
        record_size = self._block_end + len(BLANK_LINE)
        if self._stated_lengths[0] and self._stated_lengths[1] == record_size:
            return self._offset + self._stated_lengths[0]
        while self._read(1 << 20):
            pass
        if self._inflated != record_size:
            raise CorruptArchiveError(
                f"the gzip member at byte {self._offset} does not hold exactly one record"
            )
        return self._file.tell() - len(self._inflater.unused_data)

    def _read(self, num_bytes: int) -> bytes:
        chunks = []
        target_size = self._inflated + num_bytes
        while self._inflated < target_size and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                min(max(num_bytes, 1024), 1 << 16)
            )
            try:
                chunks.append(
                    self._inflater.decompress(compressed, target_size - self._inflated)
                )
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"the gzip member at byte {self._offset} is corrupt"
                ) from error
            if not compressed and not chunks[-1]:
                raise CorruptArchiveError(
                    f"the gzip member at byte {self._offset} is cut short"
                )
            self._inflated += len(chunks[-1])
        return b"".join(chunks)
