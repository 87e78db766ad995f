"""Encode and decode compressed WARC files (ISO 28500), which store one gzip member per record."""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PREFIX = b"WARC/"
_READ_BYTES = 1 << 14
# Deflate stores incompressible data verbatim, in blocks of at most this many bytes.
_STORED_BLOCK_BYTES = 65_535


class CorruptArchiveError(ValueError):
    """Raised when no valid record is found at an expected record boundary."""


class WarcRecord(NamedTuple):
    """A WARC record and the byte range of its gzip member. Header names are lowercase."""

    start: int
    stop: int
    headers: dict[str, str]
    block: bytes


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        head + BLANK_LINE + block + BLANK_LINE, compresslevel=6, mtime=0
    )


class ArchiveReader:
    """Reads records from any byte range of an open archive file of known size."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._size = file, size

    def _record_at(self, start: int) -> WarcRecord | None:
        """Decode the member at `start`; return None on an invalid checksum, header or length."""
        self._file.seek(start)
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        while not decompressor.eof:
            compressed = self._file.read(_READ_BYTES)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                return None
        head, _, body = bytes(content).partition(BLANK_LINE)
        lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[
            1:
        ]
        fields = (line.partition(":") for line in lines)
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        length = headers.get("content-length", "")
        if (
            not length.isdecimal()
            or int(length) > len(body)
            or body[int(length) :].strip(b"\r\n")
        ):
            return None
        stop = self._file.tell() - len(decompressor.unused_data)
        return WarcRecord(start, stop, headers, body[: int(length)])

    def _is_boundary(self, start: int) -> bool:
        """Check that `start` is a real record boundary, not one in an archive nested in a payload.

        A nested archive appears verbatim only inside a deflate stored block, so its chain of records
        breaks within one block length. A real chain continues past that or reaches end of file.
        """
        position = start
        while position < self._size and position - start <= _STORED_BLOCK_BYTES:
            if (record := self._record_at(position)) is None:
                return False
            position = record.stop
        return True

    def _first_boundary(self, start: int, stop: int) -> int | None:
        for window_start in range(start, stop, _READ_BYTES):
            self._file.seek(window_start)
            window = self._file.read(
                min(_READ_BYTES, stop - window_start) + len(_GZIP_MAGIC) - 1
            )
            for match in re.finditer(re.escape(_GZIP_MAGIC), window):
                if self._is_boundary(window_start + match.start()):
                    return window_start + match.start()
        return None

    def records(self, start: int, stop: int) -> Iterator[WarcRecord]:
        """Yield the records that start in a byte range. The last one may extend beyond `stop`.

        The boundary after the last record is also validated, so corruption that would make a later
        range skip valid records is always reported.
        """
        position = self._first_boundary(start, stop) if start else 0
        if position is None:
            return
        while position < stop and (record := self._record_at(position)):
            yield record
            position = record.stop
        if not self._is_boundary(position):
            raise CorruptArchiveError(
                f"no sound gzip member of one record at or after byte {position}"
            )
