"""Streaming WARC record parser that resynchronises after corrupt data."""

import re
import zlib
from collections.abc import Iterator
from itertools import groupby
from typing import BinaryIO

# A row cannot be much larger than this, so a greater declared length is treated as corrupt.
MAX_RECORD_BYTES = 1 << 30

_CHUNK_BYTES = 1 << 16
_GZIP_MAGIC = b"\x1f\x8b\x08"

_CONTENT = re.compile(rb"(?=[^\r\n])")
_NEXT_RECORD = re.compile(rb"(?=WARC/\d\.\d\d?\r?\n)")
_END_OF_HEAD = re.compile(rb"\n\r?\n")
_LENGTH = re.compile(rb"(?i)\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r?\n")
_AFTER_BLOCK = re.compile(rb"\r?\n\r?\n|[\r\n]*(?:WARC/|\Z)")

# Upper bound on the length of any delimiter the parser searches for.
_MARK_BYTES = 16


def iter_records(
    stream: BinaryIO, is_gzipped: bool
) -> Iterator[tuple[bytes | None, str | None]]:
    """Yield ``(record, error)`` for each record in a file, with ``error=None`` for valid records.

    The error is ``bad_length`` if Content-Length is missing or invalid, ``cut_off`` if the record
    is truncated, ``wrong_length`` if it does not end at its declared length, or ``not_a_record``.
    A corrupt record extends to the start of the next one. Data that cannot be decompressed yields
    ``(None, "bad_compression")``.
    """
    chunks = iter(lambda: stream.read(_CHUNK_BYTES), b"")
    decompressed = _decompress_gzip_members(chunks) if is_gzipped else chunks
    for is_corrupt, segment in groupby(decompressed, lambda chunk: chunk is None):
        yield from (
            [(None, "bad_compression")]
            if is_corrupt
            else _SegmentBuffer(segment).records()
        )


def _decompress_gzip_members(chunks: Iterator[bytes]) -> Iterator[bytes | None]:
    """Decompress concatenated gzip members, yielding ``None`` for corrupt or truncated data."""
    decoder, data = None, b""
    for chunk in chunks:
        data += chunk
        while len(data) >= (1 if decoder else len(_GZIP_MAGIC)):
            decoder = decoder or zlib.decompressobj(zlib.MAX_WBITS | 16)
            try:
                yield decoder.decompress(data)
                decoder, data = None if decoder.eof else decoder, decoder.unused_data
            except zlib.error:
                yield None
                start = data.find(_GZIP_MAGIC, 1)
                decoder, data = (
                    None,
                    data[start if start > 0 else 1 - len(_GZIP_MAGIC) :],
                )
    if decoder or data:
        yield None


class _SegmentBuffer:
    """Buffer over a contiguous byte segment that reads only enough to validate the next record."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks, self._held = chunks, bytearray()

    def records(self) -> Iterator[tuple[bytes, str | None]]:
        while (start := self._find(_CONTENT)) is not None:
            del self._held[:start]
            end, error = self._measure()
            if error:
                end = self._find(_NEXT_RECORD, 1) or len(self._held)
            yield bytes(self._held[:end]), error
            del self._held[:end]

    def _measure(self) -> tuple[int | None, str | None]:
        """Return ``(end_offset, None)`` for the first record, or ``(None, error)`` if corrupt."""
        header_end = self._find(_END_OF_HEAD)
        if not self._held.startswith(b"WARC/"):
            return None, "not_a_record"
        if header_end is None or _NEXT_RECORD.search(self._held, 1, header_end):
            return None, "cut_off"
        length_match = _LENGTH.search(self._held, 0, header_end)
        if (
            not length_match
            or (end := header_end + int(length_match[1])) > MAX_RECORD_BYTES
        ):
            return None, "bad_length"
        if not self._holds(end + _MARK_BYTES) and len(self._held) < end:
            return None, "cut_off"
        return (
            (end, None)
            if _AFTER_BLOCK.match(self._held, end)
            else (None, "wrong_length")
        )

    def _find(self, pattern: re.Pattern, start: int = 0) -> int | None:
        while not (match := pattern.search(self._held, start)):
            start = max(start, len(self._held) - _MARK_BYTES)
            if len(self._held) > MAX_RECORD_BYTES or not self._holds(
                len(self._held) + 1
            ):
                return None
        return match.end()

    def _holds(self, n_bytes: int) -> bool:
        while (
            len(self._held) < n_bytes
            and (chunk := next(self._chunks, None)) is not None
        ):
            self._held += chunk
        return len(self._held) >= n_bytes
