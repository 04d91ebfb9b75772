"""Serialization and corruption-tolerant parsing of WARC records (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Generator, Iterator, Mapping
from contextlib import suppress
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RESTART = re.compile(re.escape(GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_HEADER_END = re.compile(BLANK_LINE)
_FIELD = re.compile(r"([!-9;-~]+):(.*)")
_FOLD = re.compile(r"\r\n[ \t]+")
_DIGESTS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 16 << 20
_WINDOW_BYTES = 4 << 20
_STEP_BYTES = 8 << 10
_GZIP_WINDOW = 31


class Record(NamedTuple):
    """A validated WARC record. Field names are lowercase.

    In a gzip file, ``offset`` and ``length`` refer to the enclosing member. If the member is corrupt, its bytes are
    reported as a gap and ``length`` is zero.
    """

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range in which no valid record starts, with its first validation error."""

    offset: int
    length: int
    problem: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def base32_sha1(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC field value: ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record with its length and block digest, optionally as a gzip member. Null fields are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": base32_sha1(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    record = b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])
    return zlib.compress(record, 3, _GZIP_WINDOW) if compress else record


def recover_records(stream: "pa.NativeFile | _Member") -> Iterator[Record | Gap]:
    """Yield all valid records and gaps in a plain or gzip archive, holding one record in memory at a time.

    A gzip member must pass its CRC-32 and size checks. A record needs a version line, well-formed and complete
    fields, a terminating blank line at its declared length, and a matching block digest if it declares one. After a
    failure, the scan resynchronizes by trying each subsequent gzip signature and version line. A corrupt member with
    multiple records, as in an archive compressed as a whole, is reported as a gap, but records that can be verified
    by their digests are still recovered.
    """
    source = _BufferedReader(stream)
    offset = 0
    gap_start = 0
    first_error = None
    while offset < source.size:
        member = (
            _GzipMemberReader(source, offset)
            if source.read(offset, len(GZIP_MAGIC)) == GZIP_MAGIC
            else None
        )
        try:
            entries = member.contents() if member else [_read_record(source, offset)]
        except _CorruptRecordError as exc:
            first_error = first_error or str(exc)
            recovered_end = (yield from member.rescue()) if member else offset
            offset = source.search(
                _RESTART, max(recovered_end, offset + 1), source.size
            )
            continue
        if first_error:
            yield Gap(gap_start, offset - gap_start, first_error)
        yield from entries
        offset = member.end if member else offset + entries[0].length
        gap_start, first_error = offset, None
    if first_error:
        yield Gap(gap_start, source.size - gap_start, first_error)


class _BufferedReader:
    """Random-access file reader that buffers reads to reduce storage requests."""

    def __init__(self, stream: "pa.NativeFile | _Member"):
        self._stream, self.size = stream, stream.size()
        self._window, self._start = b"", 0

    def read(self, offset: int, length: int) -> bytes:
        length = min(length, self.size - offset)
        if not self._start <= offset <= self._start + len(self._window) - length:
            read_size = min(max(length, _WINDOW_BYTES), self.size - offset)
            self._window, self._start = self._stream.read_at(read_size, offset), offset
        return self._window[offset - self._start : offset - self._start + length]

    def search(self, pattern: re.Pattern, start: int, stop: int) -> int:
        """Return the offset of the first match of a short pattern, or ``stop`` if there is none before it."""
        for offset in range(start, stop, _STEP_BYTES):
            if match := pattern.search(self.read(offset, _STEP_BYTES + 16)):
                return min(offset + match.start(), stop)
        return stop


class _GzipMemberReader:
    """File-like view of a gzip member's decompressed bytes, up to any corruption.

    Only the first window is cached. The rest is decompressed on demand from a decompressor checkpoint per window.
    """

    def __init__(self, source: _BufferedReader, offset: int):
        self._source = source
        self._start = offset
        self.end = offset
        self._head, self._size = bytearray(), 0
        self._saved = [(0, offset, zlib.decompressobj(_GZIP_WINDOW))]
        try:
            is_complete = self._advance(zlib.decompressobj(_GZIP_WINDOW), _STEP_BYTES)
            self._problem = None if is_complete else "gzip member is cut off"
        except zlib.error:
            self._problem = "gzip member is corrupt"
            self._creep_up_to_damage()

    def size(self) -> int:
        return self._size

    def read_at(self, length: int, position: int) -> bytes:
        if position + length <= len(self._head):
            return bytes(self._head[position : position + length])
        return self._inflate_again(position, position + length)[0]

    def contents(self) -> Iterator[Record | Gap]:
        """Return the member's records and gaps, raising if the member is corrupt or truncated."""
        if self._problem:
            raise _CorruptRecordError(self._problem)
        return (
            entry._replace(offset=self._start, length=self.end - self._start)
            for entry in recover_records(self)
        )

    def rescue(self) -> Generator[Record, None, int]:
        """Yield digest-verified records followed by another record start, and return the last one's end offset."""
        reader, position = _BufferedReader(self), 0
        for entry in recover_records(self):
            is_verified = (
                isinstance(entry, Record) and _parse_digest(entry.fields)[0] in _DIGESTS
            )
            if is_verified and _RESTART.match(
                reader.read(entry.offset + entry.length, 16)
            ):
                position = entry.offset + entry.length
                yield entry._replace(offset=self._start, length=0)
        return self._inflate_again(max(position - 1, 0), position)[1]

    def _advance(self, decompressor, chunk_size: int) -> bool:
        """Decompress in chunks to the end of the member or file, and return whether the member is complete."""
        while not decompressor.eof and (
            data := self._source.read(self.end, chunk_size)
        ):
            if self._size - self._saved[-1][0] >= _WINDOW_BYTES:
                self._saved.append((self._size, self.end, decompressor.copy()))
            decompressed = decompressor.decompress(data)
            if len(self._saved) == 1:
                self._head += decompressed
            self._size += len(decompressed)
            self.end += len(data) - len(decompressor.unused_data)
        return decompressor.eof

    def _creep_up_to_damage(self) -> None:
        """Retry the failed chunk byte by byte, because zlib returns no partial output on error."""
        _, offset, decompressor = self._saved[-1]
        decompressor = decompressor.copy()
        decompressor.decompress(self._source.read(offset, self.end - offset))
        with suppress(zlib.error):
            self._advance(decompressor, 1)

    def _inflate_again(self, start: int, stop: int) -> tuple[bytes, int]:
        """Decompress a byte range from the preceding checkpoint, and return it with the file offset reached."""
        checkpoint_position, offset, decompressor = self._saved[
            bisect_right(self._saved, start, key=itemgetter(0)) - 1
        ]
        decompressor = decompressor.copy()
        decompressed = bytearray()
        while remaining := stop - checkpoint_position - len(decompressed):
            data = self._source.read(offset, min(_STEP_BYTES, self.end - offset))
            decompressed += decompressor.decompress(data, remaining)
            offset += len(data) - len(decompressor.unconsumed_tail)
        del decompressed[: start - checkpoint_position]
        return bytes(decompressed), offset


def _read_record(source: _BufferedReader, offset: int) -> Record:
    if not _VERSION_LINE.match(source.read(offset, 16)):
        raise _CorruptRecordError("no version line")
    limit = min(offset + _MAX_HEADER_BYTES, source.size)
    if (header_end := source.search(_HEADER_END, offset, limit)) == limit:
        raise _CorruptRecordError("header does not end")
    header = source.read(offset, header_end - offset).decode(errors="replace")
    lines = [
        _FIELD.fullmatch(line) for line in _FOLD.sub(" ", header).split("\r\n")[1:]
    ]
    if not all(lines):
        raise _CorruptRecordError("malformed field")
    names = [line[1].lower() for line in lines]
    fields = {name: line[2].strip() for name, line in zip(names, lines, strict=True)}
    if any(names.count(name) != 1 for name in REQUIRED_FIELDS):
        raise _CorruptRecordError("required field is missing or repeated")
    if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("length is not a number")
    start = header_end + len(BLANK_LINE)
    length = int(fields["content-length"])
    if start + length + len(BLANK_LINE) > source.size:
        raise _CorruptRecordError("record is cut off")
    if source.read(start + length, len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("record does not end at its length")
    block = source.read(start, length)
    if not _digest_matches(*_parse_digest(fields), block):
        raise _CorruptRecordError("block digest differs")
    return Record(offset, start + length + len(BLANK_LINE) - offset, fields, block)


def _parse_digest(fields: Mapping[str, str]) -> tuple[str, str]:
    algorithm, _, value = fields.get("warc-block-digest", "").lower().partition(":")
    return algorithm, value


def _digest_matches(algorithm: str, expected: str, data: bytes) -> bool:
    """Check data against a Base32 or hex digest. Unsupported algorithms cannot be verified and always pass."""
    if algorithm not in _DIGESTS:
        return True
    digest = hashlib.new(algorithm, data).digest()
    return expected.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
