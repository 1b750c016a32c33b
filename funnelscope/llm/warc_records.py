"""Write individual WARC 1.1 records and recover the valid records from a corrupt file."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_VERSION_LINE_BYTES = len(b"WARC/1.1\r\n")
_HEADER_LINE = re.compile(r"([!-9;-~]+):([^\x00-\x08\x0A-\x1F]*)")
_INVALID_HEADER_PATTERN = re.compile(
    rb"[\x00-\x08\x0B\x0C\x0E-\x1F]|[^\r]\n|\n[!-9;-~]+[^!-~]"
)
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_READ_CHUNK_BYTES = 1 << 13
_PAGE_BYTES = 1 << 22
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class ByteSpan(NamedTuple):
    """A byte range of a file or gzip member, read lazily one page at a time."""

    source: pa.NativeFile | _GzipMember
    start: int
    size: int

    def pages(self) -> Iterator[bytes]:
        for offset in range(0, self.size, _PAGE_BYTES):
            yield self.source.read_at(
                min(_PAGE_BYTES, self.size - offset), self.start + offset
            )

    def digest(self, kind: str) -> bytes:
        hasher = hashlib.new(kind)
        for page in self.pages():
            hasher.update(page)
        return hasher.digest()

    def after(self, delimiter: bytes) -> ByteSpan:
        """Return the span after the first `delimiter`, or an empty span if it is not found."""
        for offset in range(0, self.size, _READ_CHUNK_BYTES):
            n_bytes = min(_READ_CHUNK_BYTES + len(delimiter), self.size - offset)
            if delimiter in (data := self.source.read_at(n_bytes, self.start + offset)):
                skipped = offset + data.index(delimiter) + len(delimiter)
                return ByteSpan(self.source, self.start + skipped, self.size - skipped)
        return self._replace(size=0)


class Record(NamedTuple):
    """A valid record and its byte range in the file. Header names are lowercased.

    The `payload` is only readable while the file is open.
    """

    start: int
    end: int
    headers: dict[str, str]
    payload: ByteSpan


class Gap(NamedTuple):
    """A byte range with no valid record, and the first validation error found in it."""

    start: int
    end: int
    reason: str


# The entries parsed at an offset, and the offset at which they end.
_ReadResult = tuple[Iterable[Record | Gap], int]


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def gzip_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is None."""
    computed_headers = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    fields = {**headers, **computed_headers}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header_bytes, BLANK_LINE, block, BLANK_LINE]), level, _GZIP_WBITS
    )


def recover_records(file: pa.NativeFile) -> Iterator[Record | Gap]:
    """Yield a file's valid records, uncompressed or gzipped, and the gaps between them.

    After a validation error, the scan resumes at the next gzip header or version line that starts
    a valid record. Records can be of any size: only the headers and a few pages are in memory at
    a time. Entries inside a gzip member are reported with the member's offsets.
    """

    def read_member_or_record(file: pa.NativeFile, start: int) -> _ReadResult:
        if file.read_at(len(_GZIP_MAGIC), start) != _GZIP_MAGIC:
            return _read_uncompressed_record(file, start)
        member = _GzipMember(file, start)
        entries = _scan_records(member, _read_uncompressed_record)
        # Gaps are never adjacent, so if the member has any records, one is in the first two entries.
        peeked = list(islice(entries, 2))
        if not any(isinstance(item, Record) for item in peeked):
            raise _CorruptRecordError(
                peeked[0].reason if peeked else "empty gzip member"
            )
        with_offsets = (
            item._replace(start=start, end=member.end)
            for item in chain(peeked, entries)
        )
        return with_offsets, member.end

    return _scan_records(file, read_member_or_record)


class _GzipMember:
    """A random-access reader for a valid gzip member that ends at offset `end` in its file.

    The member is decompressed once for validation. The decompressor state is checkpointed at the
    start of every page, so any page can be decompressed again independently.
    """

    def __init__(self, file: pa.NativeFile, start: int) -> None:
        self._file = file
        self._states = []
        self.end = start
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            self._states.append((decompressor.copy(), self.end))
            page, self.end = self._inflate(decompressor, self.end)
        self._size = (len(self._states) - 1) * _PAGE_BYTES + len(page)
        self._recent = {len(self._states) - 1: page}

    def size(self) -> int:
        return self._size

    def read_at(self, n_bytes: int, offset: int) -> bytes:
        parts = []
        stop = min(offset + n_bytes, self._size)
        while offset < stop:
            page_number, page_offset = divmod(offset, _PAGE_BYTES)
            parts.append(
                self._page(page_number)[page_offset : page_offset + stop - offset]
            )
            offset += len(parts[-1])
        return b"".join(parts)

    def _page(self, number: int) -> bytes:
        if number not in self._recent:
            decompressor, offset = self._states[number]
            adjacent_pages = {
                n: page for n, page in self._recent.items() if abs(n - number) == 1
            }
            self._recent = adjacent_pages | {
                number: self._inflate(decompressor.copy(), offset)[0]
            }
        return self._recent[number]

    def _inflate(self, decompressor, place: int) -> tuple[bytes, int]:
        """Decompress one page from file offset `place` and return it with the next offset."""
        parts, remaining = [], _PAGE_BYTES
        while remaining and not decompressor.eof:
            if not (compressed := self._file.read_at(_READ_CHUNK_BYTES, place)):
                raise _CorruptRecordError("gzip member is cut off")
            try:
                parts.append(decompressor.decompress(compressed, remaining))
            except zlib.error as error:
                raise _CorruptRecordError("gzip member is corrupt") from error
            unread = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            place = place + len(compressed) - len(unread)
            remaining = remaining - len(parts[-1])
        return b"".join(parts), place


def _scan_records(
    file: pa.NativeFile | _GzipMember, read_entries: Callable[..., _ReadResult]
) -> Iterator[Record | Gap]:
    offset, size, gap = 0, file.size(), None
    while offset < size:
        try:
            entries, end = read_entries(file, offset)
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, size, str(error))
            offset = _find_next_start(file, offset + 1)
            continue
        if gap:
            yield gap._replace(end=offset)
        yield from entries
        offset, gap = end, None
    if gap:
        yield gap


def _find_next_start(file: pa.NativeFile | _GzipMember, place: int) -> int:
    for offset in range(place, file.size(), _READ_CHUNK_BYTES):
        if match := _RECORD_START_PATTERN.search(
            file.read_at(_READ_CHUNK_BYTES + _VERSION_LINE_BYTES, offset)
        ):
            return offset + match.start()
    return file.size()


def _read_uncompressed_record(
    file: pa.NativeFile | _GzipMember, start: int
) -> _ReadResult:
    record = _read_record(file, start)
    return [record], record.end


def _read_record(file: pa.NativeFile | _GzipMember, start: int) -> Record:
    headers, block_start = _read_headers(file, start)
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise _CorruptRecordError("content length is no number")
    block = ByteSpan(file, block_start, int(headers["content-length"]))
    end = block_start + block.size + len(BLANK_LINE)
    if end > file.size():
        raise _CorruptRecordError("record is cut off")
    if file.read_at(len(BLANK_LINE), block_start + block.size) != BLANK_LINE:
        raise _CorruptRecordError("record does not end at its content length")
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.after(BLANK_LINE) if is_http else block
    if "warc-block-digest" in headers:
        _verify_digest(headers["warc-block-digest"], block)
    elif headers["warc-type"] != "revisit":
        _verify_digest(headers.get("warc-payload-digest", ""), payload)
    return Record(start, end, headers, payload)


def _read_headers(
    file: pa.NativeFile | _GzipMember, start: int
) -> tuple[dict[str, str], int]:
    """Return a record's headers and block offset. Reading stops early on invalid header bytes."""
    data = file.read_at(_READ_CHUNK_BYTES, start)
    if not _VERSION_LINE.match(data):
        raise _CorruptRecordError("no version line")
    remaining = file.size() - start
    while (
        BLANK_LINE not in data
        and len(data) < remaining
        and not _INVALID_HEADER_PATTERN.search(data)
    ):
        data = file.read_at(2 * len(data), start)
    header_bytes, separator, _ = data.partition(BLANK_LINE)
    unfolded = re.sub(
        r"\r\n[ \t]+", " ", header_bytes[_VERSION_LINE_BYTES:].decode(errors="replace")
    )
    fields = list(map(_HEADER_LINE.fullmatch, unfolded.split("\r\n")))
    if not separator or not all(fields):
        raise _CorruptRecordError("headers are malformed")
    headers = {field[1].lower(): field[2].strip() for field in fields}
    if _VERSION_LINE.search(header_bytes, 1) and len(headers) < len(fields):
        raise _CorruptRecordError("headers run into the next record")
    if any(name not in headers for name in _REQUIRED_HEADERS):
        raise _CorruptRecordError("a required header is missing")
    return headers, start + len(header_bytes) + len(separator)


def _verify_digest(digest_header: str, data: ByteSpan) -> None:
    """Verify `data` against a base32 or hex digest. Unknown algorithms are not checked."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = data.digest(algorithm)
        encodings = base64.b32encode(digest).decode().lower().rstrip("="), digest.hex()
        if expected.rstrip("=") not in encodings:
            raise _CorruptRecordError("digest does not match")
