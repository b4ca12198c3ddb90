"""Read records from any byte range of a WARC file (ISO 28500), uncompressed or gzipped per record.

Records are streamed, so memory usage is independent of record size. Unparseable bytes are skipped
until the next valid record, which also lets a scan start in the middle of a file.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = re.compile(b"\x1f\x8b\x08")
VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
MAX_SIGNATURE_BYTES = len(b"WARC/0.18\r\n")
BLANK_LINE = b"\r\n\r\n"
FIELD = re.compile(
    rb"\n(content-length|warc-record-id|warc-target-uri):([^\r\n]*)", re.IGNORECASE
)
MAX_HEADER_BYTES = 2**20
# Small enough that one read decompresses to a few megabytes even at the maximum compression ratio.
READ_BYTES = 4096
HASH_BYTES = 2**20


class Record(NamedTuple):
    """A WARC record's byte range, the SHA-256 of its stored bytes, and its id and target URI."""

    offset: int
    length: int
    digest: bytes
    record_id: str | None
    target_uri: str | None


def read_records(
    file: BinaryIO, start: int, end: int, file_length: int, gzipped: bool
) -> Iterator[Record]:
    """Yield valid records that start in [start, end), in order. The last may extend past `end`."""
    file.seek(start)
    block = file.read(end - start + MAX_SIGNATURE_BYTES)
    pos = 0
    signature = GZIP_MAGIC if gzipped else VERSION_LINE
    while (match := signature.search(block, pos)) and (
        offset := start + match.start()
    ) < end:
        file.seek(offset)
        parsed = (
            _read_gzip_record(file)
            if gzipped
            else _read_plain_record(file, file_length)
        )
        if parsed is None:
            pos = match.start() + 1
            continue
        length, fields = parsed
        identifiers = fields.get("warc-record-id"), fields.get("warc-target-uri")
        yield Record(offset, length, hash_range(file, offset, length), *identifiers)
        pos = match.start() + length


def hash_range(file: BinaryIO, offset: int, length: int) -> bytes:
    """Return the SHA-256 digest of a byte range in a file."""
    file.seek(offset)
    hasher = hashlib.sha256()
    for bytes_read in range(0, length, HASH_BYTES):
        hasher.update(file.read(min(HASH_BYTES, length - bytes_read)))
    return hasher.digest()


def _parse_header_fields(prefix: bytes) -> dict[str, str]:
    pairs = FIELD.findall(prefix.partition(BLANK_LINE)[0])
    return {
        name.decode().lower(): value.strip().decode(errors="replace")
        for name, value in pairs
    }


def _read_gzip_record(file: BinaryIO) -> tuple[int, dict[str, str]] | None:
    """Return the compressed length and header fields of the gzip member at the current offset.

    Return None if the member is truncated, fails its checksum or is not a WARC record.
    """
    decompressor = zlib.decompressobj(wbits=31)
    prefix = b""
    length = 0
    while not decompressor.eof and (data := file.read(READ_BYTES)):
        try:
            prefix += decompressor.decompress(data)[: MAX_HEADER_BYTES - len(prefix)]
        except zlib.error:
            return None
        length += len(data) - len(decompressor.unused_data)
    return (
        (length, _parse_header_fields(prefix))
        if decompressor.eof and VERSION_LINE.match(prefix)
        else None
    )


def _read_plain_record(
    file: BinaryIO, file_length: int
) -> tuple[int, dict[str, str]] | None:
    """Return the length and header fields of the uncompressed record at the current offset.

    Return None if the header is invalid or the record does not match its Content-Length.
    """
    offset, prefix = file.tell(), b""
    while BLANK_LINE not in prefix:
        if len(prefix) > MAX_HEADER_BYTES or not (data := file.read(READ_BYTES)):
            return None
        prefix += data
    fields = _parse_header_fields(prefix)
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    length = (
        prefix.index(BLANK_LINE) + int(fields["content-length"]) + 2 * len(BLANK_LINE)
    )
    if offset + length > file_length:
        return None
    file.seek(offset + length - len(BLANK_LINE))
    return (length, fields) if file.read(len(BLANK_LINE)) == BLANK_LINE else None
