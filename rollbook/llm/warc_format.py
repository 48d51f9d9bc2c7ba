"""Serialize WARC records (ISO 28500) and recover all valid records from corrupt files."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

MAX_RECORD_BYTES = 1 << 30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_ANY_START = re.compile(_VERSION_LINE.pattern + b"|" + re.escape(_GZIP_MAGIC))
_START_BYTES = len(b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_CHUNK_BYTES = 16 << 10


class Record(NamedTuple):
    """A validated record with its byte range in the file (its gzip member's, if compressed). Field names are lowercase."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header stripped."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class Gap(NamedTuple):
    """A byte range that could not be parsed as a valid record, with its first validation failure."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    pass


def format_digest(data: bytes) -> str:
    """Return the digest of ``data`` in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_sha1_hex(field: str | None) -> str | None:
    """Parse a base32 or base16 SHA-1 digest field into lowercase hex. Return None for any other digest."""
    match = re.fullmatch(
        r"SHA1:(?:([A-Z2-7]{32})|([0-9A-F]{40}))", (field or "").upper()
    )
    return match and (
        base64.b32decode(match[1]).hex() if match[1] else match[2].lower()
    )


def compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as its own gzip member to isolate corruption. Fields set to None are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return gzip.compress(
        b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]),
        6,
        mtime=0,
    )


def recover_records(
    file: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record | Gap]:
    """Yield the valid records of an uncompressed or per-record gzipped file, and the gaps between them, in order.

    Validation covers the gzip CRC, version line, required fields, content length, trailing blank line and SHA-1 block
    digest. After a failure, scanning resumes at the next byte until a gzip member or version line starts a valid
    record, so every byte belongs to a record or a gap. Only one member is held in memory at a time.
    """
    return _scan(file, _ANY_START, max_record_bytes)


def _scan(
    file: BinaryIO, start_pattern: re.Pattern, max_bytes: int
) -> Iterator[Record | Gap]:
    file_size = file.seek(0, io.SEEK_END)
    offset, gap = 0, None
    while offset < file_size:
        try:
            entries = _read_at(file, offset, start_pattern, max_bytes, file_size)
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = _find_next_start(file, offset + 1, start_pattern, file_size)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        yield from entries
        offset, gap = offset + entries[0].length, None
    if gap:
        yield gap._replace(length=file_size - gap.offset)


def _find_next_start(
    file: BinaryIO, offset: int, start_pattern: re.Pattern, file_size: int
) -> int:
    for chunk_start in range(offset, file_size, _CHUNK_BYTES):
        file.seek(chunk_start)
        if match := start_pattern.search(file.read(_CHUNK_BYTES + _START_BYTES)):
            return chunk_start + match.start()
    return file_size


def _read_at(
    file: BinaryIO,
    offset: int,
    start_pattern: re.Pattern,
    max_bytes: int,
    file_size: int,
) -> list[Record | Gap]:
    file.seek(offset)
    match = start_pattern.match(file.read(_START_BYTES))
    if not match:
        raise _CorruptRecordError("no record start")
    if match[0] != _GZIP_MAGIC:
        return [_read_record(file, offset, min(max_bytes, file_size - offset))]
    content, length = _decompress_member(file, offset, max_bytes)
    entries = _scan(io.BytesIO(content), _VERSION_LINE, max_bytes)
    return [entry._replace(offset=offset, length=length) for entry in entries]


def _decompress_member(
    file: BinaryIO, offset: int, max_bytes: int
) -> tuple[bytes, int]:
    """Decompress the gzip member at ``offset`` and return its content and compressed length."""
    file.seek(offset)
    decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
    content = bytearray()
    while not decompressor.eof:
        if not (chunk := file.read(_CHUNK_BYTES)):
            raise _CorruptRecordError("truncated gzip member")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            raise _CorruptRecordError("corrupt gzip member") from None
        if len(content) > max_bytes:
            raise _CorruptRecordError("oversized gzip member")
    if not content:
        raise _CorruptRecordError("empty gzip member")
    return content, file.tell() - len(decompressor.unused_data) - offset


def _read_record(file: BinaryIO, offset: int, max_bytes: int) -> Record:
    """Read and validate a record. The file must be positioned just after its version line."""
    fields = _read_fields(file, max_bytes)
    if missing := [name for name in _REQUIRED_FIELDS if name not in fields]:
        raise _CorruptRecordError(f"no {missing[0]} field")
    if (
        not re.fullmatch(r"[0-9]{1,18}", fields["content-length"])
        or int(fields["content-length"]) > max_bytes
    ):
        raise _CorruptRecordError("wrong content length")
    block = file.read(int(fields["content-length"]))
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong content length")
    if parse_sha1_hex(fields.get("warc-block-digest")) not in (
        None,
        hashlib.sha1(block).hexdigest(),
    ):
        raise _CorruptRecordError("wrong block digest")
    return Record(offset, file.tell() - offset, fields, block)


def _read_fields(file: BinaryIO, remaining_bytes: int) -> dict[str, str]:
    fields, name = {}, None
    while (line := file.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        # A truncated header runs into the next record, which must not be parsed as its continuation.
        if not line.endswith(b"\r\n") or _VERSION_LINE.search(line):
            raise _CorruptRecordError("truncated header")
        if name and text[0] in " \t":
            fields[name] += " " + text.strip(" \t\r\n")
        elif ":" in text:
            name, value = text.split(":", 1)
            fields[name := name.lower()] = value.strip(" \t\r\n")
        else:
            raise _CorruptRecordError("malformed header")
    return fields
