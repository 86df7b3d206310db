"""Serialize and parse WARC records (ISO 28500), recovering the valid records from corrupt files."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE.pattern)
HEADER_FIELD = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):[ \t]*([^\r\n]*)")
FOLDED_LINE = re.compile(r"\r\n[ \t]+")
BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS
COMPRESSION_LEVEL = 3
READ_CHUNK_BYTES = 16 << 10
START_MARKER_BYTES = len(b"WARC/1.1\r\n")
MAX_HEADER_BYTES = 8 << 20


class Record(NamedTuple):
    """A valid record: its byte range in the file, its header fields keyed by lowercase name, and its content block."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


class CorruptRange(NamedTuple):
    """A byte range that contains no valid record, and the first validation failure in it."""

    start: int
    end: int
    reason: str


class CorruptRecordError(Exception):
    """Raised when a record fails validation."""


def digest(data: bytes) -> str:
    """Return the SHA-1 digest of `data` as uppercase Base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(
    fields: Mapping[str, object], block: bytes, compress: bool
) -> bytes:
    """Serialize one record, as its own gzip member if `compress` is set. Fields set to None are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + BLANK_LINE
    return zlib.compress(record, COMPRESSION_LEVEL, GZIP_WBITS) if compress else record


def _parse_header(
    data: bytes, start: int, max_bytes: int
) -> tuple[dict[str, str], int, int]:
    """Parse the record header at `start`, returning its fields and the start and end offsets of the content block."""
    if not (version := VERSION_LINE.match(data, start)):
        raise CorruptRecordError("no version line")
    if (end := data.find(BLANK_LINE, start, start + MAX_HEADER_BYTES)) < 0:
        raise CorruptRecordError("unended header")
    fields = {}
    for line in FOLDED_LINE.sub(
        " ", data[version.end() : end].decode(errors="replace")
    ).split("\r\n"):
        field = HEADER_FIELD.fullmatch(line)
        # A duplicate type or id means the header was truncated and runs into the next record's header.
        if (
            not field
            or field[1].lower() in {"warc-type", "warc-record-id"} & fields.keys()
        ):
            raise CorruptRecordError("malformed header")
        fields[field[1].lower()] = field[2].rstrip(" \t")
    if not {"warc-type", "warc-record-id"} <= fields.keys() or not is_non_negative_long(
        fields.get("content-length")
    ):
        raise CorruptRecordError("missing field")
    if int(fields["content-length"]) > max_bytes:
        raise CorruptRecordError("record too large")
    return (
        fields,
        end + len(BLANK_LINE),
        end + len(BLANK_LINE) + int(fields["content-length"]),
    )


def is_non_negative_long(text: str | None) -> bool:
    """Return whether `text` is an unsigned integer of at most 18 digits, which always fits in a long."""
    return bool(text) and len(text) <= 18 and text.isascii() and text.isdigit()


def _extract_validated_block(
    data: bytes, fields: dict[str, str], start: int, end: int
) -> bytes:
    if not data.startswith(BLANK_LINE, end):
        raise CorruptRecordError("wrong length")
    block = data[start:end]
    algorithm, _, expected = fields.get("warc-block-digest", "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, block).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(actual).decode().lower().rstrip("="),
            actual.hex(),
        ):
            raise CorruptRecordError("wrong digest")
    return block


def _read_uncompressed_record(
    stream: BinaryIO, start: int, data: bytes, max_bytes: int
) -> list[Record]:
    while (
        VERSION_LINE.match(data)
        and BLANK_LINE not in data
        and len(data) < MAX_HEADER_BYTES
    ):
        if not (chunk := stream.read(len(data))):
            break
        data += chunk
    fields, block_start, block_end = _parse_header(data, 0, max_bytes)
    data += stream.read(max(0, block_end + len(BLANK_LINE) - len(data)))
    block = _extract_validated_block(data, fields, block_start, block_end)
    return [Record(start, start + block_end + len(BLANK_LINE), fields, block)]


def _read_gzip_member(
    stream: BinaryIO, start: int, packed: bytes, max_bytes: int
) -> list[Record]:
    decompressor = zlib.decompressobj(GZIP_WBITS)
    data = bytearray()
    while not decompressor.eof:
        if not (packed := packed or stream.read(READ_CHUNK_BYTES)):
            raise CorruptRecordError("member cut short")
        try:
            data += decompressor.decompress(packed)
        except zlib.error as error:
            raise CorruptRecordError("corrupt member") from error
        if len(data) > max_bytes + MAX_HEADER_BYTES:
            raise CorruptRecordError("record too large")
        packed = b""
    end = stream.tell() - len(decompressor.unused_data)
    data = bytes(data)
    records = []
    offset = 0
    while offset < len(data) or not records:
        fields, block_start, block_end = _parse_header(data, offset, max_bytes)
        records.append(
            Record(
                start,
                end,
                fields,
                _extract_validated_block(data, fields, block_start, block_end),
            )
        )
        offset = block_end + len(BLANK_LINE)
    return records


def _find_next_record_start(stream: BinaryIO, offset: int) -> int:
    """Return the offset of the next gzip signature or version line, or the end of the file if there is none."""
    while True:
        stream.seek(offset)
        window = stream.read(READ_CHUNK_BYTES + START_MARKER_BYTES)
        if match := RECORD_START.search(window):
            return offset + match.start()
        if len(window) <= READ_CHUNK_BYTES:
            return offset + len(window)
        offset += READ_CHUNK_BYTES


def scan_records(
    stream: BinaryIO, max_record_bytes: int
) -> Iterator[Record | CorruptRange]:
    """Yield the records and corrupt ranges of a seekable file in order. Together they cover every byte.

    After a validation failure the search resumes at the next byte, since a corrupt record's declared length cannot be
    trusted. A corrupt range ends only at a candidate record that passes every check, or at the end of the file.
    """
    offset, corrupt_range = 0, None
    stream.seek(offset)
    while first_chunk := stream.read(READ_CHUNK_BYTES):
        read_records = (
            _read_gzip_member
            if first_chunk.startswith(GZIP_MAGIC)
            else _read_uncompressed_record
        )
        try:
            records = read_records(stream, offset, first_chunk, max_record_bytes)
        except CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(offset, offset, str(error))
            offset = _find_next_record_start(stream, offset + 1)
        else:
            if corrupt_range:
                yield corrupt_range._replace(end=offset)
            yield from records
            offset, corrupt_range = records[-1].end, None
        stream.seek(offset)
    if corrupt_range:
        yield corrupt_range._replace(end=offset)
