"""Serialize pages as WARC records (ISO 28500) and split archives back into records."""

import hashlib
import re
import zlib
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    md5,
    octet_length,
    regexp_replace,
)

from riskframe.llm.batches import Batches, map_batches, slice_batches, to_utf8_bytes

BLANK_LINE = b"\r\n\r\n"
MAX_HEADER_BYTES = 1 << 16
INFLATE_CHUNK_BYTES = 1 << 13
READ_BUFFER_BYTES = 8 << 20
RECORDS_PER_BATCH = 4_096

_RECORD_START_PATTERN = re.compile(rb"WARC/\d\.\d\d?\r\n|\x1f\x8b\x08")
_MAX_RECORD_START_BYTES = len(b"WARC/0.18\r\n")
_HEADER_FIELD_PATTERN = re.compile(rb"\r\n([\w-]+):[ \t]*([^\r]*)")

RECORD_SCHEMA = (
    "replica string, file string, offset long, length long, digest binary,"
    " record_id string, target_uri string, well_formed boolean"
)


def build_response_record(
    record_key: Column, url: Column, html: Column, date: str
) -> Column:
    """Build a binary WARC response record, writing nulls as empty and escaping URL line breaks."""
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BLANK_LINE
    )
    block = concat(lit(http_header), coalesce(html.cast("binary"), lit(b"")))
    key_hash = md5(coalesce(record_key.cast("string"), lit("")))
    uuid = regexp_replace(key_hash, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    header = concat(
        lit(f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Date: {date}"),
        lit("\r\nWARC-Record-ID: <urn:uuid:"),
        uuid,
        lit(">\r\nWARC-Target-URI: "),
        regexp_replace(coalesce(url, lit("")), "\r\n?|\n", "%0A"),
        lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (coalesce(octet_length(html), lit(0)) + len(http_header)).cast("string"),
    )
    return concat(header.cast("binary"), lit(BLANK_LINE), block, lit(BLANK_LINE))


class ArchiveSegment(NamedTuple):
    """A byte range of an archive: a record with header ``fields``, or corrupt data with none."""

    start: int
    stop: int
    fields: dict[bytes, bytes]


class BufferedArchive:
    """A file wrapper that supports bytes-style slicing and buffers one window at a time."""

    def __init__(self, file: pa.NativeFile, window_bytes: int = READ_BUFFER_BYTES):
        self._file = file
        self._size = file.size()
        self._window_bytes = window_bytes
        self._offset, self._window = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, stop, _ = byte_range.indices(self._size)
        if start < self._offset or stop > self._offset + len(self._window):
            length = min(max(stop - start, self._window_bytes), self._size - start)
            self._offset, self._window = start, self._file.read_at(length, start)
        return self._window[start - self._offset : stop - self._offset]


Archive = bytes | BufferedArchive


def _parse_header_fields(header: bytes) -> dict[bytes, bytes]:
    return {
        name.lower(): value.strip()
        for name, value in _HEADER_FIELD_PATTERN.findall(header)
    }


def _parse_plain_record(data: Archive, start: int) -> ArchiveSegment | None:
    prefix = data[start : start + MAX_HEADER_BYTES]
    header_length = max(prefix.find(BLANK_LINE), 0)
    fields = _parse_header_fields(prefix[:header_length])
    content_length = fields.get(b"content-length", b"")
    if not (content_length.isdigit() and len(content_length) < 20):
        return None
    block_end = start + header_length + len(BLANK_LINE) + int(content_length)
    stop = block_end + len(BLANK_LINE)
    return (
        ArchiveSegment(start, stop, fields)
        if data[block_end:stop] == BLANK_LINE
        else None
    )


def _parse_gzip_record(data: Archive, start: int) -> ArchiveSegment | None:
    """Parse one gzip member, decompressing it in chunks and retaining only the header."""
    decompressor = zlib.decompressobj(wbits=31)
    prefix = b""
    position = start
    while position < len(data) and not decompressor.eof:
        chunk = data[position : position + INFLATE_CHUNK_BYTES]
        position += len(chunk)
        try:
            prefix += decompressor.decompress(chunk)[: MAX_HEADER_BYTES - len(prefix)]
        except zlib.error:
            return None
    fields = _parse_header_fields(prefix.partition(BLANK_LINE)[0])
    return (
        ArchiveSegment(start, position - len(decompressor.unused_data), fields)
        if decompressor.eof
        else None
    )


def _find_next_record(data: Archive, position: int) -> ArchiveSegment | None:
    """Return the first valid record at or after ``position``, or None if there is none."""
    while position < len(data):
        match = _RECORD_START_PATTERN.search(
            data[position : position + INFLATE_CHUNK_BYTES + _MAX_RECORD_START_BYTES]
        )
        if match:
            parse_record = (
                _parse_plain_record
                if match[0].startswith(b"WARC")
                else _parse_gzip_record
            )
            if record := parse_record(data, position + match.start()):
                return record
        position += match.end() if match else INFLATE_CHUNK_BYTES
    return None


def split_archive(data: Archive) -> Iterator[ArchiveSegment]:
    """Yield segments covering each byte of a plain or per-record gzipped archive exactly once.

    After corrupt data, parsing resumes at the next valid record.
    """
    position = 0
    while record := _find_next_record(data, position):
        if position < record.start:
            yield ArchiveSegment(position, record.start, {})
        yield record
        position = record.stop
    if position < len(data):
        yield ArchiveSegment(position, len(data), {})


def _iter_digest_rows(
    replica: str, file: str, base_offset: int, data: Archive
) -> Iterator[tuple]:
    for start, stop, fields in split_archive(data):
        hasher = hashlib.sha256()
        for chunk_start in range(start, stop, READ_BUFFER_BYTES):
            hasher.update(
                data[chunk_start : min(chunk_start + READ_BUFFER_BYTES, stop)]
            )
        identifiers = _decode_header_field(
            fields, b"warc-record-id"
        ), _decode_header_field(fields, b"warc-target-uri")
        location = replica, file, base_offset + start, stop - start
        yield *location, hasher.digest(), *identifiers, bool(fields)


def _iter_digest_rows_from_uri(
    replica: str, file: str, base_offset: int, uri: str
) -> Iterator[tuple]:
    if uri:
        filesystem, path = FileSystem.from_uri(uri)
        with filesystem.open_input_file(path) as input_file:
            yield from _iter_digest_rows(
                replica, file, base_offset, BufferedArchive(input_file)
            )


def compute_record_digests(archives: DataFrame) -> DataFrame:
    """Return one row per archive segment, with its SHA-256 digest.

    The input has the columns ``replica``, ``file`` and ``content``. A large file may span several
    rows, split at record boundaries, each with its own ``base_offset``. Without a ``content``
    column, each file is read from its ``uri`` one window at a time, regardless of file or record
    size. A null or empty content or URI yields no records, and a null file name is treated as an
    empty string.
    """
    base_offset = col("base_offset") if "base_offset" in archives.columns else lit(0)
    if "content" in archives.columns:
        source, iter_rows = to_utf8_bytes("content"), _iter_digest_rows
    else:
        source, iter_rows = col("uri"), _iter_digest_rows_from_uri
    input_df = archives.select(
        "replica", coalesce("file", lit("")), coalesce(base_offset, lit(0)), source
    )

    def compute_digests(batches: Batches) -> Iterator[Sequence]:
        files = (
            row
            for batch in slice_batches(batches, "source")
            for row in batch.to_pylist()
        )
        records = (record for file in files for record in iter_rows(*file.values()))
        while output_rows := list(islice(records, RECORDS_PER_BATCH)):
            yield [list(column) for column in zip(*output_rows)]

    return map_batches(
        input_df.toDF("replica", "file", "base", "source"),
        compute_digests,
        RECORD_SCHEMA,
    )


def _decode_header_field(fields: dict[bytes, bytes], name: bytes) -> str | None:
    return fields[name].decode(errors="replace") if name in fields else None
