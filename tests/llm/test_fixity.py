"""Test that the fixity audit reports exactly the injected corruption. All archives are synthetic."""

import gzip
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from riskframe.llm import fixity, warc
from tests.helpers import create_df, collect_sorted_tuples
from tests.llm import corpora

ARCHIVE_SCHEMA = "replica string, file string, content binary"
REPLICAS = ["a", "b", "c"]


def record(number: int, body: bytes = b"some page") -> bytes:
    header = f"WARC/1.0\r\nWARC-Record-ID: <{number:04}>\r\nContent-Length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


RECORD_SIZE = len(record(0))
VALID_CONTENT = b"".join(map(record, range(100)))


def corrupt_byte(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 0x40]) + content[offset + 1 :]


def collect_audit_findings(archives, replicas=REPLICAS) -> list[tuple]:
    findings = fixity.audit_replicas(archives, replicas, range_bytes=256, fanout=4)
    return collect_sorted_tuples(
        findings.select("file", "replica", "offset", "status", "repair_from")
    )


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 10**6), st.booleans())
def test_single_corrupt_byte_preserves_record_boundaries(offset, compressed):
    records = [
        gzip.compress(record(n), mtime=0) if compressed else record(n) for n in range(4)
    ]
    content = b"".join(records)
    spans = warc.split_archive(corrupt_byte(content, offset % len(content)))
    assert [span.stop - span.start for span in spans] == list(map(len, records))


@settings(max_examples=200, deadline=None)
@given(st.integers(-20, 20), st.integers(1, 300), st.booleans())
def test_buffered_split_is_independent_of_chunk_and_window_boundaries(
    size_delta, window_bytes, compressed
):
    valid_record = (
        gzip.compress(record(1), mtime=0) if compressed else record(1, body=record(2))
    )
    parts = [
        valid_record,
        b"?" * (warc.INFLATE_CHUNK_BYTES + size_delta),
        valid_record,
        valid_record[:9],
    ]
    archive = warc.BufferedArchive(pa.BufferReader(b"".join(parts)), window_bytes)
    assert [
        archive[span.start : span.stop] for span in warc.split_archive(archive)
    ] == parts


def test_buffered_split_uses_bounded_memory(tmp_path):
    parts = [record(0, bytes(20 << 20)), bytes(20 << 20), record(1)]
    (tmp_path / "large.warc").write_bytes(b"".join(parts))
    tracemalloc.start()
    with pa.OSFile(str(tmp_path / "large.warc")) as file:
        spans = list(
            warc.split_archive(warc.BufferedArchive(file, window_bytes=1 << 20))
        )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [span.stop - span.start for span in spans] == list(map(len, parts))
    assert peak_bytes < 4 << 20


def test_response_records_round_trip(spark):
    nested_body = record(1).decode() + "é" * 500_000
    pages = create_df(
        spark,
        "id long, url string, html string",
        (1, "http://x/\r\ny", nested_body),
        (None,) * 3,
    )
    record_col = warc.build_response_record(
        col("id"), col("url"), col("html"), "2024-01-01T00:00:00Z"
    )
    records = [bytes(row[0]) for row in pages.select(record_col).collect()]
    spans = list(warc.split_archive(b"".join(records)))
    assert [span.stop - span.start for span in spans] == list(map(len, records))
    assert [span.fields[b"warc-target-uri"] for span in spans] == [
        b"http://x/%0Ay",
        b"",
    ]
    assert records[0].endswith(nested_body.encode() + b"\r\n\r\n")


def test_detects_all_corruption_types_with_edge_case_rows(spark):
    files = {
        (replica, f"f{n}"): VALID_CONTENT for replica in REPLICAS for n in range(20)
    }
    files["b", "f1"] = corrupt_byte(VALID_CONTENT, 38 * RECORD_SIZE - 6)
    files["c", "f2"] = VALID_CONTENT[: 98 * RECORD_SIZE + 5]
    files["a", "f3"] = record(1) + record(0) + VALID_CONTENT[2 * RECORD_SIZE :]
    files["a", "f4"], files["b", "f4"] = corrupt_byte(VALID_CONTENT, 20), corrupt_byte(
        VALID_CONTENT, 21
    )
    files |= {
        ("a", None): record(0),
        ("b", "void"): None,
        ("c", "void"): b"",
        (None, "f1"): b"?",
    }
    rows = [(*key, content) for key, content in files.items()]
    archives = corpora.with_conflicting_columns(
        create_df(spark, ARCHIVE_SCHEMA, *rows, *rows[:25])
    )
    assert collect_audit_findings(archives) == [
        ("", "a", 0, "unexpected", None),
        ("f1", "b", 37 * RECORD_SIZE, "corrupt", "a"),
        ("f2", "c", 98 * RECORD_SIZE, "corrupt", "a"),
        ("f2", "c", 99 * RECORD_SIZE, "missing", "a"),
        ("f3", "a", 0, "corrupt", "b"),
        ("f3", "a", RECORD_SIZE, "corrupt", "b"),
        *(("f4", replica, 0, "disputed", None) for replica in REPLICAS),
    ]


def test_only_mismatched_merkle_leaf_is_expanded(spark):
    corrupted = corrupt_byte(VALID_CONTENT, 3_000)
    rows = (
        ("a", "f", VALID_CONTENT),
        ("b", "f", corrupted),
        ("a", "g", VALID_CONTENT),
        ("b", "g", VALID_CONTENT),
    )
    levels = fixity.build_merkle_trees(
        warc.compute_record_digests(create_df(spark, ARCHIVE_SCHEMA, *rows)), 256, 4
    )
    assert levels[0].count() == 2 and levels[-1].count() == 400
    assert (
        2
        <= fixity.find_suspect_records(levels, ["a", "b"]).count()
        <= 2 * (256 // RECORD_SIZE + 1)
    )


def test_multipart_file_matches_whole_file(spark):
    rows = (
        ("a", "f", VALID_CONTENT, 0),
        ("b", "f", VALID_CONTENT[:RECORD_SIZE], None),
        ("b", "f", VALID_CONTENT[RECORD_SIZE:], RECORD_SIZE),
    )
    assert not collect_audit_findings(
        create_df(spark, f"{ARCHIVE_SCHEMA}, base_offset long", *rows), ["a", "b"]
    )


def test_detects_missing_replica_directory(spark, tmp_path):
    for replica in "ab":
        (tmp_path / replica).mkdir()
        (tmp_path / replica / "x.warc.gz").write_bytes(
            gzip.compress(record(0), mtime=0)
        )
    archives = fixity.read_replicas(
        spark, {replica: str(tmp_path / replica) for replica in "ab"}
    )
    assert collect_audit_findings(archives) == [("x.warc.gz", "c", 0, "missing", "a")]


@pytest.mark.parametrize("whole_files", [False, True])
def test_same_filename_in_different_subdirectories_does_not_collide(
    spark, tmp_path, whole_files
):
    for replica in REPLICAS:
        for crawl, content in (("crawl 1", record(7)), ("crawl 2", VALID_CONTENT)):
            (tmp_path / replica / crawl).mkdir(parents=True)
            (tmp_path / replica / crawl / "x.warc").write_bytes(content)
    (tmp_path / "b" / "crawl 2" / "x.warc").write_bytes(
        corrupt_byte(VALID_CONTENT, 3 * RECORD_SIZE - 6)
    )
    replica_dirs = {replica: f"{tmp_path / replica}/" for replica in REPLICAS}
    archives = fixity.read_replicas(spark, replica_dirs, whole_files)
    assert collect_audit_findings(archives) == [
        ("crawl 2/x.warc", "b", 2 * RECORD_SIZE, "corrupt", "a")
    ]


def test_handles_empty_input_and_rejects_fanout_of_one(spark):
    assert not collect_audit_findings(create_df(spark, ARCHIVE_SCHEMA))
    with pytest.raises(ValueError):
        fixity.audit_replicas(create_df(spark, ARCHIVE_SCHEMA), REPLICAS, fanout=1)
