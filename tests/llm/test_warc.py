"""Tests for WARC processing. The pages, URLs and corrupt archives are synthetic."""

import gzip
import hashlib
import random
import zlib

import pytest

from orderlake.llm import warc
from tests.comparing import assert_rows_equal
from tests.llm.texts import with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
RANDOM_BYTES = random.Random(0).randbytes(3 << 20)


def record(block, url="http://example.com/"):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI:\r\n {url}\r\n"
    header += f"content-length: {len(block)}"
    return b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block)


@pytest.fixture
def normalise(spark, tmp_path):
    """Provide a function that writes and normalises archives, returning (reports, output_dir)."""

    def write_and_normalise(*contents):
        source_dir, output_dir = tmp_path / "raw 100%", tmp_path / "the #1 folder"
        source_dir.mkdir()
        for i, content in enumerate(contents):
            (source_dir / f"{i}.warc.gz").write_bytes(content)
        reports_df = warc.normalise_archives(
            warc.list_archives(spark, str(source_dir)), str(output_dir)
        )
        return reports_df.orderBy("source").collect(), output_dir

    return write_and_normalise


def read_warc_records(spark, archive_dir, **options):
    return warc.read_records(
        warc.read_index(spark, str(archive_dir)), str(archive_dir), **options
    )


def test_each_record_is_written_as_indexed_gzip_member(spark, normalise):
    blocks = [b"", record(b"nested"), RANDOM_BYTES, b"\r\n\r\n"]
    records = [
        record(block, f"http://example.com/{n}") for n, block in enumerate(blocks)
    ]
    warc_bytes = b"".join(records)
    misaligned_archive = gzip.compress(warc_bytes[:99]) + gzip.compress(warc_bytes[99:])
    reports, output_dir = normalise(gzip.compress(warc_bytes), misaligned_archive)
    assert [(report.records, report.fault) for report in reports] == [(4, None)] * 2

    index_df = warc.read_index(spark, str(output_dir))
    for report in reports:
        archive_bytes = (output_dir / report.archive).read_bytes()
        entries = (
            index_df.filter(index_df.archive == report.archive)
            .orderBy("offset")
            .collect()
        )
        members = [
            archive_bytes[entry.offset : entry.offset + entry.length]
            for entry in entries
        ]
        assert [zlib.decompress(member, 31) for member in members] == records
        assert b"".join(members) == archive_bytes
    assert_rows_equal(
        read_warc_records(spark, output_dir, split_bytes=1 << 20).select("payload"),
        zip(blocks * 2),
    )
    filtered_index_df = index_df.filter("url = 'http://example.com/1'")
    assert_rows_equal(
        warc.read_records(filtered_index_df, str(output_dir)).select("payload"),
        [(blocks[1],)] * 2,
    )


def test_reports_corruption_and_keeps_preceding_records(normalise):
    valid_record = record(b"good")
    corrupt_archives = [
        gzip.compress(valid_record + record(RANDOM_BYTES))[:-100_000],
        gzip.compress(valid_record + record(b"cut short")[:-9]),
        gzip.compress(valid_record + b"WARC/1.0\r\nContent-Length: many\r\n\r\n"),
        gzip.compress(valid_record + b"no record"),
    ]
    reports, output_dir = normalise(*corrupt_archives, b"not gzip")
    assert all(report.fault for report in reports)
    contents = [
        gzip.decompress((output_dir / report.archive).read_bytes())
        for report in reports
    ]
    assert contents == [valid_record] * 4 + [b""]


def test_null_and_duplicate_paths_are_ignored(rows, tmp_path):
    (source := tmp_path / "one.warc.gz").write_bytes(gzip.compress(record(b"once")))
    paths_df = with_conflicting_columns(
        rows("path string", (None,), (str(source),), (str(source),))
    )
    reports_df = warc.normalise_archives(paths_df, str(tmp_path / "out"))
    assert_rows_equal(
        reports_df.select("source", "records", "fault"), [(str(source), 1, None)]
    )


def test_rejects_existing_output_directory(rows, tmp_path):
    with pytest.raises(FileExistsError):
        warc.normalise_archives(rows("path string"), str(tmp_path))


def test_pages_round_trip_with_revisit_records(spark, rows, normalise):
    shared_html = "é" * 50
    short_html = "s" * 99
    long_html = "<p>\r\n\r\n" * 300_000
    pages = [
        (5, "http://example.com/a\r\nContent-Length: 0", shared_html, 3),
        (3, None, shared_html, None),
        (None, "", shared_html, 3),
        (6, "u", short_html, None),
        (7, "u", short_html, None),
        (8, "u", None, None),
        (9, "u", "", None),
        (10, "u", long_html, None),
        (10, "u", long_html, None),
        (11, "u", long_html, 10),
    ]
    pages_df = with_conflicting_columns(
        rows(PAGES_SCHEMA, *[page[:3] for page in pages])
    )
    records = warc.build_warc_records(pages_df, "2024-01-01T00:00:00Z").collect()
    _, output_dir = normalise(gzip.compress(b"".join(row.record for row in records)))
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_id,
        )
        for page_id, _, html, original_id in pages
        for payload, record_type in [
            ((html or "").encode(), "revisit" if original_id else "response")
        ]
    ]
    assert_rows_equal(
        warc.resolve_page_captures(read_warc_records(spark, output_dir)), expected
    )
    assert sum(shared_html.encode() in row.record for row in records) == 1


def test_empty_table_produces_no_records(spark, rows, normalise):
    assert warc.build_warc_records(rows(PAGES_SCHEMA), "2024-01-01T00:00:00Z").isEmpty()
    reports, output_dir = normalise()
    assert (
        not reports
        and warc.resolve_page_captures(read_warc_records(spark, output_dir)).isEmpty()
    )
