import gzip
import zlib
from datetime import UTC, datetime

import pytest

from tests.llm.corpus import edge_case_texts, with_conflicting_columns
from tests.support import assert_matches_sql, row_multiset, table
from worthbook.definitions import load_sql_definition
from worthbook.llm import queries, warc

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic pages. One payload mimics a WARC record, and one URL attempts header injection.
EDGE_CASE_PAGES = [
    (page_id, "http://example.org/", html) for page_id, html in edge_case_texts()
] + [
    (20, None, "é" * 50),
    (21, "http://example.org/\r\nWARC-Type: revisit", "é" * 50),
    (22, "", "x" * 99),
    (22, "", "x" * 99),
    (23, "http://example.org/ü", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []])
def test_archive_round_trip_matches_sql(spark, tmp_path, rows):
    with_conflicting_columns(table(spark, PAGES_SCHEMA, rows)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    result = queries.archived_pages(spark, str(tmp_path))
    assert_matches_sql(result, load_sql_definition("archived_pages"), str(tmp_path))


def test_each_record_is_a_gzip_member_and_revisits_resolve_to_payloads(spark, tmp_path):
    folder = tmp_path / "archives"
    timestamp = datetime(2025, 3, 1, tzinfo=UTC)
    warc.write_archives(
        table(spark, PAGES_SCHEMA, EDGE_CASE_PAGES),
        str(folder),
        timestamp,
        records_per_file=4,
    )
    members = []
    for file in folder.glob("*.warc.gz"):
        content = file.read_bytes()
        while content:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(content))
            content = decompressor.unused_data
    assert len(members) == len(EDGE_CASE_PAGES)
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    assert all(b"WARC-Date: 2025-03-01T00:00:00Z" in member for member in members)
    assert sum(("é" * 50).encode() in member for member in members) == 1

    restored = warc.resolve_revisits(
        warc.read_archives(spark, str(folder)), "payload"
    ).collect()
    assert len({record.record_id for record in restored}) == len(EDGE_CASE_PAGES)
    assert row_multiset(
        (record.page_id, bytes(record.payload)) for record in restored
    ) == row_multiset(
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    )


def test_gzipped_record_over_16_mib_ends_in_zero_byte():
    record = bytes(2**24 + 5)
    assert gzip.decompress(warc._gzip_without_last_byte(record) + b"\0") == record


def test_truncated_archive_raises():
    # Synthetic record whose payload is deliberately shorter than its Content-Length.
    truncated = b"WARC/1.1\r\nWARC-Record-ID: <a>\r\nContent-Length: 9\r\n\r\nshort"
    with pytest.raises(ValueError, match="cut off"):
        list(warc._parse_records(truncated))
