"""Tests for WARC records, WARC file I/O and the content-addressed archive."""

import base64
import gzip
import hashlib
import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seektrail.definitions import load_definition
from seektrail.llm import jobs, warc
from seektrail.llm.web_archive import (
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    archive_pages,
    archive_records,
    read_archive,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.llm.corpora import frame, encode_utf8

# Synthetic pages, some crafted to break WARC record framing.
NESTED_WARC_HTML = "<p>é</p>\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
LONG_HTML = "<p>long</p>" * 200_000
PAGES = [
    (5, "http://a.example/", NESTED_WARC_HTML),
    (3, "http://b.example/x y\r\nWARC-Type: forged", NESTED_WARC_HTML),
    (None, "http://c.example/", NESTED_WARC_HTML),
    (7, None, None),
    (8, "", ""),
    (9, "http://d.example/", LONG_HTML),
    (9, "http://d.example/", LONG_HTML),
]


def pages(spark, rows):
    return frame(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def read_archive_records(spark, path):
    fields = map(warc.header_field, (PAGE_ID, "WARC-Type", REFERS_TO_PAGE_ID))
    return read_archive(spark, path).select(*fields, "content")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("web") / "archive")
    archive_pages(pages(spark, PAGES), path)
    return path


def test_deduplicates_payloads_using_revisit_records(spark, archive):
    assert spark.read.parquet(f"{archive}/payloads").count() == 3
    assert_same_rows(
        read_archive_records(spark, archive),
        [
            ("3", "response", None, encode_utf8(NESTED_WARC_HTML)),
            ("5", "revisit", "3", encode_utf8(NESTED_WARC_HTML)),
            (None, "revisit", "3", encode_utf8(NESTED_WARC_HTML)),
            ("7", "response", None, b""),
            ("8", "revisit", "7", b""),
            ("9", "response", None, encode_utf8(LONG_HTML)),
            ("9", "revisit", "9", encode_utf8(LONG_HTML)),
        ],
    )


def test_headers_contain_payload_digest_and_referenced_record_id(spark, archive):
    fields = ("WARC-Record-ID", "WARC-Refers-To", "WARC-Payload-Digest")
    rows = collect_tuples(
        read_archive(spark, archive).select(*map(warc.header_field, fields), "content")
    )
    content_by_id = {record_id: content for record_id, _, _, content in rows}
    assert len(content_by_id) == len(PAGES)
    for record_id, refers_to, digest, content in rows:
        assert (
            digest
            == "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()
        )
        assert content_by_id[refers_to or record_id] == content


def test_warc_files_round_trip_byte_for_byte(spark, archive, tmp_path):
    warc_dir = tmp_path / "crawl 100%"
    warc.write_warc_files(read_archive(spark, archive).repartition(2), str(warc_dir))
    external = b"WARC/1.0\r\nwarc-type:  warcinfo\r\nX: \xff\r\ncontent-length: 3\r\n\r\n\x00\n\xfe"
    (warc_dir / "foreign.warc").write_bytes(external + warc.RECORD_END)
    originals = {
        file.name: gzip.decompress(file.read_bytes()) for file in warc_dir.glob("*.gz")
    }
    originals["foreign.warc"] = external + warc.RECORD_END

    archive_records(warc.read_warc_files(spark, str(warc_dir)), str(tmp_path / "again"))
    records = read_archive(spark, str(tmp_path / "again")).select(
        "origin.*", warc.record_bytes()
    )
    rebuilt = dict.fromkeys(originals, b"")
    for file, _, content in sorted(collect_tuples(records)):
        rebuilt[file] += content
    assert records.count() == len(PAGES) + 1
    assert rebuilt == originals


def test_payloads_below_min_revisit_bytes_remain_response_records(spark, tmp_path):
    duplicate_pages = pages(spark, [(1, "u", "ab"), (2, "v", "ab")])
    archive_pages(duplicate_pages, str(tmp_path), min_revisit_bytes=3)
    assert {
        row[1] for row in collect_tuples(read_archive_records(spark, str(tmp_path)))
    } == {"response"}


def test_read_fails_on_corrupt_payload(spark, archive, tmp_path):
    stored = pq.read_table(f"{archive}/payloads")
    corrupted = stored.set_column(
        1, "payload", [[b"changed for the test"] * len(stored)]
    )
    pq.write_to_dataset(corrupted, tmp_path / "payloads")
    (tmp_path / "headers").symlink_to(f"{archive}/headers")
    with pytest.raises(Exception, match="missing or damaged payload"):
        read_archive(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "broken",
    [
        b"HTTP/1.1\r\n",
        b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort",
        b"WARC/1.1\r\nA: b",
    ],
)
def test_rejects_malformed_record_framing(broken):
    with pytest.raises(ValueError, match="a record does not"):
        list(warc.parse_records(io.BytesIO(broken)))


def test_archived_pages_job_matches_sql_definition(spark, small_dir):
    report = jobs.archived_pages(spark, small_dir)
    assert_matches_sql(report, small_dir, load_definition("archived_pages"))
