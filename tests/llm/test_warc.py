"""Tests for WARC files and the content-addressed archive. All pages and records are synthetic."""

import gzip
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from farehouse.llm.content_archive import ContentArchive, header_field
from farehouse.llm.warc import PAGE_ID_FIELD, sha1_base32, write_warc
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows, table

NOON = datetime(2024, 2, 29, 12, tzinfo=UTC)
EDGE_CASE_TEXT = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"


def pages(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "page_id bigint, url string, html string")
    )


def make_external_record(fields, block):
    return b"WARC/1.0\r\n%s\r\ncontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


@pytest.fixture
def archive(spark, tmp_path):
    return ContentArchive(spark, str(tmp_path / "archive"))


@pytest.fixture
def crawl(tmp_path):
    (tmp_path / "a crawl").mkdir()
    return tmp_path / "a crawl"


def assert_rebuilds_every_file(archive, crawl_dir):
    rebuilt = {}
    for file, _, record in sorted(archive.records().collect()):
        name = file.rpartition("/")[2]
        rebuilt[name] = rebuilt.get(name, b"") + record
    decompressors = {".gz": gzip.decompress, ".warc": bytes}
    assert rebuilt == {
        path.name: decompressors[path.suffix](path.read_bytes())
        for path in crawl_dir.iterdir()
    }


def test_pages_round_trip_and_revisit_records_reference_max_page_id(
    spark, like_a_cluster, archive, crawl
):
    rows = [(n, f"http://a.example/{n}", EDGE_CASE_TEXT) for n in range(30)]
    rows += [
        (40, None, None),
        (41, "http://a.example/ é\r\nWARC-Type: x", ""),
        (None, None, EDGE_CASE_TEXT),
    ]
    rows += [
        (42, "http://a.example/long", "x" * 9_000_000),
        (43, "u", "twice"),
        (43, "u", "twice"),
    ]
    assert write_warc(pages(spark, rows), str(crawl), NOON, file_bytes=2000) == len(
        rows
    )
    archive.add(str(crawl))

    id_columns = [
        header_field(name, PAGE_ID_FIELD).cast("bigint")
        for name in ("header", "original_header")
    ]
    captures = archive.captures().select(
        *id_columns, "record_type", "payload", "payload_bytes", "payload_sha1"
    )
    original_ids = dict.fromkeys(range(29), 29) | {40: 41}
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in original_ids else "response"
        expected.append(
            (
                page_id,
                original_ids.get(page_id),
                record_type,
                payload,
                len(payload),
                sha1_base32(payload),
            )
        )
    assert sorted(collect_sorted_rows(captures), key=repr) == sorted(expected, key=repr)
    assert archive.payloads().count() == 4
    assert_rebuilds_every_file(archive, crawl)


def test_write_warc_respects_min_revisit_bytes_and_rejects_overwrite(spark, crawl):
    pages_df = pages(
        spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    )
    write_warc(pages_df, str(crawl), NOON, min_revisit_bytes=3)
    assert (
        b"".join(gzip.decompress(path.read_bytes()) for path in crawl.iterdir()).count(
            b"Type: revisit"
        )
        == 1
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(crawl), NOON)


def test_adding_external_records_is_lossless_deduplicated_and_idempotent(
    archive, crawl
):
    header_prefix = b"WARC-Type: response\r\nContent-Type: application/http\r\nWARC-Payload-Digest: sha1:"
    valid_digest, invalid_digest = (
        sha1_base32(body).encode() for body in (b"\xff\xd8 body", b"another")
    )
    (crawl / "plain.warc").write_bytes(
        make_external_record(
            b"warc-type: warcinfo\r\nX-Odd:\t\xe9 ", b"software: none\r\n\r\nmore"
        )
        + make_external_record(
            header_prefix + valid_digest, b"HTTP/1.0 200 OK\nServer: a\n\n\xff\xd8 body"
        )
    )
    mismatched_record = make_external_record(
        header_prefix + invalid_digest, b"HTTP/1.1 200 OK\r\n\r\n\xff\xd8 body"
    )
    (crawl / "packed.warc.gz").write_bytes(
        gzip.compress(
            mismatched_record + make_external_record(b"WARC-Type: revisit", b"")
        )
    )
    archive.add(str(crawl))
    archive.add(str(crawl))
    assert_rebuilds_every_file(archive, crawl)
    assert archive.payloads().count() == 3
    assert collect_sorted_rows(archive.headers(), "intact") == [
        (False,),
        (None,),
        (None,),
        (True,),
    ]
    expected_sizes = [
        ("response", 7),
        ("response", 7),
        ("revisit", None),
        ("warcinfo", 22),
    ]
    assert (
        collect_sorted_rows(archive.captures(), "record_type", "payload_bytes")
        == expected_sizes
    )


def test_detects_truncated_file_and_corrupt_payload(archive, crawl, tmp_path):
    # Both the file and the payload are deliberately corrupted for the test.
    (crawl / "cut.warc").write_bytes(
        make_external_record(b"WARC-Type: resource", b"whole body")[:-7]
    )
    with pytest.raises(PySparkException, match="cut.warc cannot be read"):
        archive.add(str(crawl))
    assert archive.records().collect() == []
    pq.write_table(
        pa.table({"address": [b"0" * 32], "payload": [b"x"]}),
        tmp_path / "archive/payloads/bad.parquet",
    )
    with pytest.raises(PySparkException, match="damaged payload"):
        archive.payloads().collect()


def test_empty_input(spark, archive, crawl):
    assert write_warc(pages(spark, []), str(crawl), NOON) == 0
    archive.add(str(crawl))
    assert archive.captures().collect() == []
