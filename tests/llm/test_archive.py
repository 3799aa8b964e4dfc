"""Tests for lossless round trips through WARC files and the content-addressed archive."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import archive, reports, warc
from tallyhouse.llm.corpus import SCHEMAS
from tests.datasets import create_dataframe
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, LONG_TEXT, to_multiset

PAGES = [
    (7, "http://b.example/", "<p>é😀</p>"),
    (3, "http://a.example/\r\nWARC-Page-ID: 99", "<p>é😀</p>"),
    (3, "http://a.example/\r\nWARC-Page-ID: 99", "<p>é😀</p>"),
    (None, None, "<p>é😀</p>"),
    (5, None, None),
    (4, "", ""),
    (6, "http://c.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"),
    (8, "http://d.example/", LONG_TEXT),
    *(
        (page_id, f"http://hot.example/{page_id}", "Not found")
        for page_id in range(100, 140)
    ),
]


def build_external_warc_record(record_type, content_type, block):
    headers = f"warc-type:  {record_type}\r\nContent-Type: {content_type}\r\ncontent-length: {len(block)}"
    return f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + block + b"\r\n\r\n"


def read_warc_records(directory):
    files = Path(directory).glob("*.gz")
    return [
        record
        for file in files
        for record in warc.parse_records(file.read_bytes(), file.name)
    ]


def test_first_page_per_payload_is_response_and_duplicates_are_revisits(
    spark, corpus_folder, at_scale
):
    expected, first_page_by_payload = [], {}
    for page_id, _, html in sorted(PAGES, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in first_page_by_payload else "response"
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                record_type,
                first_page_by_payload.get(payload),
            )
        )
        first_page_by_payload.setdefault(payload, page_id)
    assert to_multiset(
        reports.archived_pages(spark, corpus_folder(pages=PAGES))
    ) == to_multiset(expected)


def test_deduplicates_payloads_and_raises_on_missing_payload(spark, tmp_path):
    pages = create_dataframe(spark, PAGES, SCHEMAS["pages"]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit(0))
    )
    records = warc.build_response_records(pages, "2024-01-01T00:00:00Z")
    archive.write_archive(records, str(tmp_path))
    restored = archive.read_archive(spark, str(tmp_path))
    assert to_multiset(restored, *warc.RECORD_COLUMNS) == to_multiset(
        records, *warc.RECORD_COLUMNS
    )
    payloads = [payload for _, _, payload in read_warc_records(tmp_path / "payloads")]
    assert sorted(payloads) == sorted({(html or "").encode() for _, _, html in PAGES})
    revisits = read_warc_records(tmp_path / "revisits")
    assert len(revisits) == len(PAGES) - len(payloads)
    assert all(
        b"WARC-Refers-To: <urn:uuid:" in header and not body
        for header, _, body in revisits
    )

    max(
        (tmp_path / "payloads").glob("*.gz"), key=lambda file: file.stat().st_size
    ).unlink()
    with pytest.raises(Exception, match="lacks the payload"):
        archive.read_archive(spark, str(tmp_path)).collect()


def test_external_warc_files_round_trip_byte_for_byte(spark, tmp_path):
    binary_response = b"HTTP/1.0 200 OK\r\nX-Odd:\t\xff\r\n\r\n" + bytes(range(256))
    records = [
        build_external_warc_record(
            "warcinfo", "application/warc-fields", b"software: made up\r\n\r\n"
        ),
        build_external_warc_record(
            "request", "application/http", b"GET / HTTP/1.0\r\n\r\n"
        ),
        build_external_warc_record("response", "application/http", binary_response),
        build_external_warc_record("response", "application/http;x=y", binary_response),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    archive_dir = str(tmp_path / "archive")
    archive.write_archive(warc.read_warc(spark, f"{tmp_path}/*.warc*"), archive_dir)
    restored = archive.read_archive(spark, archive_dir).select(
        F.concat(*warc.RECORD_COLUMNS)
    )
    assert to_multiset(restored) == {(record[:-4],): 2 for record in records}


def test_content_address_collision_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "_address", lambda: F.lit(b"same"))
    records = warc.build_response_records(
        create_dataframe(spark, PAGES[3:5], SCHEMAS["pages"]), "2024-01-01T00:00:00Z"
    )
    with pytest.raises(Exception, match="two payloads have the address"):
        archive.write_archive(records, str(tmp_path))


@pytest.mark.parametrize("cut", [slice(None, -6), slice(None, 20), slice(1, None)])
def test_truncated_file_raises(cut):
    with pytest.raises(ValueError, match="damaged holds"):
        list(
            warc.parse_records(
                build_external_warc_record("resource", "text/plain", b"abc")[cut],
                "damaged",
            )
        )
