"""WARC read/write tests. Pages and archives are synthetic, and some are deliberately corrupt."""

import gzip
from datetime import UTC, datetime
from email.parser import BytesHeaderParser

import pytest
from pyspark.sql import functions as F

from munipanel.llm import captures, warc
from munipanel.session import session_settings
from tests.compare import assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
HTTP_CONTENT_TYPE_HEADER = "Content-Type: application/http; msgtype=response"


def make_record(record_type, record_id, block=b"", *extra_headers):
    id_headers = [f"WARC-Record-ID: <{record_id}>"] * bool(record_id)
    headers = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        *id_headers,
        *extra_headers,
        f"content-length: {len(block)}",
    ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def response(record_id, payload, *extra_headers):
    return make_record(
        "response",
        record_id,
        b"HTTP/1.1 404 Gone\r\n\r\n" + payload,
        HTTP_CONTENT_TYPE_HEADER,
        *extra_headers,
    )


def concurrent_to_headers(*record_ids):
    return [f"WARC-Concurrent-To: <{record_id}>" for record_id in record_ids]


def summarize_captures(captures_df):
    return [
        (
            row.capture_id,
            row.response and row.response.record_type,
            "".join(record.record_id for record in row.requests),
            "".join(record.record_id for record in row.metadata),
            row.original and row.original.record_id,
            row.payload,
        )
        for row in captures_df.collect()
    ]


def test_archives_round_trip_and_parse_with_independent_reader(
    spark, documents, tmp_path
):
    nested_record = make_record("response", "inner", b"WARC/1.1\r\n").decode()
    shared_html = "é" * 50
    small_html = "é" * 49 + "e"
    pages = [
        (n, "http://a.example/x", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, nested_record], 100)
    ]
    pages += [(n, "https://me@b.example", shared_html) for n in (7, 3, 5, None)]
    pages += [
        (1, None, small_html),
        (2, "http://c.example/a b\r\nWARC/1.1#top", small_html),
    ]
    warc.write_archives(
        documents([*pages, pages[0]], PAGE_SCHEMA), f"{tmp_path}/warc", CAPTURED_AT
    )

    record_types = []
    for path in (tmp_path / "warc").glob("*.gz"):
        with gzip.open(path) as archive:
            while version := archive.readline():
                headers = BytesHeaderParser().parsebytes(
                    b"".join(iter(archive.readline, b"\r\n"))
                )
                archive.read(int(headers["Content-Length"]))
                assert (version, archive.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                record_types.append(headers["WARC-Type"])
    assert (
        len(record_types) == 3 * (len(pages) + 1) and record_types.count("revisit") == 3
    )

    captures_df = captures.assemble_captures(
        warc.read_records(spark, f"{tmp_path}/warc")
    )
    page_id = warc.extract_header(
        F.col("metadata")[0]["body"].cast("string"), "page-id"
    ).cast("long")
    original_page_id = warc.extract_header(F.col("original.warc_headers"), "Page-ID")
    rows_by_id = {
        row[0]: row
        for row in captures_df.select(page_id, original_page_id, "*").collect()
    }
    assert_rows_equal(
        [(*row[:2], row.payload.decode()) for row in rows_by_id.values()],
        [(n, "3" if n in (5, 7, None) else None, html or "") for n, _, html in pages],
    )
    assert rows_by_id[2].response.captured_at.astimezone(UTC) == CAPTURED_AT
    assert (rows_by_id[2].http_status, rows_by_id[2].content_type) == (
        200,
        "text/html; charset=utf-8",
    )
    assert (
        rows_by_id[5].requests[0].http_headers
        == "GET / HTTP/1.1\r\nHost: b.example\r\n\r\n"
    )
    assert (
        rows_by_id[2]
        .requests[0]
        .http_headers.startswith("GET /a%20b%20%20WARC/1.1 HTTP/1.1\r\n")
    )
    assert rows_by_id[1].response.target_uri == "about:blank"


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    binary_payload = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\nWARC/1."
    parts = [
        b"junk before",
        make_record(
            "warcinfo", "a", b"software: none", "WARC-Filename: folded", "\tname"
        ),
        b"WARC/1.0\r\nWARC-Type: response\r\n\r\nno length\r\n\r\n",
        response("b", binary_payload),
        response("c", b"cut off here")[:-9],
    ]
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    (tmp_path / "plain.warc").write_bytes(b"".join(parts))
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    filename = warc.extract_header(F.col("warc_headers"), "WARC-Filename")
    records_df = warc.read_records(spark, str(tmp_path)).select(
        "offset", "record_type", "payload", filename
    )
    expected = [
        ("damaged", parts[0], None),
        ("warcinfo", b"software: none", "folded name"),
        ("damaged", parts[2], None),
        ("response", binary_payload, None),
        ("damaged", parts[4], None),
    ]
    assert_rows_equal(
        records_df,
        2 * [(len(b"".join(parts[:n])), *row) for n, row in enumerate(expected)],
    )


def test_uncompressed_multi_split_archive_is_parsed_from_start(spark, tmp_path):
    payloads = [b"%d" % n + response("imitated", b"x") * (n % 4) for n in range(60)]
    (tmp_path / "large.warc").write_bytes(
        b"".join(response("a", payload) for payload in payloads)
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "997"}):
        records = (
            warc.read_records(spark, str(tmp_path))
            .select("offset", "payload")
            .collect()
        )
    assert [payload for _, payload in sorted(records)] == payloads


@pytest.mark.parametrize("broadcasts", [True, False])
def test_record_links_resolve_bidirectionally_and_across_files(
    spark, tmp_path, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    records = [
        make_record("warcinfo", "info"),
        response("a", b"one", *concurrent_to_headers("a-req", "absent")),
        make_record("request", "a-req"),
        make_record("metadata", "a-meta", b"", *concurrent_to_headers("a-req")),
        make_record("metadata", "a-more", b"", *concurrent_to_headers("a-meta")),
        response("b", b"two", *concurrent_to_headers("b-req")),
        make_record("request", "b-req", b"", *concurrent_to_headers("b")),
        make_record("metadata", "both", b"", *concurrent_to_headers("b", "c")),
        make_record("revisit", "c", b"", "WARC-Refers-To: <a>"),
        make_record("revisit", "d", b"", "WARC-Refers-To: <absent>"),
        make_record("resource", "e", b"no\r\n\r\nheaders"),
        make_record("request", "alone", b"", *concurrent_to_headers("alone")),
    ]
    for file_index in range(3):
        (tmp_path / f"{file_index}.warc").write_bytes(
            b"".join(records[file_index::3] + records[5:7])
        )
    assert_rows_equal(
        summarize_captures(
            captures.assemble_captures(warc.read_records(spark, str(tmp_path)))
        ),
        [
            ("<a>", "response", "<a-req>", "<a-meta><a-more>", None, b"one"),
            ("<b>", "response", "<b-req>", "<both>", None, b"two"),
            ("<c>", "revisit", "", "", "<a>", b"one"),
            ("<d>", "revisit", "", "", None, None),
            ("<e>", "resource", "", "", None, b"no\r\n\r\nheaders"),
            ("<alone>", None, "<alone>", "", None, None),
        ],
    )


def test_oversized_capture_is_split_across_rows_without_data_loss(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(captures, "COMPANIONS_PER_ROW", 20)
    records_without_id = [
        make_record("metadata", None, b"%d" % n, *concurrent_to_headers("a"))
        for n in range(100)
    ]
    (tmp_path / "crowded.warc").write_bytes(
        b"".join([response("a", b"one"), *records_without_id])
    )
    rows = captures.assemble_captures(
        warc.read_records(spark, str(tmp_path)), F.length
    ).collect()
    assert sorted((row.part, row.payload) for row in rows) == [
        (part, 3) for part in range(5)
    ]
    assert sorted(int(record.body) for row in rows for record in row.metadata) == list(
        range(100)
    )


def test_empty_table_round_trips(spark, documents, tmp_path):
    warc.write_archives(documents([], PAGE_SCHEMA), f"{tmp_path}/warc")
    assert captures.assemble_captures(
        warc.read_records(spark, f"{tmp_path}/warc")
    ).isEmpty()
