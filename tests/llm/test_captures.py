"""Tests for WARC I/O and captures. All data is synthetic, and some is deliberately malformed."""

import datetime as dt
import gzip
import hashlib
import re
import zlib

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import coalesce, col, format_string, lit, size

from tests.llm.corpus import generate_text
from tests.samples import make_dataframe
from tests.support import sort_rows, collect_sorted_rows
from veilframe.llm.captures import archive_pages, assemble_captures, get_metadata_field
from veilframe.llm.warc import read_records, write_records
from veilframe.session import session_settings

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(kind, name, *extra_headers, block=b""):
    headers = [
        "WARC/1.0",
        f"warc-type: {kind}",
        f"WARC-Record-ID: <{name}>",
        *extra_headers,
    ]
    headers += [f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(headers).encode() + block + b"\r\n\r\n"


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    shared_html, small_html = "é" * 500, "x" * 999
    nested_record = "\r\n\r\n" + record("response", "inner", block=b"\0").decode()
    rows = [
        *(
            (1, "http://a.example/1", shared_html),
            (3, "http://b.example", shared_html),
            (2, None, shared_html),
        ),
        *(
            (None, "u", shared_html),
            (2, None, shared_html),
            (4, "u", small_html),
            (5, "u", small_html),
        ),
        *(
            (6, "http://c.example/\r\nWARC-Type: x", nested_record),
            (7, "", None),
            (8, "ü", ""),
        ),
        (9, "u", generate_text(1, 400_000)),
    ]
    pages = make_dataframe(spark, rows, PAGES_SCHEMA).withColumns(
        {"digest": lit(1), "keeper": lit(2)}
    )
    output_dir = str(tmp_path / "with space" / "crawl%20one")
    assert (
        sum(
            row.n_records
            for row in archive_pages(pages.repartition(3), output_dir).collect()
        )
        == 33
    )

    captures = assemble_captures(read_records(spark, output_dir))
    stored_response = coalesce("original.response", "response")
    actual = captures.select(
        get_metadata_field(col("metadata"), "page-id").cast("long"),
        stored_response.payload.cast("string"),
        stored_response.payload_sha1,
        get_metadata_field(col("original.metadata"), "page-id"),
        "response.payload_bytes",
        size("requests"),
    )
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        is_revisit = html == shared_html and page_id != 3
        storage_fields = ("3", 0) if is_revisit else (None, len(payload))
        expected.append(
            (page_id, html or "", hashlib.sha1(payload).hexdigest(), *storage_fields, 1)
        )
    assert collect_sorted_rows(actual) == sort_rows(expected)
    with pytest.raises(FileExistsError):
        archive_pages(pages, output_dir)


def test_each_record_is_a_well_formed_gzip_member(spark, tmp_path):
    capture_time = dt.datetime(2025, 5, 1, 12, tzinfo=dt.timezone.utc)
    pages = make_dataframe(
        spark, [(1, "https://a.example/p?q=1#top", "<p>")], PAGES_SCHEMA
    )
    archive_pages(pages, str(tmp_path / "crawl"), capture_time)
    (path,) = (tmp_path / "crawl").iterdir()
    remaining, blocks = path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        header, block = decompressor.decompress(remaining).split(b"\r\n\r\n", 1)
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2025-05-01T12:00:00Z" in header
        )
        assert (
            block[int(re.search(rb"Content-Length: (\d+)", header)[1]) :] == b"\r\n\r\n"
        )
        remaining = decompressor.unused_data
        blocks = [*blocks, block[:-4]]
    assert blocks[0] == b"GET /p?q=1 HTTP/1.1\r\nHost: a.example\r\n\r\n"
    assert (
        blocks[1].endswith(b"Content-Length: 3\r\n\r\n<p>")
        and blocks[2] == b"page-id: 1\r\n"
    )


def test_record_links_resolve_in_both_directions_and_across_files(spark, tmp_path):
    def concurrent_to(name):
        return f"WARC-Concurrent-To: <{name}>"

    plain_records = [
        record("warcinfo", "about"),
        record("request", "q1"),
        record("metadata", "m1", concurrent_to("q1")),
        record("metadata", "m2", concurrent_to("q2"), "WARC-Concurrent-To:", "\t<r2>"),
        record("metadata", "m3", concurrent_to("r2")),
        record("request", "lost", concurrent_to("nowhere")),
    ]
    gzip_records = [
        record("response", "r1", concurrent_to("q1")),
        record("response", "r2"),
        *[record("request", "q2", concurrent_to("r2"))] * 2,
        record("revisit", "r3", "WARC-Refers-To: <r2>"),
        record("revisit", "r4", "WARC-Refers-To: <elsewhere>"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    (tmp_path / "notes.txt").write_text("no archive")
    captures = assemble_captures(read_records(spark, str(tmp_path)))
    record_columns = ("response", "requests", "metadata", "original.response")
    assert collect_sorted_rows(
        captures.select(
            "capture_id", *(f"{column}.record_id" for column in record_columns)
        )
    ) == [
        ("<lost>", None, ["<lost>"], [], None),
        ("<r1>", "<r1>", ["<q1>"], ["<m1>"], None),
        ("<r2>", "<r2>", ["<q2>"], ["<m2>", "<m3>"], None),
        ("<r3>", "<r3>", [], [], "<r2>"),
        ("<r4>", "<r4>", [], [], None),
    ]


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (record("resource", "r", block=b"0123456789")[:-9], "ends inside"),
        (b"<p>", "no WARC"),
    ],
)
def test_malformed_archive_raises(spark, tmp_path, content, message):
    (tmp_path / "broken.warc").write_bytes(content)
    with pytest.raises(Exception, match=message):
        read_records(spark, str(tmp_path)).collect()


def test_retried_write_task_does_not_duplicate_records(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This attempt is lost")

    header = format_string("WARC-Type: resource\r\nWARC-Record-ID: <%d>", "id")
    records = spark.range(0, 400, 1, 2).select(
        header.alias("head"), lit(b"x").alias("block")
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        write_records(
            records.mapInArrow(fail_once, records.schema), str(tmp_path / "crawl")
        )
    actual = read_records(spark, str(tmp_path / "crawl")).select("record_id")
    assert collect_sorted_rows(actual) == sorted((f"<{n}>",) for n in range(400))
