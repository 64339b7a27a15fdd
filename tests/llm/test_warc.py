"""Tests for WARC format compliance, round trips and capture assembly. All pages and records are synthetic."""

import base64
import gzip
import hashlib
import re
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from earshot.llm import captures, queries, warc_files
from tests.llm.corpus import EDGE_CASE_TEXTS, in_order, table, collect_sorted_tuples
from tests.support import treated_as_huge

PAGES_SCHEMA = (
    "page_id long, url string, fetched_at timestamp, request string, html string"
)
NOON = datetime(2026, 1, 1, 12, tzinfo=timezone.utc)
BLANK_LINES = ["\r\n", "\r\n\r\n", "a\r", "a\r\n", "a\r\n\r", "\r\n\r\n\r\nb\r\n\r\n"]
BLANK_LINES += ["\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_type, record_id, block=b"", concurrent=(), refers=None):
    fields = [
        ("warc-type", record_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Refers-To", refers),
    ]
    fields += [
        *(("WARC-Concurrent-To", concurrent_id) for concurrent_id in concurrent),
        ("Content-Length", str(len(block))),
    ]
    header = "".join(f"{field}: {value}\r\n" for field, value in fields if value)
    return gzip.compress(f"WARC/1.0\r\n{header}\r\n".encode() + block + b"\r\n\r\n")


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    htmls = [*EDGE_CASE_TEXTS, *BLANK_LINES, *["<p>hot</p>"] * 20, "one"]
    rows = [
        (90 - i, f"http://a.example/{i}", NOON, "GET / HTTP/1.1\r\n\r\n", html)
        for i, html in enumerate(htmls)
    ]
    rows += [
        (1, "http://a.example/\r\n\r\nx", None, None, "own"),
        (None, None, NOON, None, "own"),
    ]
    archive_dir = tmp_path_factory.mktemp("warc") / "archives"
    warc_files.write_archives(
        table(spark, rows + rows[2:5], PAGES_SCHEMA), str(archive_dir)
    )
    return archive_dir, rows


def test_written_files_conform_to_warc_spec(archived):
    archive_dir, rows = archived
    data = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.gz")
    )
    payloads = set()
    assert b"WARC-Date: 2026-01-01T12:00:00Z\r\n" in data
    while data:
        header, _, data = data.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert "WARC-Date" in fields
        assert version == "WARC/1.1" and data[length : length + 4] == b"\r\n\r\n"
        assert re.fullmatch(
            r"<urn:uuid:\w{8}-\w{4}-3\w{3}-[89a]\w{3}-\w{12}>", fields["WARC-Record-ID"]
        )
        if fields["WARC-Type"] == "response":
            payloads.add(payload := data[:length].partition(b"\r\n\r\n")[2])
            assert fields["WARC-Payload-Digest"] == f"sha1:{digest(payload)}"
        data = data[length + 4 :]
    assert payloads == {(row[-1] or "").encode() for row in rows}


def test_pages_round_trip_as_responses_or_revisits(spark, archived):
    archive_dir, rows = archived
    expected = []
    for page_id, _, _, request, html in rows:
        payload = (html or "").encode()
        original_id = min(
            row[0]
            for row in rows
            if (row[-1] or "") == (html or "") and row[0] is not None
        )
        dedup_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                digest(payload),
                *dedup_fields,
                int(request is not None),
            )
        )
    with treated_as_huge():
        assert collect_sorted_tuples(
            captures.build_capture_report(
                warc_files.read_records(spark, str(archive_dir))
            )
        ) == in_order(expected)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [
        (i, None, NOON, None, html) for i, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    warc_files.write_archives(
        table(spark, rows, PAGES_SCHEMA), str(tmp_path / "a"), min_revisit_bytes=3
    )
    records = warc_files.read_records(spark, str(tmp_path / "a")).filter(
        "record_type != 'metadata'"
    )
    expected = [
        ("response", b"ab"),
        ("response", b"ab"),
        ("response", b"abc"),
        ("revisit", b""),
    ]
    assert collect_sorted_tuples(records, "record_type", "payload") == expected


def test_assembles_captures_across_files_regardless_of_link_direction(spark, tmp_path):
    binary = bytes(range(256)) + b"\r\n\r\n\r\n"
    files = {
        "a": [
            record("request", "q1"),
            record("metadata", "m1", concurrent=["q1"]),
            record("warcinfo", "i"),
        ],
        "b": [
            record("response", "r1", binary, ["q1"]),
            record("metadata", "m2", concurrent=["lost", "r1"]),
        ]
        * 2,
        "c": [
            record("revisit", "r2", refers="r1"),
            record("request", "q2", concurrent=["r2"]),
        ],
        "d": [
            record("revisit", "r3", refers="lost"),
            record("request", "q4", concurrent=["lost"]),
        ],
        "e": [record(None, None, concurrent=["r3"])],
    }
    for name, records in files.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(b"".join(records))
    assembled = captures.assemble_captures(
        warc_files.read_records(spark, str(tmp_path))
    )
    nested_columns = [
        "response.payload",
        "requests.record_id",
        "metadata.record_id",
        "others.record_id",
        "original.payload",
    ]
    assert collect_sorted_tuples(assembled, "capture_id", *nested_columns) == [
        ("i", None, [], [], ["i"], None),
        ("q4", None, ["q4"], [], [], None),
        ("r1", binary, ["q1"], ["m1", "m2"], [], None),
        ("r2", b"", ["q2"], [], [], binary),
        ("r3", b"", [], [], [None], None),
    ]


def test_link_chains_and_cycles_each_form_one_capture(spark, tmp_path):
    chain = [
        record("metadata", f"m{i}", concurrent=[f"m{i + 1}" if i < 9 else "r"])
        for i in range(10)
    ]
    cycle = [
        record("metadata", f"c{i}", concurrent=[f"c{(i + 1) % 3}"]) for i in range(3)
    ]
    other_records = [
        record("response", "r"),
        record("metadata", "self", concurrent=["self"]),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(chain + cycle + other_records))
    assembled = captures.assemble_captures(
        warc_files.read_records(spark, str(tmp_path))
    )
    assert collect_sorted_tuples(
        assembled, "capture_id", "response.record_id", "metadata.record_id"
    ) == [
        ("c0", None, ["c0", "c1", "c2"]),
        ("r", "r", [f"m{i}" for i in range(10)]),
        ("self", None, ["self"]),
    ]


def test_rejects_uncompressed_archive(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(record("response", "r1"))
    (tmp_path / "b.warc").write_bytes(gzip.decompress(record("response", "r2")))
    with pytest.raises(ValueError, match="b.warc is not compressed"):
        warc_files.read_records(spark, str(tmp_path))


def test_sample_pages_round_trip_with_matching_digests(spark, sample_dir, sample):
    null_columns = {
        "fetched_at": F.lit(None).cast("timestamp"),
        "request": F.lit(None).cast("string"),
    }
    actual = queries.archive_audit(
        queries.read_table(spark, sample_dir, "pages").withColumns(null_columns)
    )
    pages = sample.sql("SELECT page_id, encode(html) AS payload FROM pages")
    expected = [
        (page["page_id"], len(page["payload"]), digest(page["payload"]))
        for page in pages
    ]
    assert collect_sorted_tuples(
        actual, "page_id", "payload_bytes", "payload_digest"
    ) == in_order(expected)


def test_large_capture_is_split_into_bounded_parts_without_losing_records(
    spark, tmp_path
):
    metadata = [
        record("metadata", f"m{i}", b"page-id: %d" % (7 + i), ["r1"])
        for i in range(400)
    ]
    requests = [record("request", f"q{i}", concurrent=["r1"]) for i in range(100)]
    responses = [
        record("response", "r0", b"page"),
        record("revisit", "r1", refers="r0"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join([*responses, *metadata, *requests, *metadata[:50]])
    )
    records = warc_files.read_records(spark, str(tmp_path))

    rows = (
        captures.assemble_captures(records, records_per_row=50)
        .filter("capture_id = 'r1'")
        .collect()
    )
    assert sorted(row.part for row in rows) == list(range(10))
    assert [
        (row.part, row.original.payload) for row in rows if row.response or row.original
    ] == [(0, b"page")]
    assert sorted(entry.record_id for row in rows for entry in row.metadata) == sorted(
        f"m{i}" for i in range(400)
    )
    assert max(len(row.metadata) + len(row.requests) for row in rows) < 100
    report = captures.build_capture_report(records, records_per_row=50)
    assert collect_sorted_tuples(report, "page_id", "payload_bytes", "n_requests") == [
        (7, 4, 100),
        (None, 4, 0),
    ]


@pytest.mark.parametrize(
    "content", [b"not an archive", b"WARC/1.1\r\nContent-Length: 99\r\n\r\ncut off"]
)
def test_corrupt_archive_error_includes_filename(spark, tmp_path, content):
    (tmp_path / "damaged.warc.gz").write_bytes(gzip.compress(content))
    with pytest.raises(Exception, match="damaged.warc.gz has"):
        warc_files.read_records(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_captures(spark, tmp_path):
    warc_files.write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path / "a"))
    assert (
        captures.build_capture_report(
            warc_files.read_records(spark, str(tmp_path / "a"))
        ).collect()
        == []
    )
