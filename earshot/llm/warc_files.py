"""Read and write gzipped web archives (WARC, ISO 28500) on any file system that Spark supports."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from earshot.llm.columns import sql_let
from earshot.operators.joins import join_lookup
from earshot.sources.scratch import written

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)
BATCH_BYTES = 4 << 20

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FIELD = re.compile(r"\r\n([^:\r\n]+):[ \t]*([^\r\n]*)")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")


def payload_digest(payload_column: str) -> Column:
    """Return the SHA-1 of a column encoded as RFC 4648 Base32, the format used for WARC digests."""
    base32hex_sql = " || ".join(
        f"lpad(conv(substr(digest, {start}, 10), 16, 32), 8, '0')"
        for start in (1, 11, 21, 31)
    )
    base32_sql = f"translate({base32hex_sql}, '0123456789ABCDEFGHIJKLMNOPQRSTUV', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')"
    return F.expr(sql_let(base32_sql, digest=f"sha1({payload_column})"))


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write rows of ``page_id``, ``url``, ``fetched_at``, ``request`` and ``html`` as WARC to a new directory ``path``.

    Each page produces a response record and two concurrent records: a request record (unless ``request``, the HTTP
    message, is null) and a metadata record with the page id. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the lowest id (nulls last) stores the payload, and the others become revisit records
    that refer to it.

    A null ``html`` is written as empty, and payloads are never truncated. A null id or URL omits its field, and line
    breaks in a URL are percent-encoded. Every record requires a date, so a null timestamp defaults to the Unix epoch.
    Duplicate rows produce records with identical ids, and empty input produces no records. Other columns are ignored.
    """
    fetched_at = F.convert_timezone(
        None, F.lit("UTC"), F.coalesce("fetched_at", F.timestamp_seconds(F.lit(0)))
    )
    captures = pages.select(
        "page_id",
        F.replace(
            F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        ).alias("url"),
        F.date_format(fetched_at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.col("request").cast("string"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    ).withColumn("digest", payload_digest("html"))
    captures = captures.withColumn(
        "capture", F.md5(F.to_json(F.struct("page_id", "url", "date", "digest")))
    )

    first_capture = F.min(F.struct(F.isnull("page_id"), "page_id", "capture")).capture
    originals = captures.where(F.octet_length("html") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = (
        originals.agg(first_capture.alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    captures = join_lookup(
        captures, written(originals), ["digest"], spread_by=["capture"]
    )

    is_revisit = F.coalesce(F.col("original") != F.col("capture"), F.lit(False))
    http_head = F.format_string(_HTTP_HEAD, F.octet_length("html"))
    response = _format_record(
        F.when(is_revisit, "revisit").otherwise("response"),
        _record_id("capture", 0),
        "application/http; msgtype=response",
        F.when(is_revisit, http_head).otherwise(F.concat(http_head, "html")),
        {
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
            "WARC-Refers-To": F.when(is_revisit, _record_id("original", 0)),
            "WARC-Profile": F.when(
                is_revisit,
                "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            ),
        },
    )
    concurrent_fields = {"WARC-Concurrent-To": _record_id("capture", 0)}
    request = _format_record(
        F.lit("request"),
        _record_id("capture", 1),
        "application/http; msgtype=request",
        F.col("request"),
        concurrent_fields,
    )
    metadata_block = _format_header_field("page-id", F.col("page_id"))
    metadata = _format_record(
        F.lit("metadata"),
        _record_id("capture", 2),
        "application/warc-fields",
        metadata_block,
        concurrent_fields,
    )
    separator = _BLANK_LINE.decode()
    writer = captures.select(F.concat_ws(separator, request, response, metadata)).write
    writer.option("zlib.compress.level", "BEST_SPEED").text(
        path, compression="gzip", lineSep=separator
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.gz`` archives at ``path`` into one row per record, with the columns of ``RECORD_SCHEMA``.

    Files may be compressed as a whole or per record. Each file is streamed by a single task, one record at a time.
    HTTP messages are split into ``http_head`` and ``payload``; any other block goes entirely into ``payload``. A
    malformed or truncated archive fails the job with an error naming the file. So does an uncompressed ``.warc``,
    which Spark would split mid-record.
    """
    if uncompressed_files := spark.read.text(
        path, pathGlobFilter="*.warc", recursiveFileLookup=True
    ).inputFiles():
        raise ValueError(
            f"{min(uncompressed_files)} is not compressed; gzip all {len(uncompressed_files)} such archives first."
        )
    chunks = spark.read.text(
        path,
        lineSep=_BLANK_LINE.decode(),
        pathGlobFilter="*.gz",
        recursiveFileLookup=True,
    )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path_chunk_pairs = (
            pair
            for batch in batches
            for pair in zip(*[c.to_numpy(zero_copy_only=False) for c in batch.columns])
        )
        rows, buffered_bytes = [], 0
        for file_path, file_pairs in groupby(path_chunk_pairs, itemgetter(0)):
            for fields, block in _parse_records(
                map(itemgetter(1), file_pairs), file_path
            ):
                rows.append(_record_to_row(fields, block))
                buffered_bytes += len(block) + 512
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), RECORD_SCHEMA)

    return chunks.selectExpr("_metadata.file_path", "binary(value)").mapInArrow(
        parse_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _record_id(capture_column: str, record_index: int) -> Column:
    """Build a name-based UUID from a capture's MD5 hash and the record's index within the capture."""
    hex_groups = [
        F.substring(capture_column, start, length)
        for start, length in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
    ]
    prefixes = ["<urn:uuid:", "-", "-3", f"-{8 + record_index:x}", "-"]
    return F.concat(
        *[part for pair in zip(map(F.lit, prefixes), hex_groups) for part in pair],
        F.lit(">"),
    )


def _format_header_field(name: str, value: Column) -> Column:
    """Format a header line, or return an empty string if ``value`` is null."""
    return F.coalesce(
        F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_LINE_END)), F.lit("")
    )


def _format_record(
    record_type: Column,
    record_id: Column,
    content_type: str,
    block: Column,
    extra_fields: Mapping[str, Column],
) -> Column:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        **extra_fields,
        "Content-Type": F.lit(content_type),
        "Content-Length": F.octet_length(block),
    }
    header_lines = [_format_header_field(name, value) for name, value in fields.items()]
    return F.concat(
        F.lit(f"WARC/1.1{_LINE_END}"), *header_lines, F.lit(_LINE_END), block
    )


def _parse_records(
    chunks: Iterable[bytes], file_path: str
) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """Yield the header fields and content block of each record in a file that has been split on blank lines.

    A block may itself contain blank lines, so chunks are rejoined until its Content-Length is reached.
    """
    chunks = iter(chunks)
    for header in chunks:
        if not (header := header.strip().decode(errors="replace")):
            continue
        fields = [
            (name.lower(), value)
            for name, value in _HEADER_FIELD.findall(
                _HEADER_CONTINUATION.sub(" ", header)
            )
        ]
        content_length = dict(fields).get("content-length", "").strip()
        if not header.startswith("WARC/") or not content_length.isdecimal():
            raise ValueError(
                f"{file_path} has no valid record header at {header[:80]!r}."
            )
        block_chunks = []
        remaining_bytes = int(content_length)
        while remaining_bytes > 0 and (chunk := next(chunks, None)) is not None:
            block_chunks += chunk, _BLANK_LINE
            remaining_bytes -= len(chunk) + len(_BLANK_LINE)
        if not -len(_BLANK_LINE) <= remaining_bytes <= 0:
            raise ValueError(
                f"{file_path} has a record that is not as long as its header says."
            )
        yield fields, b"".join(block_chunks)[: int(content_length)]


def _record_to_row(fields: list[tuple[str, str]], block: bytes) -> tuple:
    fields_by_name, http_head = dict(fields), None
    if fields_by_name.get("content-type", "").startswith("application/http"):
        http_head, _, block = block.partition(_BLANK_LINE)
        http_head = http_head.decode(errors="replace")
    return (
        *map(
            fields_by_name.get,
            ("warc-record-id", "warc-type", "warc-target-uri", "warc-date"),
        ),
        [value for name, value in fields if name == "warc-concurrent-to"],
        fields_by_name.get("warc-refers-to"),
        http_head,
        block,
    )
