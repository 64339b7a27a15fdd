"""Reporting and redaction for span arrays: ``kind``, ``start``, ``end`` structs in code points, sorted by start."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.arrays import evaluate_once
from earshot.functions.literals import format_sql_strings
from earshot.llm.columns import sql_let, unwrap_rows, sql_prefix_scan, wrap_rows


def build_span_report(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Build one audit row per document without exposing the matched text.

    Each row has a count ``n_<kind>`` for each of ``kinds``, the hash ``base_sha256`` of the spans of those kinds, and
    all ``spans``. Both sets of spans are serialised as comma-separated ``kind:start:end`` entries.
    """
    base_spans_sql = (
        f"filter(spans, span -> span.kind IN ({format_sql_strings(kinds)}))"
    )
    return spans_df.selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ],
        f"sha2({_serialise_spans_sql(base_spans_sql)}, 256) AS base_sha256",
        f"{_serialise_spans_sql('spans')} AS spans",
    )


def redact_spans(docs: DataFrame, spans: Column) -> DataFrame:
    """Replace each of the ``spans`` in ``text`` with ``[KIND]``, preserving all rows and columns.

    Overlapping spans are merged and labelled with the first span's kind. Null text and text without spans are unchanged.
    """

    # UTF-32 is fixed-width, so it can be sliced by offset, whereas every UTF-8 substring scans from the start of the
    # text. Prepending a byte order mark (BOM) stops the decoder from stripping a BOM that is part of the text.
    def substring_sql(start: str, end: str) -> str:
        return f"decode(X'0000FEFF' || substr(wide, int(4 * {start} + 1), int(4 * ({end} - {start}))), 'UTF-32')"

    prev_end = "coalesce(get(reach, at - 1), 0)"
    gap = substring_sql(prev_end, "span.start")
    tail = substring_sql("array_max(reach)", "length(text)")
    segment_sql = (
        f"if(span.start >= {prev_end}, {gap} || '[' || upper(span.kind) || ']', NULL)"
    )
    redacted_sql = sql_let(
        f"array_join(transform(spans, (span, at) -> {segment_sql}), '') || {tail}",
        reach=sql_prefix_scan("spans.end", "greatest(earlier, own)"),
        wide="encode(text, 'UTF-32')",
    )
    spans_df = wrap_rows(docs, "text", evaluate_once(spans).alias("spans"))
    redacted_text = F.expr(f"if(size(spans) > 0, {redacted_sql}, text)")
    return unwrap_rows(
        spans_df.select(F.col("row").withField("text", redacted_text).alias("row"))
    )


def _serialise_spans_sql(spans: str) -> str:
    return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
