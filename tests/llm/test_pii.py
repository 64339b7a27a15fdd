"""Test PII span detection, checksum validation and context scoring. All addresses and numbers here are synthetic."""

import random
import re

from earshot.llm import pii, queries
from tests.llm.corpus import (
    assert_no_python_udfs,
    in_order,
    table,
    collect_sorted_tuples,
    with_edge_case_rows,
)
from tests.llm.findings import build_report_row

CORE_PII_KINDS = ["email", "ip", "card", "phone"]
TEXT_FRAGMENTS = [
    *"ab@@..--__+ ()%7\né\U0001f600",
    "a@b.c",
    "255.",
    "256.",
    "0001.",
    "1.2.3.4",
]
TEXT_FRAGMENTS += ["4111 1111 1111 1111", "+1 555", "0100"]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def find_pii_with_regex(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (
            (
                r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
                if "@" in text
                else "@"
            ),
            lambda m: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: all(int(octet) <= 255 for octet in m.split(".")),
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 14 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 10 <= len(extract_digits(m)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_core_spans_match_reference_regexes(spark, capsys):
    rng = random.Random(1)
    texts = [
        "a@b.c_d@e.f",
        "999.1.2.3.4 1.2.3.4.5.6.7.8",
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "1.2.3.4, " * 5_000,
    ]
    rows = with_edge_case_rows(
        texts + ["".join(rng.choices(TEXT_FRAGMENTS, k=20)) for _ in range(1_500)]
    )
    expected = in_order(
        (doc_id, find_pii_with_regex(text or "")) for doc_id, text in rows
    )
    assert {span[0] for _, spans in expected for span in spans} == set(CORE_PII_KINDS)

    spans_df = pii.find_pii(table(spark, rows)).select("doc_id", "spans")
    core_spans = [
        (doc_id, [span[:3] for span in spans if span.kind in CORE_PII_KINDS])
        for doc_id, spans in spans_df.collect()
    ]
    assert in_order(core_spans) == expected
    assert_no_python_udfs(spans_df, capsys)


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    expected = {
        "DE89 3704 0044 0532 0130 00 NOW": [("iban", 0.9)],
        "account GB82WEST12345698765432": [("iban", 1.0)],
        "account GB82WEST12345698765433": [],
        "4111-1111-1111-1111": [("card", 0.8)],
        "4111-1111-1111-1112": [],
        "Credit 4111-1111-1111-1111": [("card", 1.0)],
        "version 1.2.3.4": [("ip", 0.5)],
        "123-45-6789": [],
        "SSN: 123-45-6789": [("ssn", 0.75)],
        "SSN: 000-45-6789": [],
        "SSN" + " " * 50 + "123-45-6789": [],
        "call (555) 010-0199": [("local_phone", 0.65)],
        "call about order 555-010-0199": [],
        "call +1 (555) 010-0199": [("phone", 1.0)],
        "@ " + "x" * 300_000 + " " + "7" * 300_000: [],
    }
    result_rows = pii.find_pii(table(spark, enumerate(expected))).collect()
    assert {
        row.text: [(span.kind, span.score) for span in row.spans] for row in result_rows
    } == expected


def test_redacts_only_detected_spans(spark):
    expected_by_text = {
        "\ufeff\U0001f600 a@b.example, \ufeff10.0.0.1\ufeff é": "\ufeff\U0001f600 [EMAIL], \ufeff[IP]\ufeff é",
        "x@10.0.0.1.example 10.0.0.2": "[EMAIL] [IP]",
        "nothing 12": "nothing 12",
        "": "",
        None: None,
    }
    docs_df = table(spark, enumerate(expected_by_text))
    redacted_df = pii.redact_pii(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == list(
        enumerate(expected_by_text.values())
    )


def test_empty_input_returns_no_findings(spark):
    assert pii.find_pii(table(spark, [])).collect() == []


def test_query_matches_expected_report_for_sample(spark, sample_dir):
    rows = collect_sorted_tuples(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        build_report_row(doc_id, find_pii_with_regex(text), CORE_PII_KINDS)
        for doc_id, text in rows
    ]
    assert any(row[-1] for row in expected)
    assert collect_sorted_tuples(queries.personal_data(spark, sample_dir)) == in_order(
        expected
    )
