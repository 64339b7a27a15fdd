"""Tests that the DFA secret scanner matches the rules' regular expressions. All credentials are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import pieces, pii, queries, secret_scan
from earshot.llm.automaton import compile_patterns
from tests.llm.corpus import (
    assert_no_python_udfs,
    in_order,
    table,
    collect_sorted_tuples,
    with_edge_case_rows,
)
from tests.llm.findings import build_report_row

PATTERNS = ["ab+c?", "(?i:a[b-c]){2,3}", "a[^a]*c|cb", "c *a"]
FORWARDS = compile_patterns(PATTERNS)
BACKWARDS = compile_patterns(PATTERNS, find_starts=True)

TEXT_FRAGMENTS = [
    *[
        "password",
        "PassWD",
        "secret",
        "Token",
        "api_key",
        "apikey",
        "toKen",
        "=",
        ":",
        " ",
        " " * 300,
        '"',
        "'",
    ],
    *[
        "AKIA",
        "ABCDEFG",
        "0123456789",
        "abcdef",
        "deadbeef",
        "x",
        "é",
        "\U0001f600",
        "\n",
        "token=",
        "secret: ",
    ],
    *[
        "ghp_" + "Ab1" * 12,
        "xoxb-",
        "sk_live_",
        "AIza",
        "eyJa.eyJb.",
        "-----BEGIN RSA PRIVATE KEY-----\n",
    ],
]


def find_secrets_with_regex(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    for kind, prefix, body, min_length in secret_scan.FORMAT_RULES:
        spans += [
            (kind, *m.span())
            for m in re.finditer(f"{prefix}(?P<body>{body}+)", text)
            if len(m["body"]) >= min_length
        ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(["a", "b", "c", "A", "B", " ", " " * 400, "b" * 300]),
        max_size=12,
    ).map("".join)
)
def test_automata_accept_at_regex_match_positions(text):
    def match_bitmask(matcher):
        return sum(
            bool(matcher(re.compile(pattern))) << bit
            for bit, pattern in enumerate(PATTERNS)
        )

    ends = FORWARDS.accepts[FORWARDS.states_after(text.encode())]
    starts = BACKWARDS.accepts[BACKWARDS.states_after(text.encode()[::-1])][::-1]
    assert ends.tolist() == [
        match_bitmask(lambda regex: regex.fullmatch(text, 0, i + 1))
        for i in range(len(text))
    ]
    assert starts.tolist() == [
        match_bitmask(lambda regex: regex.match(text, i)) for i in range(len(text))
    ]


def test_automaton_is_minimal():
    assert len(compile_patterns(["(a|b)*abb"]).transitions) == 5
    assert len(compile_patterns(["ax+|bxx*|c(x|xx)+"]).transitions) == 4


@pytest.mark.parametrize("pattern", [r"\bkey", "a*", "(a)\\1", "a+?"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern])


def test_spans_match_regex_reference(spark):
    rng = random.Random(1)
    texts = [
        "token=token = abcdefghijklmnop",
        "é AKIAAKIA" + "A" * 10,
        "f" * 200_000,
        "token=" * 20_000,
    ]
    rows = with_edge_case_rows(
        texts + ["".join(rng.choices(TEXT_FRAGMENTS, k=25)) for _ in range(1_500)]
    )
    expected = in_order(
        (doc_id, find_secrets_with_regex(text or "")) for doc_id, text in rows
    )
    assert {span[0] for _, spans in expected for span in spans} == {
        rule.kind for rule in secret_scan.RULES
    }
    actual = (
        secret_scan.find_secrets(table(spark, rows)).select("doc_id", "spans").collect()
    )
    assert (
        in_order((doc_id, list(map(tuple, spans))) for doc_id, spans in actual)
        == expected
    )


def test_overlapping_secrets_are_redacted_together(spark):
    rows = [
        (1, "é password=0123456789abcdef0123 and AKIAABCDEFGHIJKLMN."),
        (2, "token=short"),
        (3, None),
    ]
    redacted = collect_sorted_tuples(
        secret_scan.redact_secrets(table(spark, rows)), "doc_id", "text"
    )
    assert redacted == [(1, "é [ASSIGN] and [ACCESS]."), *rows[1:]]


def test_native_redaction_removes_credentials_and_preserves_clean_text(spark, capsys):
    rng = random.Random(2)
    texts = [
        "f" * 200_000,
        "token=" * 20_000,
        *(" ".join(rng.choices(TEXT_FRAGMENTS, k=25)) for _ in range(100)),
    ]
    docs = table(
        spark,
        with_edge_case_rows(
            texts + ["".join(rng.choices(TEXT_FRAGMENTS, k=6)) for _ in range(400)]
        ),
    )
    redacted = pii.redact_pii(
        docs.withColumn("original", docs.text), pii.CREDENTIAL_RECOGNISERS
    )
    for original, text, remaining_spans in collect_sorted_tuples(
        secret_scan.find_secrets(redacted), "original", "text", "spans"
    ):
        had_secret = any(
            re.search(rule.pattern, original or "", re.ASCII)
            for rule in secret_scan.RULES
        )
        assert not remaining_spans and (text != original) == had_secret
    assert_no_python_udfs(redacted, capsys)


def test_empty_input_returns_no_rows(spark):
    assert secret_scan.find_secrets(table(spark, [])).collect() == []
    assert secret_scan.redact_secrets(pii.redact_pii(table(spark, []))).collect() == []


def test_scans_and_redactions_can_be_chained_and_filtered_without_a_write(spark):
    docs = pii.redact_pii(
        table(
            spark, [(1, "kim@mail.example AKIAABCDEFGHIJKLMN"), (2, "plain"), (3, None)]
        )
    )
    assert collect_sorted_tuples(
        secret_scan.find_secrets(docs).filter("size(spans) > 0"), "doc_id"
    ) == [(1,)]
    decoded = pieces.decode(
        pieces.encode(secret_scan.redact_secrets(docs).filter("text != 'plain'"))
    )
    assert collect_sorted_tuples(decoded.filter("decoded != ''"), "decoded") == [
        ("[EMAIL] [ACCESS]",)
    ]


def test_leaked_secrets_query_matches_regex_reference(spark, sample_dir):
    rows = collect_sorted_tuples(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        build_report_row(
            doc_id, find_secrets_with_regex(text), ["assign", "access", "hex"]
        )
        for doc_id, text in rows
    ]
    assert any(row[-1] for row in expected)
    assert collect_sorted_tuples(queries.leaked_secrets(spark, sample_dir)) == in_order(
        expected
    )
