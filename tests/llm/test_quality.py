"""Test quality metrics against a Python reference, and the filter cascade's rule ordering and short-circuiting."""

import random
import re
import unicodedata
from collections import Counter

from earshot.llm import quality, queries
from earshot.llm.quality import Rule
from tests.llm.corpus import (
    assert_no_python_udfs,
    in_order,
    generate_words,
    table,
    collect_sorted_tuples,
    with_edge_case_rows,
)

BASIC_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_expected_metrics(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_counts(spark, capsys):
    rng = random.Random(1)
    fragments = [
        "a ",
        "b ",
        "A ",
        "ab ",
        "c\n",
        "\n",
        " \n",
        "#\r\n",
        "\U0001f600\u00a0",
        "<$>\t",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([2, 3, 8, 40, 2_000])))
        for _ in range(200)
    ]
    rows = with_edge_case_rows(
        [*texts, "a bc d ab c d", " ".join(generate_words(rng, 30_000) * 2)]
    )
    evaluated_df = quality.apply_cascade(
        table(spark, rows), quality.RULES, BASIC_METRIC_COLUMNS
    )
    assert collect_sorted_tuples(
        evaluated_df, "doc_id", *BASIC_METRIC_COLUMNS
    ) == in_order(
        (doc_id, *compute_expected_metrics(text or "")) for doc_id, text in rows
    )
    assert evaluated_df.columns[-7:] == [
        *BASIC_METRIC_COLUMNS,
        "rejected_by",
        "kept",
    ] and len(set(evaluated_df.columns)) == len(evaluated_df.columns)
    assert_no_python_udfs(evaluated_df, capsys)


def passes_quality_filters(text):
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = (
        compute_expected_metrics(text)
    )
    n_lines = sum(bool(line.encode().split()) for line in text.split("\n"))
    n_non_alpha_words = sum(
        not any(map(str.isalpha, word.decode())) for word in text.encode().split()
    )
    return (
        n_words >= max(50, 2 * n_repeat_words, 10 * n_symbols, 5 * n_non_alpha_words)
        and 3 * n_words <= word_chars <= 12 * n_words
        and (n_dup_lines <= 1 or 5 * n_dup_lines <= 2 * n_lines)
        and 5 * sum(unicodedata.category(character) == "Lu" for character in text)
        <= 2 * word_chars
    )


def test_cascade_keeps_documents_that_pass_all_rules(spark, sample_dir, sample):
    expected = [
        (row["doc_id"], passes_quality_filters(row["text"]))
        for row in sample.sql("SELECT doc_id, text FROM documents")
    ]
    assert collect_sorted_tuples(
        queries.quality_verdicts(spark, sample_dir), "doc_id", "kept"
    ) == in_order(expected)


def test_each_rule_rejects_text_that_violates_it(spark):
    words = generate_words(random.Random(2), 100)
    texts_by_rule = {
        None: " ".join(words[:50]),
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words[:30] * 3),
        "symbols": "# ".join(words),
        "word_length": " ".join(word * 5 for word in words),
        "repeated_lines": "\nhome\n".join(words),
        "shouting": " ".join(f"LOUDLY{word.upper()}"[:11] for word in words),
        "few_letters": " ".join(f"{word} {i}00" for i, word in enumerate(words)),
    }
    evaluated_df = quality.apply_cascade(
        table(spark, enumerate(texts_by_rule.values())), quality.RULES
    )
    assert collect_sorted_tuples(evaluated_df, "doc_id", "rejected_by", "kept") == [
        (doc_id, name, not name) for doc_id, name in enumerate(texts_by_rule)
    ]


def test_orders_rules_by_conditional_rejection_rate_per_cost():
    rules = [Rule(name, "false") for name in ("costly", "twin", "cheap", "idle")]
    outcome_counts = [
        ([True, True, True, False], 30),
        ([True, False, False, False], 35),
        ([False] * 4, 35),
    ]
    steps = quality.order_rules(rules, [10.0, 1.5, 1.0, 0.1], outcome_counts)
    actual = [(step.rule.name, step.rejection) for step in steps]
    assert actual == [("cheap", 0.3), ("costly", 0.5), ("idle", 0), ("twin", 0)]


def test_plan_prioritizes_rule_that_rejects_sampled_rows(spark):
    docs_df = table(spark, [(i, f"only {i} words") for i in range(40)])
    steps = quality.plan_cascade(docs_df, quality.BASE_RULES[::-1], sample_rows=20)
    assert [(step.rule.name, step.rejection) for step in steps] == [
        ("too_short", 1),
        ("repeated_phrases", 0),
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = Rule("trap", "boolean(raise_error(string({n_lines})))")
    evaluated_df = quality.apply_cascade(
        table(spark, [(1, "short"), (2, None)]), [quality.BASE_RULES[0], raising_rule]
    )
    assert collect_sorted_tuples(evaluated_df, "rejected_by") == [("too_short",)] * 2


def test_extracts_words_once_for_all_rules_and_metrics(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    for metric_columns in ([], BASIC_METRIC_COLUMNS):
        filtered_df = quality.apply_cascade(
            docs_df, quality.RULES, metric_columns
        ).filter("kept")
        plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
        assert (
            len(
                re.findall(
                    r"regexp_extract_all\([^[]*" + re.escape(r", [^\x20\x09-\x0D]+"),
                    plan,
                )
            )
            == 1
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.evaluate_quality(table(spark, []), quality.BASE_RULES).collect() == []
    )


def test_filter_results_agree_with_labels(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    labeled_rows = (
        queries.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    assert not any(row.kept and row.base_failed for row in labeled_rows)
    for label in (0, 1):
        label_matches = [
            row.kept == label
            for row in labeled_rows
            if row.quality == label and row.n_words >= 50
        ]
        assert sum(label_matches) >= 0.95 * len(label_matches) > 0
