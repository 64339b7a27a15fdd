"""Compare column expressions with pure Python reference implementations."""

import random
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from earshot.functions.literals import sql_string
from earshot.functions.mentions import find_keyword_groups, keywords_in
from earshot.functions.numbers import percent
from earshot.functions.patterns import patterns_in, extract_required_fragments
from earshot.functions.text import sentences, words


def evaluate_column(spark, column, texts):
    df = spark.createDataFrame(
        [(text,) for text in texts], "review_text string"
    ).coalesce(1)
    return [row[0] for row in df.select(column).collect()]


def generate_random_texts(fragments, count=2000):
    rng = random.Random(3)
    return ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(count)]


def test_percentages_round_half_away_from_zero(spark):
    pairs = [(-39, 48), (1, 16), (1, 2000), (-1, 4000), (2**63 - 1, 3), (201, -400)]
    pairs += [(part, whole) for part in range(41) for whole in (8, 80, 400)]
    df = spark.createDataFrame(
        [*pairs, (1, 0), (None, 1), (1, None)], "part long, whole long"
    )
    rounded = [
        float((Decimal(100 * a) / b).quantize(Decimal("0.1"), ROUND_HALF_UP))
        for a, b in pairs
    ]
    assert [row[0] for row in df.select(percent("part", "whole", 1)).collect()] == [
        *rounded,
        None,
        None,
        None,
    ]


def test_sql_string_literals_round_trip(spark):
    texts = [
        "it's",
        "a\\",
        "\\u0041",
        "${spark.master}",
        '"',
        "a\r\nb",
        "100\\%",
        "😀",
        "--",
        "/* x */",
        "",
    ]
    assert (
        list(
            spark.range(1).select(*[F.expr(sql_string(text)) for text in texts]).first()
        )
        == texts
    )


def test_word_tokenization_matches_reference_implementation(spark):
    def tokenize(text):
        normalized = re.sub(r"(n't|'s|'m|'d|'re|'ve|'ll)(?![^\W_])", " ", text.lower())
        tokens = [
            token.rstrip(".")
            for token in re.split(r'[\s?!,;:()\[\]{}"…—@#$%&*<>|]', normalized)
        ]
        tokens = [
            part
            for token in tokens
            for part in (["can", "not"] if token == "cannot" else [token])
        ]
        return [
            token
            for token in tokens
            if len(token) > 2 and token.isalpha() and token not in ("the", "not")
        ]

    fragments = ["Cannot", "the", "boot", "é", "𝐚", "n't", "'s", "'LL", "’s", "7"]
    texts = generate_random_texts(
        [*fragments, ".", " ", " ", "\n", "\u00a0", "—", "&", "-"]
    )
    assert evaluate_column(spark, words({"the", "not"}), texts) == [
        tokenize(text) for text in texts
    ]


def test_sentences_split_on_whitespace_after_terminal_punctuation(spark):
    texts = generate_random_texts(
        ["a", "😀", ".", "!", "?", " ", "\r\n", "\u3000", "。"]
    )
    assert evaluate_column(spark, sentences(), texts) == [
        re.split(r"(?<=[.!?])\s+", text) for text in texts
    ]


def test_keyword_matches_can_overlap_but_never_span_rows(spark):
    keywords = ["a", "ab", "aba", "b a", "ü", "😀b", "$"]
    groups = {"first": ["ab", "ü"], "second": ["ü", "$"], "none": []}
    texts = generate_random_texts(["a", "B", " ", "Ü", "😀", "İ", "$", "x"])
    assert evaluate_column(spark, keywords_in(keywords), [None, *texts]) == [
        sorted(keyword for keyword in keywords if keyword in text.lower())
        for text in ["", *texts]
    ]
    assert evaluate_column(spark, find_keyword_groups(groups), texts) == [
        [
            name
            for name in groups
            if any(keyword in text.lower() for keyword in groups[name])
        ]
        for text in texts
    ]
    assert evaluate_column(spark, keywords_in(keywords), ["xyz"]) == [[]]


def test_patterns_support_arbitrary_regex_syntax(spark):
    patterns = {
        "count": r"\d{2}|^a",
        "optional": "ab?(a|c)?",
        "spaced": r"b\s+(a|c)|cc",
    }
    texts = generate_random_texts(["a", "B", "c", "1", " ", "\u00a0"])
    assert evaluate_column(spark, patterns_in(patterns), texts) == [
        [name for name, pattern in patterns.items() if re.search(pattern, text.lower())]
        for text in texts
    ]


PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "ab", "a?", r"\s+", "[ab]", "b*"]),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(["{}{}", "{}|{}", "({}){}", "{}({})?"]),
        inner,
        inner,
    ),
    max_leaves=6,
)


@settings(max_examples=500, deadline=None, database=None)
@given(PATTERNS, st.text("ab ", max_size=6))
def test_matching_text_always_contains_required_fragment(pattern, text):
    if re.search(pattern, text):
        assert any(fragment in text for fragment in extract_required_fragments(pattern))
