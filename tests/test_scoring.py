"""Test each scoring rule in isolation against hand-computed valences."""

import math
import random

import pytest

from earshot.functions.labels import customer_segment, sentiment_label
from earshot.functions.sentiment import FIXED_PHRASES
from earshot.operators.scoring import score, token_valences
from earshot.operators.word_lists import set_phrase_impact
from earshot.queries import sentiment
from earshot.schemas import SchemaError
from earshot.sources.inputs import Inputs
from tests import odd_tables
from tests.odd_tables import LEXICON
from tests.support import ExpectedResults, assert_same_rows, collect_as_map

GOOD, BAD = 1.9, -1.9

WORD_RULE_CASES = {
    "good": [GOOD],
    '"Good!"': [GOOD],
    "well :) :-(": [2.0, -1.5],
    "it is GOOD": [GOOD + 0.733],
    "it is BAD": [BAD - 0.733],
    "IT IS GOOD": [GOOD],
    "very good": [GOOD + 0.293],
    "very bad": [BAD - 0.293],
    "VERY good": [GOOD + 0.293 + 0.733],
    "slightly good": [GOOD - 0.293],
    "very xx good": [GOOD + 0.293 * 0.95],
    "very xx xx good": [GOOD + 0.293 * 0.9],
    "very xx xx xx good": [GOOD],
    "very a b c d good": [GOOD + 0.293],
    "not good": [GOOD * -0.74],
    "ISN'T good": [GOOD * -0.74],
    "isn’t good": [GOOD],
    "never not good": [GOOD * 0.74 * 0.74],
    "not very good": [(GOOD + 0.293) * -0.74],
    "very not good": [GOOD * -0.74 - 0.293 * 0.95],
    "good BUT bad but good": [GOOD / 2, BAD * 1.5, GOOD * 1.5],
    "good\u00a0bad\u3000good": [GOOD, BAD, GOOD],
    "it is not": [],
    "good again": [GOOD],
}
PHRASE_RULE_CASES = {
    "these cut the mustard": [2.0],
    "they don't cut the mustard": [2.0 * -0.74],
    "yeah, right": [-2.0],
    "kind of good": [GOOD - 0.293],
    "sort of bad": [BAD + 0.293],
    "never so good": [(GOOD + 0.293) * 1.25],
    "never this bad": [BAD * 1.25],
    "without doubt good": [GOOD],
    "the least good": [GOOD * -0.74],
    "at least good": [GOOD],
    "they were kind": [2.4],
    "of good make": [GOOD],
}
CUSTOM_PHRASES_CSV = """phrase,kind,weight
a touch,booster,-0.3
anything but,factor,-0.5
digs in,idiom,-1.4
far from,factor,-0.74
over the moon,idiom,3
so far,factor,1
très déçu,idiom,-2.6
waste of,idiom,-1
waste of cash,idiom,-2.7
well over,booster,0.3
yeah right,idiom,-0.5
"""
CUSTOM_PHRASE_CASES = {
    "a touch good": [GOOD - 0.3],
    "to touch good": [GOOD],
    "it digs in.": [-1.4],
    "it never digs in": [-1.4 * -0.74],
    "Très déçu": [-2.6],
    "waste of time": [-1],
    "waste of cash": [-2.7],
    "well over the moon good": [3, GOOD],
    "far from good": [GOOD * -0.74],
    "far from xx good": [GOOD],
    "so far from good": [GOOD],
    "bad, anything but good": [BAD, GOOD * -0.5],
    "yeah right": [-0.5],
    "never so good": [(GOOD + 0.293) * 1.25],
    "it digs": [],
    "in it digs": [],
}


@pytest.fixture
def listed_phrases(spark, tmp_path):
    (tmp_path / "set_phrases.csv").write_text(CUSTOM_PHRASES_CSV, encoding="utf-8")
    return Inputs(spark, str(tmp_path)).set_phrases


def assert_valences(spark, cases, phrases):
    # Use one partition so all texts share a batch, to check that adjacent rows do not affect each other.
    texts = spark.createDataFrame(
        [(text, text) for text in cases], "id string, review_text string"
    ).coalesce(1)
    actual = {text: [] for text in cases}
    for row in token_valences(texts, LEXICON, phrases).orderBy("position").collect():
        actual[row.id].append(row.valence)
    assert actual == {text: pytest.approx(valences) for text, valences in cases.items()}


@pytest.mark.parametrize(
    ("cases", "phrases"),
    [
        (WORD_RULE_CASES, None),
        ({**WORD_RULE_CASES, **PHRASE_RULE_CASES}, FIXED_PHRASES),
    ],
)
def test_valences(spark, cases, phrases):
    assert_valences(spark, cases, phrases)


def test_custom_phrases_are_scored_as_a_unit(spark, listed_phrases):
    assert_valences(spark, {**WORD_RULE_CASES, **CUSTOM_PHRASE_CASES}, listed_phrases)


def test_phrase_list_is_optional(spark, tmp_path):
    assert Inputs(spark, str(tmp_path)).set_phrases == FIXED_PHRASES


@pytest.mark.parametrize(
    ("line", "fault"),
    [("so far,idiom,1", "must be unique"), ("so so,word,1", "a kind among")],
)
def test_phrase_list_is_validated(spark, tmp_path, line, fault):
    (tmp_path / "set_phrases.csv").write_text(
        f"{CUSTOM_PHRASES_CSV}{line}\n", encoding="utf-8"
    )
    with pytest.raises(SchemaError, match=fault):
        assert Inputs(spark, str(tmp_path)).set_phrases


def test_phrase_impact_counts_each_matching_review_once(spark, listed_phrases):
    texts = ["waste of cash", "digs in and digs in", "bad, digs in", "good", "", None]
    reviews = spark.createDataFrame([(text,) for text in texts], "review_text string")
    impact = {
        row[0]: tuple(row[1:])
        for row in set_phrase_impact(reviews, LEXICON, listed_phrases).collect()
    }
    assert impact == {
        **dict.fromkeys(listed_phrases, (0, 0, None)),
        "waste of cash": (1, 1, pytest.approx(-0.5719)),
        "digs in": (2, 1, pytest.approx((-0.5859 - 0.6486 + 0.4404) / 2)),
    }


def test_scores(spark):
    def compute_compound(total):
        return round(total / math.sqrt(total * total + 15), 4)

    expected = {
        None: (0, 0, 0, 0, "Neutral"),
        " a\t": (0, 0, 0, 0, "Neutral"),
        "plain words!!!": (0, 0, 0, 1, "Neutral"),
        "good bad!": (0, 0.5, 0.5, 0, "Neutral"),
        "good boots": (compute_compound(1.9), 0.744, 0, 0.256, "Positive"),
        "good?": (compute_compound(1.9), 1, 0, 0, "Positive"),
        "bad???": (compute_compound(-1.9 - 0.54), 0, 1, 0, "Negative"),
        "bad????": (compute_compound(-1.9 - 0.96), 0, 1, 0, "Negative"),
        "good!!!!!! boots": (
            compute_compound(1.9 + 4 * 0.292),
            0.803,
            0,
            0.197,
            "Positive",
        ),
        # The unrounded proportions are exactly 0.1875 and 0.8125.
        ":)" + " xx" * 13: (compute_compound(2), 0.188, 0, 0.813, "Positive"),
        "xx " * 200_000 + "awful": (compute_compound(-2.8), 0, 0, 1, "Negative"),
    }
    texts = spark.createDataFrame([(text,) for text in expected], "review_text string")
    assert {
        row[0]: tuple(row[1:]) for row in score(texts, LEXICON).collect()
    } == expected


def test_random_text_scores_match_reference_sql(spark, tmp_path):
    rng = random.Random(11)
    vocabulary = [
        *LEXICON,
        "but",
        "isn't",
        "n't",
        "xx",
        "a",
        "É",
        "42",
        "...",
        "ß",
        "😀",
    ]
    punctuation = ["", "", "", "", "!", "?", ",", '"', "-", "(", "…"]
    separators = [" "] * 8 + ["", "\n", "\t ", "\u00a0", "\u2003", "\u0085", "\u200b"]

    def generate_token():
        apply_case = rng.choice([str.lower, str.lower, str.upper, str.title])
        return (
            rng.choice(punctuation)
            + apply_case(rng.choice(vocabulary))
            + rng.choice(punctuation)
            + rng.choice(separators)
        )

    texts = [
        "".join(generate_token() for _ in range(rng.randrange(1, 10)))
        for _ in range(20_000)
    ]
    raw_reviews = [
        {"id": i, "review_id": str(i), "review_text": text}
        for i, text in enumerate(texts)
    ]
    data_dir = odd_tables.write(
        tmp_path, {**odd_tables.build(), "raw_reviews": raw_reviews}
    )
    expected = ExpectedResults(data_dir)
    assert_same_rows(
        sentiment.token_valences(spark, data_dir), expected.rows("token_valences")
    )
    assert_same_rows(
        sentiment.score_reviews(spark, data_dir), expected.rows("score_reviews")
    )


def test_thresholds_are_inclusive(spark):
    rows = [(0.05, 4), (0.0499, 5), (-0.05, 5), (-0.0499, 3), (0.9, 2), (None, 3)]
    df = spark.createDataFrame(rows, "sentiment_compound double, rating int")
    assert [
        tuple(row) for row in df.select(sentiment_label(), customer_segment()).collect()
    ] == [
        ("Positive", "Promoter"),
        ("Neutral", "Passive"),
        ("Negative", "Detractor"),
        ("Neutral", "Passive"),
        ("Positive", "Detractor"),
        (None, "Passive"),
    ]


def test_fixed_phrases_affect_only_reviews_containing_them(spark, sample_dir, sample):
    result = sentiment.score_reviews_idioms(spark, sample_dir).checkpoint()
    baseline = {
        row["id"]: row["sentiment_compound"] for row in sample.rows("score_reviews")
    }
    assert collect_as_map(result, "id", "word_compound") == baseline
    changed = [
        row.review_text.lower()
        for row in result.filter("word_compound != sentiment_compound").collect()
    ]
    assert changed
    assert all(
        any(all(word in text for word in phrase.split()) for phrase in FIXED_PHRASES)
        for text in changed
    )


def test_custom_phrases_are_scored_in_a_single_python_udf_pass(
    spark, sample_dir, sample, capsys
):
    result = sentiment.score_reviews_phrases(spark, sample_dir)
    result.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    rows = result.collect()
    baseline = {
        row["id"]: (row["sentiment_compound"], row["sentiment_label"])
        for row in sample.rows("score_reviews")
    }
    assert {row.id: (row.word_compound, row.word_label) for row in rows} == baseline
    changed = [
        row.phrases for row in rows if row.word_compound != row.sentiment_compound
    ]
    assert all(changed) and any(
        set(phrases) - set(FIXED_PHRASES) for phrases in changed
    )
