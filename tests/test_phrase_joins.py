"""Set phrase matches agree with a brute-force search, and broadcast and joined phrases give the same scores."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from earshot import schemas
from earshot.functions.literals import create_small_df
from earshot.operators import phrase_joins, scoring
from earshot.queries.catalog import discover_queries
from earshot.schemas import SchemaError
from earshot.sources.inputs import Inputs
from tests.support import assert_same_rows, collect_as_map, collect_rows, write_table

COMPARED_QUERIES = ("full_run_phrases", "score_reviews_phrases", "set_phrase_impact")
WORDS = ["a", "of", "kind", "good", "Bad", "but", "not", "é", ":)", "the,"]


class NonBroadcastInputs(Inputs):
    """A folder all of whose lists count as too large to ship."""

    def _ships(self, name, word_list):
        return False


def write_phrase_list(data_dir: Path, rows: list[tuple]) -> str:
    records = [dict(zip(schemas.SET_PHRASES.names, row)) for row in rows]
    write_table(data_dir / "set_phrases.parquet", records, schemas.SET_PHRASES)
    return str(data_dir)


def brute_force_phrase_matches(text, phrases):
    """Return matched phrases, resolving overlaps by longest match, then earliest position, then sort order."""

    def tokenize(value):
        return [
            word if word == ":)" else word.strip(",") for word in value.lower().split()
        ]

    tokens = tokenize(text or "")
    used_positions = set()
    matches = set()
    tokens_by_phrase = {phrase: tokenize(phrase) for phrase in phrases}
    candidates = [
        (-len(phrase_tokens), start, phrase)
        for phrase, phrase_tokens in tokens_by_phrase.items()
        for start in range(len(tokens))
    ]
    for neg_length, start, phrase in sorted(candidates):
        if tokens[start : start - neg_length] == tokens_by_phrase[
            phrase
        ] and used_positions.isdisjoint(range(start, start - neg_length)):
            used_positions.update(range(start, start - neg_length))
            matches.add(phrase)
    return sorted(matches)


def test_broadcast_and_join_paths_agree_on_overlapping_phrases(
    spark, tmp_path, odd_inputs
):
    rng = random.Random(1)
    phrases = sorted(
        {" ".join(rng.choices(WORDS, k=rng.randint(2, 5))) for _ in range(300)}
        | {"Good", "GOOD"}
    )
    kinds = ["idiom", "booster", "factor"]
    data_dir = write_phrase_list(
        tmp_path,
        [(phrase, rng.choice(kinds), rng.uniform(-2, 2)) for phrase in phrases],
    )
    texts = [
        rng.choice([" ", " \n"]).join(rng.choices(WORDS, k=rng.randrange(25)))
        for _ in range(150)
    ]
    texts += [None, "", " kind", "of ", texts[0], " ".join(rng.choices(WORDS, k=1_000))]
    reviews = create_small_df(spark, enumerate(texts), "id long, review_text string")

    broadcast_phrases = Inputs(spark, data_dir).required_phrases
    phrases_df = NonBroadcastInputs(spark, data_dir).required_phrases
    assert isinstance(phrases_df, DataFrame)
    expected = scoring.compare_phrase_scores(
        reviews, odd_inputs.lexicon, broadcast_phrases
    )
    assert collect_as_map(expected, "id", "phrases") == {
        i: brute_force_phrase_matches(text, broadcast_phrases)
        for i, text in enumerate(texts)
    }
    assert_same_rows(
        scoring.compare_phrase_scores(
            reviews, NonBroadcastInputs(spark, odd_inputs.path).lexicon, phrases_df
        ),
        expected,
    )


def test_query_results_are_unchanged_with_joined_phrases(spark, data_root, monkeypatch):
    data_dir = str(data_root / "sf0.001")

    def run_queries():
        with ThreadPoolExecutor(len(COMPARED_QUERIES)) as pool:
            return list(
                pool.map(
                    lambda name: collect_rows(
                        discover_queries()[name](spark, data_dir)
                    ),
                    COMPARED_QUERIES,
                )
            )

    broadcast_results = run_queries()
    monkeypatch.setattr(Inputs, "_ships", lambda _, name, table: name != "set_phrases")
    monkeypatch.setattr(phrase_joins, "fits_broadcast", lambda table: False)
    assert isinstance(Inputs(spark, data_dir).set_phrases, DataFrame)
    for actual, expected in zip(run_queries(), broadcast_results):
        assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("faulty", "complaint"),
    [
        (("so so", "saying", 1.0), "a kind among"),
        (("\t ", "idiom", 1.0), "needs a word"),
        (("top notch", "factor", 2.0), "must be unique"),
        (("so so", "idiom", None), "every row needs a value"),
    ],
)
def test_joined_phrase_list_is_validated(spark, tmp_path, faulty, complaint):
    data_dir = write_phrase_list(tmp_path, [("top notch", "idiom", 3.0), faulty])
    with pytest.raises(SchemaError, match=complaint):
        NonBroadcastInputs(spark, data_dir).required_phrases.count()


def test_text_lexicon_has_same_entries_with_or_without_broadcast(spark, tmp_path):
    (tmp_path / "lexicon.txt").write_text(
        "Fine\t0.5\nfine\t0.8\nFINE\t2.0\nvery\t1.0\n:)\t2.0\n", encoding="utf-8"
    )
    actual = {
        token: (kind, weight)
        for token, kind, weight in NonBroadcastInputs(
            spark, str(tmp_path)
        ).lexicon.collect()
    }
    assert actual == Inputs(spark, str(tmp_path)).lexicon
