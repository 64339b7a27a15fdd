"""Compute VADER sentiment scores from word valences (Hutto and Gilbert, ICWSM 2014)."""

from __future__ import annotations

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from earshot.functions.valence import (
    NEGATION_ENTRY,
    PLAIN_ENTRY,
    Entry,
    Lexicon,
    Phrases,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Published VADER constants.
BOOSTER_INCREMENT = 0.293
PER_EXCLAMATION, MAX_EXCLAMATIONS = 0.292, 4
PER_QUESTION, MANY_QUESTIONS = 0.18, 0.96
NORMALISATION = 15

# Common English modifiers, for lexicons that contain only opinion words.
INTENSIFIERS = """absolutely amazingly awfully completely considerably decidedly deeply enormously entirely especially
    exceptionally extremely fully greatly highly hugely incredibly intensely more most particularly purely quite really
    remarkably so substantially thoroughly totally tremendously unbelievably unusually utterly very"""
DAMPENERS = "almost barely hardly kinda less little marginally occasionally partly scarcely slightly somewhat sorta"
NEGATIONS = """aint arent cannot cant couldnt despite didnt doesnt dont hadnt hasnt havent isnt neither never none nope
    nor not nothing nowhere rarely seldom shouldnt wasnt werent without wont wouldnt"""
MODIFIERS: Lexicon = {
    **dict.fromkeys(INTENSIFIERS.split(), ("booster", BOOSTER_INCREMENT)),
    **dict.fromkeys(DAMPENERS.split(), ("booster", -BOOSTER_INCREMENT)),
    **dict.fromkeys(NEGATIONS.split(), NEGATION_ENTRY),
}

# VADER special-case phrases, each mapped to entries that override its tokens' lexicon entries.
FIXED_PHRASES: Phrases = {
    # Idioms, whose sentiment differs from that of their individual words.
    "bad ass": [("word", 1.5), PLAIN_ENTRY],
    "cut the mustard": [("word", 2.0), PLAIN_ENTRY, PLAIN_ENTRY],
    "hand to mouth": [("word", -2.0), PLAIN_ENTRY, PLAIN_ENTRY],
    "kiss of death": [("word", -1.5), PLAIN_ENTRY, PLAIN_ENTRY],
    "the bomb": [PLAIN_ENTRY, ("word", 3.0)],
    "the shit": [PLAIN_ENTRY, ("word", 3.0)],
    "to die for": [("word", 3.0), PLAIN_ENTRY, PLAIN_ENTRY],
    "yeah right": [("word", -2.0), PLAIN_ENTRY],
    # Two-word dampeners.
    "just enough": [PLAIN_ENTRY, ("booster", -BOOSTER_INCREMENT)],
    "kind of": [PLAIN_ENTRY, ("booster", -BOOSTER_INCREMENT)],
    "sort of": [PLAIN_ENTRY, ("booster", -BOOSTER_INCREMENT)],
    # Negation words used for emphasis rather than negation.
    "never so": [("factor", 1.25), ("booster", BOOSTER_INCREMENT)],
    "never this": [("factor", 1.25), PLAIN_ENTRY],
    "without doubt": [PLAIN_ENTRY, PLAIN_ENTRY],
    # 'least' is a negation, except in 'at least' and 'very least'.
    "at least": [PLAIN_ENTRY, PLAIN_ENTRY],
    "very least": [PLAIN_ENTRY, PLAIN_ENTRY],
    "least": [NEGATION_ENTRY],
}

# Maps each supported phrase kind to the token kind it is scored as.
PHRASE_KINDS = {"idiom": "word", "booster": "booster", "factor": "next_factor"}


def build_phrase_entries(phrase: str, kind: str, weight: float) -> list[Entry]:
    """Build the lexicon entries for a phrase that is scored as a unit; ``kind`` is a key of ``PHRASE_KINDS``.

    An idiom's weight goes on its first token, so that preceding modifiers apply to it. A modifier's goes on its last.
    """
    words = phrase.split()
    token_indices = [i for i, word in enumerate(words) if len(word) > 1]
    weighted_indices = token_indices[:1] if kind == "idiom" else token_indices[-1:]
    return [
        (PHRASE_KINDS[kind], weight) if i in weighted_indices else PLAIN_ENTRY
        for i in range(len(words))
    ]


def parse_phrase_row() -> Column:
    """Parse the phrase, kind and weight columns into a struct of the lower-cased ``phrase`` and JSON ``entries``."""

    @F.arrow_udf("struct<phrase: string, entries: string>")
    def parse_phrases(
        phrases: pa.Array, kinds: pa.Array, weights: pa.Array
    ) -> pa.Array:
        rows = list(zip(phrases.to_pylist(), kinds.to_pylist(), weights.to_pylist()))
        fields = [row[0].lower() for row in rows], [
            json.dumps(build_phrase_entries(*row)) for row in rows
        ]
        return pa.StructArray.from_arrays(
            [pa.array(field, pa.string()) for field in fields], ["phrase", "entries"]
        )

    return parse_phrases("phrase", "kind", "weight")


def punctuation_emphasis(text_col: str) -> Column:
    """Compute the emphasis added by exclamation and question marks, scaled by 1e9."""
    exclamation_count, question_count = (
        f"(octet_length({text_col}) - octet_length(replace({text_col}, '{mark}')))"
        for mark in "!?"
    )
    return F.expr(f"""rint(1e9 * (
                if(contains({text_col}, '!'), least({exclamation_count}, {MAX_EXCLAMATIONS}) * {PER_EXCLAMATION}D, 0D)
                + CASE WHEN NOT contains({text_col}, '?') THEN 0D
                       WHEN {question_count} > 3 THEN {MANY_QUESTIONS}D
                       WHEN {question_count} > 1 THEN {question_count} * {PER_QUESTION}D
                       ELSE 0D END))""")


def compound_score() -> Column:
    """Compute the compound score, from -1 to 1, using the ``valence_sums`` fields and the ``_emphasis`` column."""
    raw_score = "((_valence + signum(_valence) * _emphasis) / 1e9)"
    return F.expr(
        f"round({raw_score} / sqrt({raw_score} * {raw_score} + {NORMALISATION}), 4)"
    )


def polarity_proportions() -> dict[str, Column]:
    """Compute the positive, negative and neutral proportions from the ``valence_sums`` fields and ``_emphasis``."""
    weights = {
        "sentiment_pos": "_positive + if(_positive > _negative, _emphasis, 0D)",
        "sentiment_neg": "_negative + if(_negative > _positive, _emphasis, 0D)",
        "sentiment_neu": "_neutral",
    }
    total = f"greatest({' + '.join(weights.values())}, 1D)"
    return {
        name: F.expr(f"floor(({weight}) * 1e3 / {total} + 0.5D) / 1e3")
        for name, weight in weights.items()
    }
