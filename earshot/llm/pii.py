"""Personal data in documents, with built-in functions only.

A regular expression proposes spans, a validator such as the Luhn or mod-97 checksum confirms them, and the words
around a span raise or lower its score.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.literals import sql_string
from earshot.llm import secret_scan
from earshot.llm.columns import sql_let, sql_prefix_scan
from earshot.llm.spans import redact_spans

CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2
MIN_SCORE = 0.5

# Words that announce a number which identifies a thing rather than a person.
NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "sku",
    "isbn",
    "version",
    "build",
    "tracking",
)


@dataclass(frozen=True)
class Recogniser:
    """How to find one ``kind`` of data.

    ``pattern`` is a Java regular expression. It is tried only on texts that match the cheaper ``trigger``.
    A ``match`` that fails the SQL condition ``valid`` is dropped; the others start from ``score``, which
    ``context`` words raise.
    """

    kind: str
    pattern: str
    score: float
    context: Sequence[str]
    valid: str = "true"
    trigger: str = "[0-9]"


def passes_luhn(digits: str) -> str:
    """SQL for whether a string of digits has a right Luhn check digit."""
    term = "if(place % 2 = 0, int(digit), 2 * int(digit) - if(digit > '4', 9, 0))"
    terms = f"transform(split(reverse({digits}), ''), (digit, place) -> {term})"
    return f"aggregate({terms}, 0, (total, term) -> total + term) % 10 = 0"


def passes_mod_97(account: str) -> str:
    """SQL for whether an IBAN without spaces leaves 1 modulo 97, its first four characters moved to the end."""
    appended = "rest * if(symbol >= 'A', 100, 10) + int(conv(symbol, 36, 10))"
    symbols = f"split(substr({account}, 5) || left({account}, 4), '')"
    return f"aggregate({symbols}, 0, (rest, symbol) -> ({appended}) % 97) = 1"


_DIGITS = "regexp_replace(match, '[^0-9]', '')"
_IS_IP_ADDRESS = "forall(split(match, '[.]'), part -> try_cast(part AS int) <= 255)"
_IS_CARD = f"length({_DIGITS}) IN (14, 15, 16, 17, 18, 19) AND {passes_luhn(_DIGITS)}"
_IS_PHONE = f"length({_DIGITS}) IN (10, 11, 12, 13, 14, 15)"
_IS_IBAN = passes_mod_97("replace(match, ' ')")
_IS_ISSUED_SSN = "match NOT RLIKE '^(000|666|9)|-00-|-0000'"

# The length of an IBAN in the European countries that use one.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    31: "MT",
}
_IBAN = "|".join(
    f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}"
    for size, codes in _IBAN_COUNTRIES.items()
)
_PHONE_CONTEXT_WORDS = ("phone", "telephone", "tel", "mobile", "cell", "call", "fax")

# Repeats are possessive and start only where a run starts. They match what the plain patterns would, but in
# linear time and without Java's recursion, however long a run is. No context can push these below MIN_SCORE.
CORE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact"),
        trigger="@",
    ),
    Recogniser(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        ("ip", "host", "client"),
        _IS_IP_ADDRESS,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        ("card", "credit", "debit", "visa", "payment"),
        _IS_CARD,
    ),
    Recogniser(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.75, _PHONE_CONTEXT_WORDS, _IS_PHONE
    ),
)

# Those that start below MIN_SCORE count only beside one of their context words.
EXTENDED_RECOGNISERS = (
    Recogniser(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])\b(?:{_IBAN})\b",
        0.9,
        ("iban", "account", "bank"),
        _IS_IBAN,
    ),
    Recogniser(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        ("ssn", "social security"),
        _IS_ISSUED_SSN,
    ),
    Recogniser(
        "local_phone",
        r"(?=[(0-9])(?<![\w+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)

RECOGNISERS = CORE_RECOGNISERS + EXTENDED_RECOGNISERS

# The rules of the secret scan, to find credentials in the same pass. No context makes one of them harmless.
CREDENTIAL_RECOGNISERS = tuple(
    Recogniser(
        kind=rule.kind,
        trigger=rule.lead,
        pattern=rule.pattern,
        valid="true",
        score=1 + CONTEXT_PENALTY,
        context=(),
    )
    for rule in secret_scan.RULES
)


def detect_pii_spans(
    recognisers: Sequence[Recogniser] = RECOGNISERS, min_score: float = MIN_SCORE
) -> Column:
    """The findings in ``text`` as an array of ``kind``, ``start``, ``end`` and ``score``, by start and then kind.

    Positions count code points from 0, the end exclusive. The matches of one kind are leftmost and do not
    overlap, and one that fails its validator is not tried again in part. A null or empty text has none, and one
    of any length is read whole.
    """
    triggered: dict[str, list[str]] = {}
    for rank, recogniser in enumerate(recognisers):
        triggered.setdefault(recogniser.trigger, []).append(
            _scored_matches_sql(recogniser, rank)
        )
    found = " || ".join(
        f"if(text RLIKE {sql_string(trigger)}, {' || '.join(each)}, array())"
        for trigger, each in triggered.items()
    )
    return F.expr(
        f"""transform(
                sort_array(filter({found}, span -> span.score >= {min_score}D)),
                span -> struct(span.kind AS kind, span.start AS start, span.end AS `end`, span.score AS score))"""
    )


def find_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Every row of ``docs`` with the ``personal_spans`` of its text as ``spans``, replacing a column of that name.

    Repeated rows are each scanned and kept, and an empty table stays empty.
    """
    return docs.withColumn("spans", detect_pii_spans(recognisers, min_score))


def redact_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """The same rows and columns, with each finding in ``text`` replaced by its kind, such as ``[EMAIL]``."""
    return redact_spans(docs, detect_pii_spans(recognisers, min_score))


def _scored_matches_sql(recogniser: Recogniser, rank: int) -> str:
    """SQL for one span per match; its score is null if the validator rejects it.

    No built-in gives the positions of all matches, so they are summed from the lengths of matches and gaps.
    """
    pattern = sql_string(recogniser.pattern)
    spans = sql_let(
        f"""transform(matches, (match, at) -> struct(
                ends[at] - length(match) AS start, {rank} AS rank, ends[at] AS `end`,
                {sql_string(recogniser.kind)} AS kind, if({recogniser.valid}, {_score_sql(recogniser)}, NULL) AS score))""",
        gaps=f"split(text, {pattern})",
        ends=sql_prefix_scan(
            "transform(matches, (match, at) -> length(gaps[at]) + length(match))"
        ),
    )
    return sql_let(
        f"if(size(matches) > 0, {spans}, array())",
        matches=f"regexp_extract_all(text, {pattern}, 0)",
    )


def _score_sql(recogniser: Recogniser) -> str:
    def mentions(words: Sequence[str]) -> str:
        pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, words))})\b"
        return f"int(nearby RLIKE {sql_string(pattern)})" if words else "0"

    supported = mentions(recogniser.context)
    doubted = mentions(NEGATIVE_CONTEXT_WORDS)
    adjusted = f"{recogniser.score} + {CONTEXT_BOOST} * {supported} - {CONTEXT_PENALTY} * {doubted}"
    nearby = f"right(gaps[at], {CONTEXT_CHARS}) || ' ' || left(gaps[at + 1], {CONTEXT_CHARS})"
    return sql_let(f"least(double({adjusted}), 1D)", nearby=nearby)
