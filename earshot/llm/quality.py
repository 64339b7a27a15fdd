"""Heuristic quality rules as a short-circuit cascade, with built-in functions only.

A document leaves the cascade at the first rule that rejects it, and what later rules would measure is never
computed; only its words are extracted beforehand, once for all rules. Each rule is timed and tried on a sample, and
the one with the most rejections per second goes first. The order changes the work, and never which documents are kept.
"""

from __future__ import annotations

import timeit
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.arrays import evaluate_once
from earshot.functions.literals import sql_string
from earshot.llm.columns import sql_let, unwrap_rows, wrap_rows
from earshot.sources.scratch import written

SAMPLE_ROWS = 2_000
REPEAT_WINDOW = 3
MAX_LOOKUP_REPEATS = 48

# A rule's cost is the best of this many timings, of which the first also compiles it. Smaller costs are noise.
TIMING_RUNS = 2
MIN_SECONDS = 0.01

_SPACE = r"\x20\x09-\x0D"
_WORD = sql_string(f"[^{_SPACE}]+")
_WORDS = f"regexp_extract_all(text, {_WORD}, 0)"
_LINES = f"filter(split(text, '\\n'), line -> line RLIKE {_WORD})"


def _matches(pattern: str) -> str:
    return f"regexp_count(text, {sql_string(pattern)})"


def _repeated_words_sql() -> str:
    """SQL for the words inside windows that occur more than once, windows being compared by 64-bit hashes.

    A few repeated windows are looked up. For many that would take quadratic time, so windows are sorted instead.
    """
    window = ", ".join(f"words[at + {step}]" for step in range(REPEAT_WINDOW))
    looked_up = "filter(sequence(0, size(hashes) - 1), at -> array_contains(repeats, hashes[at]))"
    sorted_out = sql_let(
        "sort_array(filter(pairs, (pair, n) -> pair.hash IN (get(pairs, n - 1).hash, get(pairs, n + 1).hash)).at)",
        pairs="sort_array(transform(hashes, (hash, at) -> struct(hash AS hash, at AS at)))",
    )
    fresh_words = (
        f"transform(starts, (at, n) -> least(get(starts, n + 1) - at, {REPEAT_WINDOW}))"
    )
    return sql_let(
        f"aggregate({fresh_words}, 0, (total, fresh) -> total + fresh)",
        hashes=f"transform(slice(words, {REPEAT_WINDOW}, size(words)), (last, at) -> xxhash64({window}))",
        ordered="sort_array(hashes)",
        repeats="array_distinct(filter(ordered, (hash, n) -> hash = get(ordered, n + 1)))",
        starts=f"""CASE WHEN size(repeats) = 0 THEN array()
                        WHEN size(repeats) <= {MAX_LOOKUP_REPEATS} THEN {looked_up} ELSE {sorted_out} END""",
    )


# What a rule can ask about a text and its words, in SQL. Words end at ASCII white space; only lines with one count.
METRICS = {
    "n_words": "size(words)",
    "word_chars": "length(array_join(words, ''))",
    "n_symbols": _matches("[#*$%&|<>]"),
    "n_dup_lines": sql_let("size(lines) - size(array_distinct(lines))", lines=_LINES),
    "n_repeat_words": _repeated_words_sql(),
    "n_lines": f"size({_LINES})",
    "n_capitals": _matches(r"\p{Lu}"),
    "n_letterless_words": _matches(
        rf"(?:^|[{_SPACE}])[^{_SPACE}\p{{L}}]++(?![^{_SPACE}])"
    ),
}


class Rule(NamedTuple):
    """``rejects`` is a SQL condition, in which the name of one of the ``MEASURES`` in braces stands for it."""

    name: str
    rejects: str


BASE_RULES = (
    Rule("too_short", "{n_words} < 50"),
    Rule("repeated_phrases", "100 * {n_repeat_words} > 50 * {n_words}"),
)

# After the filters of Rae et al., "Scaling Language Models" (2021), as far as they hold in any spaced language.
RULES = (
    *BASE_RULES,
    Rule("symbols", "100 * {n_symbols} > 10 * {n_words}"),
    Rule(
        "word_length", "{word_chars} < 3 * {n_words} OR {word_chars} > 12 * {n_words}"
    ),
    Rule(
        "repeated_lines", "{n_dup_lines} > 1 AND 100 * {n_dup_lines} > 40 * {n_lines}"
    ),
    Rule("shouting", "100 * {n_capitals} > 40 * {word_chars}"),
    Rule("few_letters", "100 * {n_letterless_words} > 20 * {n_words}"),
)


class CascadeStep(NamedTuple):
    """A rule in its place, with its cost on the sample and the share it rejects of the rows that reach it."""

    rule: Rule
    seconds: float
    rejection: float


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[CascadeStep]:
    """Order ``rules`` by trying them on about ``sample_rows`` documents. Measures in ``report`` cost nothing extra."""
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = written(
        _with_metrics(docs.select("text").sample(share, seed=1), report).drop("row")
    )
    verdicts = [rejection(rule, report) for rule in rules]
    outcomes = sample.groupBy(F.array(*map(F.expr, verdicts))).count().collect()

    def seconds(condition: str) -> float:
        tried = [f"count_if({condition})", "max(octet_length(text) + size(words))"]
        return min(
            timeit.repeat(
                lambda: sample.selectExpr(*tried).collect(),
                repeat=TIMING_RUNS,
                number=1,
            )
        )

    reading = seconds("true")
    costs = [max(seconds(verdict) - reading, MIN_SECONDS) for verdict in verdicts]
    return order_rules(rules, costs, outcomes)


def order_rules(
    rules: Sequence[Rule],
    costs: Sequence[float],
    outcomes: Sequence[tuple[Sequence[bool], int]],
) -> list[CascadeStep]:
    """Take the rule with the most rejections per cost among the rows still left, again and again.

    ``outcomes`` counts the sampled rows by which rules reject them. Ties go to the cheaper, then the earlier rule.
    """
    steps, waiting = [], list(range(len(rules)))
    while waiting:
        rejected = {
            at: sum(rows for verdicts, rows in outcomes if verdicts[at])
            for at in waiting
        }
        _, _, best = min((-rejected[at] / costs[at], costs[at], at) for at in waiting)
        steps.append(
            CascadeStep(
                rules[best],
                costs[best],
                rejected[best] / max(sum(rows for _, rows in outcomes), 1),
            )
        )
        waiting.remove(best)
        outcomes = [
            (verdicts, rows) for verdicts, rows in outcomes if not verdicts[best]
        ]
    return steps


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Every row of ``docs`` with the measures in ``report``, ``rejected_by`` (the first rule that does) and ``kept``.

    A null text is measured as an empty one, all zeros. Long texts are measured whole, and repeated rows each on
    their own. An empty table stays empty. The added columns replace any of the same name.
    """
    verdicts = [
        f"if({rejection(rule, report)}, {sql_string(rule.name)}, NULL)"
        for rule in rules
    ]
    first = F.expr(f"coalesce({', '.join([*verdicts, 'string(NULL)'])})")
    judged = (
        _with_metrics(docs, report)
        .withColumn("rejected_by", evaluate_once(first))
        .withColumn("kept", F.isnull("rejected_by"))
    )
    return unwrap_rows(judged, *report, "rejected_by", "kept")


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, report: Sequence[str] = ()
) -> DataFrame:
    """``apply_cascade`` in the order that ``plan_cascade`` finds for these documents.

    The order rests on timings. If several rules reject a document, ``rejected_by`` can differ from run to run.
    """
    return apply_cascade(
        docs, [step.rule for step in plan_cascade(docs, rules, report)], report
    )


def rejection(rule: Rule, report: Sequence[str] = ()) -> str:
    """SQL for whether ``rule`` rejects ``text``, beside which stand its ``words`` and the measures in ``report``."""
    measures = {
        name: name if name in report else f"bigint({sql})"
        for name, sql in METRICS.items()
    }
    return f"coalesce({rule.rejects.format(**measures)}, false)"


def _with_metrics(docs: DataFrame, report: Sequence[str]) -> DataFrame:
    rows = wrap_rows(docs, F.expr("coalesce(string(text), '') AS text")).withColumn(
        "words", F.expr(_WORDS)
    )
    return rows.selectExpr(
        "*", *[f"bigint({METRICS[name]}) AS {name}" for name in report]
    )
