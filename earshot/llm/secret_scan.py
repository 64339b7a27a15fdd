"""Secret detection and redaction using a single deterministic finite automaton (DFA) for all rules.

The DFA scans every byte once in reverse and marks where a match of any rule starts. Only the matches are then scanned
forwards to find their ends, so the cost of a scan does not grow with the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.arrays import evaluate_once
from earshot.llm.automaton import BOUNDARY, compile_patterns
from earshot.llm.batches import slice_batches, concat_bytes, to_list_array
from earshot.llm.spans import redact_spans


class Rule(NamedTuple):
    """A secret pattern: the prefix ``lead`` followed by at least ``min_body`` repetitions of ``body``."""

    kind: str
    lead: str
    body: str
    min_body: int = 1

    @property
    def pattern(self) -> str:
        return f"(?:{self.lead})(?:{self.body}){{{self.min_body},}}"


CORE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "[A-Za-z0-9+/_.=-]",
        12,
    ),
    Rule("access", "AKIA", "[A-Z0-9]", 14),
    Rule("hex", "[0-9a-f]{15}", "[0-9a-f]"),
)

# Documented formats of common tokens and key files.
FORMAT_RULES = (
    Rule("github", "gh[pousr]_", "[A-Za-z0-9]", 36),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 20),
    Rule("stripe", "[rs]k_live_", "[A-Za-z0-9]", 24),
    Rule("google", "AIza", "[A-Za-z0-9_-]", 35),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]", 16),
    Rule(
        "private_key",
        "-----BEGIN ([A-Z]+ )?PRIVATE KEY-----",
        r"[A-Za-z0-9+/=\r\n]",
        32,
    ),
)

RULES = CORE_RULES + FORMAT_RULES


def detect_secret_spans(text: Column | str, rules: Sequence[Rule] = RULES) -> Column:
    """Return the secrets in ``text`` as an array of ``kind``, ``start`` and ``end`` structs.

    Spans are sorted by start, then by rule order. Offsets are zero-based code points with an exclusive end. Matches
    of the same rule are leftmost-longest and non-overlapping; matches of different rules may overlap. Null or empty
    text yields no spans, and long text is never truncated.
    """
    scanner = _Scanner(rules)

    @F.arrow_udf("array<struct<kind string, start long, end long>>")
    def scan_secrets(texts: pa.Array) -> pa.Array:
        batches = slice_batches(pa.table({"text": texts}).to_batches())
        return pa.concat_arrays([scanner.spans(batch["text"]) for batch in batches])

    return scan_secrets(text)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``spans`` column with the result of ``detect_secret_spans``, replacing any existing column of that name.

    Duplicate rows are each scanned and preserved, and empty input gives empty output.
    """
    return docs.withColumn("spans", evaluate_once(detect_secret_spans("text", rules)))


def redact_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Replace each secret in ``text`` with its kind, such as ``[ACCESS]``, preserving all rows and columns."""
    return redact_spans(docs, detect_secret_spans("text", rules))


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        candidate_patterns = [f"(?:{rule.lead})(?:{rule.body})+" for rule in rules]
        strict_patterns = [rule.pattern for rule in rules]
        self._kinds = [rule.kind for rule in rules]
        self._starts = compile_patterns(candidate_patterns, find_starts=True)
        end_dfa = compile_patterns(candidate_patterns + strict_patterns)
        self._ends = (
            end_dfa.classes,
            end_dfa.transitions.tolist(),
            end_dfa.accepts.tolist(),
            end_dfa.prospects().tolist(),
        )

    def spans(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = concat_bytes(texts, BOUNDARY)
        start, rule_idx, end = (
            np.array(sorted(self._matches(data.tobytes())), np.int64).reshape(-1, 3).T
        )
        text_idx = np.searchsorted(offsets, start, side="right") - 1
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        base, start, end = (
            pos - np.searchsorted(continuations, pos)
            for pos in (offsets[text_idx], start, end)
        )
        fields = {
            "kind": pa.array(self._kinds, pa.string()).take(rule_idx),
            "start": start - base,
            "end": end - base,
        }
        return to_list_array(
            pa.record_batch(fields).to_struct_array(),
            np.bincount(text_idx, minlength=len(texts)),
        )

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield the start byte offset, rule index and end byte offset of each valid match."""
        states = self._starts.states_after(data[::-1])[::-1]
        candidate_starts = np.flatnonzero((self._starts.accepts != 0)[states])
        rule_masks = self._starts.accepts[states[candidate_starts]]
        for rule_idx in range(len(self._kinds)):
            starts = candidate_starts[rule_masks >> rule_idx & 1 == 1]
            i = 0
            while i < len(starts):
                end, is_valid = self._longest(data, int(starts[i]), rule_idx)
                if is_valid:
                    yield starts[i], rule_idx, end
                i = starts.searchsorted(end)

    def _longest(self, data: bytes, start: int, rule_idx: int) -> tuple[int, bool]:
        classes, transitions, accepts, reachable = self._ends
        rule_bit = 1 << rule_idx
        state = 0
        position = start
        end = start
        accept_mask = 0
        while reachable[state] & rule_bit:
            if accepts[state] & rule_bit:
                end, accept_mask = position, accepts[state]
            state = transitions[state][classes[data[position]]]
            position += 1
        return end, bool(accept_mask >> len(self._kinds) & rule_bit)
