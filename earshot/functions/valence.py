"""Compute the valence of each opinion word in a text, using the VADER rules of Hutto and Gilbert (ICWSM 2014).

Every token needs a lexicon lookup and access to its neighbours. Spark's array functions have no hash
lookup, and tokens exploded for a join would have to be shuffled back to their reviews, so this step runs
as a vectorised Arrow UDF over whole batches.
"""

from __future__ import annotations

import json
import string
import sys
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors need only NumPy and PyArrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each token to (kind, weight). A 'word' has the valence ``weight``. The other kinds modify opinion words
# within the next three tokens: a 'booster' adds its weight to their magnitude, a 'factor' multiplies them
# by it, and a 'negation' multiplies them by NEGATION_FACTOR. A 'next_factor' applies only to the next token.
Entry = tuple[str, float]
Lexicon = Mapping[str, Entry]
# Maps each phrase to one entry per word. These override the lexicon entries of its tokens.
Phrases = Mapping[str, Sequence[Entry]]

# Published VADER constants.
ALL_CAPS_INCREMENT = 0.733
NEGATION_FACTOR = -0.74
BOOST_BY_DISTANCE = (1.0, 0.95, 0.9)
BEFORE_BUT, AFTER_BUT = 0.5, 1.5

PLAIN_ENTRY: Entry = ("plain", 0.0)
NEGATION_ENTRY: Entry = ("negation", 0.0)
_KIND_CODES = {
    name: i
    for i, name in enumerate(
        ["plain", "word", "booster", "factor", "next_factor", "negation"]
    )
}


def extract_lexicon_tokens(text_col: str) -> Column:
    """Return a text's tokens, normalised for lexicon lookup.

    Instead of a full lexicon, the functions below accept a column with the ``token``, ``kind`` and ``weight`` of
    just these tokens.
    """

    @F.arrow_udf("array<string>")
    def lexicon_tokens(texts: pa.Array) -> pa.Array:
        tokens = _tokenise(texts)
        offsets = np.append(0, np.cumsum(tokens.counts)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.array(tokens.forms, pa.string()).take(tokens.form)
        )

    return lexicon_tokens(text_col)


def normalise_text_words(text_col: str) -> Column:
    """Return a text's words, normalised for matching against the output of ``normalise_phrase_words``.

    Instead of all phrases, the functions below accept a column with the ``phrase`` and JSON-encoded ``entries`` of
    just the phrases that match a contiguous sequence of these words.
    """

    @F.arrow_udf("array<string>")
    def text_words(texts: pa.Array) -> pa.Array:
        tokens = _tokenise(texts)
        offsets = np.searchsorted(tokens.words.row, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        stripped = pa.array(map(_strip_punctuation, tokens.forms), pa.string())
        return pa.ListArray.from_arrays(offsets, stripped.take(tokens.words.form))

    return text_words(text_col)


def normalise_phrase_words(phrase: str) -> Column:
    """Split a phrase into the normalised words used to match it."""

    @F.arrow_udf("array<string>")
    def phrase_words(phrases: pa.Array) -> pa.Array:
        return pa.array(map(_split_phrase, phrases.to_pylist()), pa.list_(pa.string()))

    return phrase_words(phrase)


def extract_opinion_words(
    text_col: str, lexicon: Lexicon | Column, phrases: Phrases | Column | None = None
) -> Column:
    """Return a text's opinion words, each with its 1-based token position and its valence."""
    lookup_cols, get_lookups = _resolve_lexicon_inputs(lexicon, phrases)

    @F.arrow_udf("array<struct<position: int, token: string, valence: double>>")
    def opinion_words(texts: pa.Array, *entries: pa.Array) -> pa.Array:
        tokens = _tokenise(texts)
        indices, valence = _compute_valences(tokens, *get_lookups(*entries))
        position = (tokens.place(indices) + 1).astype(np.int32)
        fields = [
            position,
            pa.array(tokens.forms[tokens.form[indices]], pa.string()),
            valence,
        ]
        offsets = np.searchsorted(
            tokens.row[indices], np.arange(len(texts) + 1)
        ).astype(np.int32)
        words = pa.StructArray.from_arrays(fields, ["position", "token", "valence"])
        return pa.ListArray.from_arrays(offsets, words)

    return opinion_words(text_col, *lookup_cols)


def valence_sums(
    text_col: str, lexicon: Lexicon | Column, phrases: Phrases | Column | None = None
) -> Column:
    """Return a text's total valence, total positive and negative word weights, and neutral token count.

    A word's weight is its absolute valence plus one. All four sums are scaled by 1e9 and rounded, so that
    opposing valences cancel exactly.
    """
    lookup_cols, get_lookups = _resolve_lexicon_inputs(lexicon, phrases)

    @F.arrow_udf(
        "struct<_valence: double, _positive: double, _negative: double, _neutral: double>"
    )
    def valence_sums(texts: pa.Array, *entries: pa.Array) -> pa.Array:
        tokens = _tokenise(texts)
        indices, valence = _compute_valences(tokens, *get_lookups(*entries))
        terms = [
            valence,
            (valence > 0) * (valence + 1),
            (valence < 0) * (1 - valence),
            valence != 0,
        ]
        total, positive, negative, non_neutral = (
            np.bincount(tokens.row[indices], term, len(texts)) for term in terms
        )
        sums = [
            np.rint(part * 1e9)
            for part in (total, positive, negative, tokens.counts - non_neutral)
        ]
        return pa.StructArray.from_arrays(
            sums, ["_valence", "_positive", "_negative", "_neutral"]
        )

    return valence_sums(text_col, *lookup_cols)


def find_phrases(text_col: str, phrases: Phrases | Column) -> Column:
    """Return the distinct phrases that are scored in a text, in sorted order."""
    lookup_cols, get_lookups = _resolve_lexicon_inputs({}, phrases)

    @F.arrow_udf("array<string>")
    def matched_phrases(texts: pa.Array, *entries: pa.Array) -> pa.Array:
        tokens = _tokenise(texts)
        matches = [set() for _ in range(len(texts))]
        _, trie = get_lookups(*entries)
        for phrase, starts in trie.starts(tokens).items():
            for row in tokens.words.row[starts]:
                matches[row].add(phrase)
        return pa.array(map(sorted, matches), pa.list_(pa.string()))

    return matched_phrases(text_col, *lookup_cols)


def _resolve_lexicon_inputs(
    lexicon: Lexicon | Column, phrases: Phrases | Column | None
) -> tuple[list[Column], Callable]:
    """Return the inputs that are columns, and a function that maps a batch of them to a lexicon and phrase trie."""
    static_lexicon = None if isinstance(lexicon, Column) else lexicon
    static_trie = None if isinstance(phrases, Column) else _PhraseTrie(phrases or {})

    def get_lookups(*entries: pa.Array) -> tuple[Lexicon, _PhraseTrie]:
        batch_lexicon = (
            _parse_joined_lexicon(entries[0])
            if static_lexicon is None
            else static_lexicon
        )
        return batch_lexicon, static_trie or _PhraseTrie(
            _parse_joined_phrases(entries[-1])
        )

    return [arg for arg in (lexicon, phrases) if isinstance(arg, Column)], get_lookups


def _parse_joined_lexicon(entries: pa.Array) -> Lexicon:
    tokens, kinds, weights = (
        field.to_numpy(zero_copy_only=False) for field in entries.flatten().flatten()
    )
    return dict(zip(tokens, zip(kinds, weights)))


def _parse_joined_phrases(rows: pa.Array) -> Phrases:
    json_by_phrase = dict(
        zip(*(rows.flatten().field(name).to_pylist() for name in ("phrase", "entries")))
    )
    return {phrase: json.loads(entries) for phrase, entries in json_by_phrase.items()}


class _Words(NamedTuple):
    """All words in a batch of texts, including the single characters that do not count as tokens."""

    form: np.ndarray
    row: np.ndarray
    is_token: np.ndarray


class _Tokens(NamedTuple):
    """The tokens of a batch of texts, stored as flat arrays."""

    forms: np.ndarray  # lowercased vocabulary of the batch
    form: np.ndarray  # per token: index into the vocabulary
    row: np.ndarray  # per token: row index of its text
    shouts: (
        np.ndarray
    )  # per token: whether it is all caps in a text where some tokens are not
    counts: np.ndarray  # per text: token count
    words: _Words

    def place(self, indices: np.ndarray) -> np.ndarray:
        """Convert batch-level token ``indices`` to 0-based positions within their texts."""
        return indices - (np.cumsum(self.counts) - self.counts)[self.row[indices]]


def _split_at_white_space(texts: pa.Array) -> pa.Array:
    """Split on whitespace, using a regex if U+001C to U+001F occur, as Arrow's fast splitter also splits on those."""
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    if (data >> 2 == 0x1C >> 2).any():
        return pc.split_pattern_regex(texts, r"[\t-\r\x85\p{Z}]+")
    return pc.utf8_split_whitespace(texts)


def _tokenise(texts: pa.Array) -> _Tokens:
    """Split on whitespace, drop single characters, and strip surrounding punctuation except from emoticons."""
    split = _split_at_white_space(texts)
    encoded = split.flatten().dictionary_encode()
    stripped = pc.utf8_trim(encoded.dictionary, string.punctuation)
    forms = pc.if_else(
        pc.greater_equal(pc.utf8_length(stripped), 3), stripped, encoded.dictionary
    )

    form = encoded.indices.to_numpy()
    words = _Words(
        form,
        pc.list_parent_indices(split).to_numpy(),
        (pc.utf8_length(forms).to_numpy() > 1)[form],
    )
    form = form[words.is_token]
    row = words.row[words.is_token]
    counts = np.bincount(row, minlength=len(texts))
    is_upper = pc.utf8_is_upper(forms).to_numpy(zero_copy_only=False)[form]
    mixed_case = np.bincount(row[is_upper], minlength=len(texts)) < counts
    lowercased = np.array(
        [word.lower() for word in forms.to_numpy(zero_copy_only=False)], dtype=object
    )
    return _Tokens(lowercased, form, row, is_upper & mixed_case[row], counts, words)


def _strip_punctuation(word: str) -> str:
    return word.strip(string.punctuation) or word


def _split_phrase(phrase: str) -> list[str]:
    return [_strip_punctuation(word) for word in phrase.split()]


class _PhraseTrie:
    """Word-level phrase trie. All paths are traversed at once, so batch cost does not scale with the phrase count."""

    def __init__(self, phrases: Phrases):
        self.phrases = phrases
        self._codes: dict[str, int] = {}
        # If several phrases normalise to the same words, the node keeps the first in sort order.
        self._phrase_at: dict[int, str] = {}
        # Each edge key packs a node ID and a word code into one integer. The root is node 0.
        edges: dict[int, int] = {}
        for phrase in sorted(phrases):
            node = 0
            for word in _split_phrase(phrase):
                node = edges.setdefault(
                    node << 32 | self._codes.setdefault(word, len(self._codes)),
                    len(edges) + 1,
                )
            self._phrase_at.setdefault(node, phrase)
        self._edges, self._targets = (
            np.array(sorted(edges.items()), np.int64).reshape(-1, 2).T.copy()
        )
        self._is_end = np.isin(np.arange(len(edges) + 1), list(self._phrase_at))

    def starts(self, tokens: _Tokens) -> dict[str, np.ndarray]:
        """Return the word indices where each phrase starts. Overlaps resolve to the longest, then earliest, match."""
        covered: set[int] = set()
        starts: dict[str, list[int]] = {}
        for length, indices, nodes in reversed(self._matches(tokens)):
            for start, node in zip(indices.tolist(), nodes.tolist()):
                if covered.isdisjoint(span := range(start, start + length)):
                    covered.update(span)
                    starts.setdefault(self._phrase_at[node], []).append(start)
        return {phrase: np.array(indices) for phrase, indices in starts.items()}

    def _matches(self, tokens: _Tokens) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Return the length, start indices and terminal nodes of the matches for each phrase length, shortest first."""
        form_codes = np.array(
            [self._codes.get(_strip_punctuation(form), -1) for form in tokens.forms],
            np.int64,
        )
        code = np.append(form_codes[tokens.words.form], -1)
        row = np.append(tokens.words.row, -1)
        starts, matches = np.flatnonzero(code >= 0), []
        node = np.zeros_like(starts)
        while len(starts):
            ends = starts + len(matches)
            edge = node << 32 | code[ends]
            edge_idx = self._edges.searchsorted(edge) % len(self._edges)
            is_prefix = (self._edges[edge_idx] == edge) & (row[ends] == row[starts])
            starts = starts[is_prefix]
            node = self._targets[edge_idx[is_prefix]]
            matches.append(
                (len(matches) + 1, starts[self._is_end[node]], node[self._is_end[node]])
            )
        return matches


def _lookup_entries(
    tokens: _Tokens, lexicon: Lexicon, trie: _PhraseTrie
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's kind and weight, and whether it is part of a phrase."""
    entries = [
        lexicon.get(word) or (NEGATION_ENTRY if "n't" in word else PLAIN_ENTRY)
        for word in tokens.forms
    ]
    kind = np.array([_KIND_CODES.get(name, 0) for name, _ in entries], dtype=np.int8)[
        tokens.form
    ]
    weight = np.array([value for _, value in entries], dtype=float)[tokens.form]
    in_phrase = np.zeros(len(kind), bool)
    if trie.phrases:
        word_to_token = np.cumsum(tokens.words.is_token) - 1
        for phrase, starts in trie.starts(tokens).items():
            for offset, (name, value) in enumerate(trie.phrases[phrase]):
                indices = word_to_token[starts + offset][
                    tokens.words.is_token[starts + offset]
                ]
                kind[indices], weight[indices], in_phrase[indices] = (
                    _KIND_CODES[name],
                    value,
                    True,
                )
    return kind, weight, in_phrase


def _compute_valences(
    tokens: _Tokens, lexicon: Lexicon, trie: _PhraseTrie
) -> tuple[np.ndarray, np.ndarray]:
    """Return the opinion words' token indices and their valences after the all-caps, modifier and "but" rules."""
    kind, weight, in_phrase = _lookup_entries(tokens, lexicon, trie)
    indices = np.flatnonzero(kind == _KIND_CODES["word"])
    valence = (
        weight[indices]
        + np.sign(weight[indices]) * ALL_CAPS_INCREMENT * tokens.shouts[indices]
    )

    position = tokens.place(indices)
    for distance, decay in enumerate(BOOST_BY_DISTANCE, 1):
        prev_idx = np.maximum(indices - distance, 0)
        modifier = np.where(position >= distance, kind[prev_idx], _KIND_CODES["plain"])
        boost = (
            weight[prev_idx] + ALL_CAPS_INCREMENT * tokens.shouts[prev_idx]
        ) * decay
        is_factor = (modifier == _KIND_CODES["factor"]) | (
            modifier == _KIND_CODES["next_factor"]
        ) & (distance == 1)
        valence = np.select(
            [
                modifier == _KIND_CODES["booster"],
                is_factor,
                modifier == _KIND_CODES["negation"],
            ],
            [
                valence + np.where(valence < 0, -boost, boost),
                valence * weight[prev_idx],
                valence * NEGATION_FACTOR,
            ],
            valence,
        )

    but_indices = np.flatnonzero((tokens.forms == "but")[tokens.form] & ~in_phrase)
    rows_with_but, first_idx = np.unique(tokens.row[but_indices], return_index=True)
    first_but = np.full(len(tokens.counts), np.nan)
    first_but[rows_with_but] = but_indices[first_idx]
    pivot = first_but[tokens.row[indices]]
    return indices, valence * np.select(
        [indices < pivot, indices > pivot], [BEFORE_BUT, AFTER_BUT], 1.0
    )
