"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Patterns may use ASCII literals, character classes, groups, alternation, greedy quantifiers and ``(?i:...)``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe separator between texts.
BOUNDARY = b"\xff"
MAX_PATTERNS = 62
LANE_BYTES = 256

_ANY_BYTE = frozenset(range(0xFF))


class Automaton(NamedTuple):
    """A DFA with start state 0, where the next state is ``transitions[state, classes[byte]]``.

    Bit i of ``accepts[state]`` is set if pattern i matches the input consumed so far.
    """

    classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray

    def states_after(self, data: bytes) -> np.ndarray:
        """Return the state after each byte of ``data``.

        The data is split into lanes that run in lockstep, each speculatively from the start state. A lane whose
        actual entry state differs is then rerun, but only until it converges with its previous run.
        """
        padded = (data + BOUNDARY * (-len(data) % LANE_BYTES)).translate(self.classes)
        symbols = np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T.copy()
        table = self.transitions.ravel()
        n_classes = self.transitions.shape[1]
        states = np.empty(symbols.shape, table.dtype)
        state = entry_states = np.zeros(symbols.shape[1], table.dtype)
        for step, row in enumerate(symbols):
            state = states[step] = table.take(state * n_classes + row)

        while len(lanes := np.flatnonzero(states[-1, :-1] != entry_states[1:]) + 1):
            state = entry_states[lanes] = states[-1, lanes - 1]
            for step, row in enumerate(symbols):
                state = table.take(state * n_classes + row[lanes])
                diverged = state != states[step, lanes]
                lanes, state = lanes[diverged], state[diverged]
                if not len(lanes):
                    break
                states[step, lanes] = state
        return states.T.ravel()[: len(data)]

    def prospects(self) -> np.ndarray:
        """Return, for each state, a bitmask of the patterns accepted there or in any state reachable from it."""
        reachable = self.accepts
        while not np.array_equal(
            updated := reachable
            | np.bitwise_or.reduce(reachable[self.transitions], axis=1),
            reachable,
        ):
            reachable = updated
        return reachable


def compile_patterns(patterns: Sequence[str], find_starts: bool = False) -> Automaton:
    """Compile ``patterns`` into a DFA anchored at the start of the input.

    With ``find_starts``, the DFA reads reversed text instead and accepts wherever a match begins.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"An automaton holds at most {MAX_PATTERNS} patterns.")
    nfa = _Nfa(backwards=find_starts)
    if find_starts:
        nfa.steps[0].append((frozenset(range(256)), 0))
    accept_nodes = []
    for pattern in patterns:
        parsed = syntax.parse(pattern.encode("ascii"))
        if parsed.getwidth()[0] == 0:
            raise ValueError(f"The pattern {pattern!r} matches the empty text.")
        accept_nodes.append(
            nfa.add(parsed, nfa.after(0), bool(parsed.state.flags & re.IGNORECASE))
        )
    return _minimise(_determinise(nfa, accept_nodes))


class _Nfa:
    """A Thompson NFA. Each node has transitions on byte sets (``steps``) and epsilon transitions (``skips``)."""

    def __init__(self, backwards: bool):
        self._backwards = backwards
        self.steps: list[list[tuple[frozenset[int], int]]] = [[]]
        self.skips: list[list[int]] = [[]]

    def after(self, *sources: int) -> int:
        """Add and return a node with an epsilon transition from each of ``sources``."""
        node = len(self.steps)
        self.steps.append([])
        self.skips.append([])
        for source in sources:
            self.skips[source].append(node)
        return node

    def add(self, subpattern: syntax.SubPattern, node: int, ignore_case: bool) -> int:
        """Add a parsed pattern starting at ``node`` and return its end node."""
        for opcode, value in (
            reversed(subpattern.data) if self._backwards else subpattern.data
        ):
            if opcode is syntax.SUBPATTERN:
                _, add_flags, del_flags, inner = value
                node = self.add(
                    inner,
                    node,
                    bool(
                        (ignore_case * re.IGNORECASE | add_flags)
                        & ~del_flags
                        & re.IGNORECASE
                    ),
                )
            elif opcode is syntax.BRANCH:
                node = self.after(
                    *[
                        self.add(branch, self.after(node), ignore_case)
                        for branch in value[1]
                    ]
                )
            elif opcode is syntax.MAX_REPEAT:
                node = self._repeat(*value, node, ignore_case)
            else:
                source, node = node, self.after()
                self.steps[source].append((_byte_set(opcode, value, ignore_case), node))
        return node

    def closure(self, nodes: Sequence[int]) -> frozenset[int]:
        visited, stack = set(), list(nodes)
        while stack:
            if (node := stack.pop()) not in visited:
                visited.add(node)
                stack += self.skips[node]
        return frozenset(visited)

    def _repeat(
        self,
        min_count: int,
        max_count: int,
        body: syntax.SubPattern,
        node: int,
        ignore_case: bool,
    ) -> int:
        for _ in range(min_count):
            node = self.add(body, node, ignore_case)
        if max_count is syntax.MAXREPEAT:
            loop = self.after(node)
            self.skips[self.add(body, loop, ignore_case)].append(loop)
            return self.after(loop)
        exits = [node]
        for _ in range(max_count - min_count):
            exits.append(self.add(body, exits[-1], ignore_case))
        return self.after(*exits)


def _byte_set(opcode: int, value, ignore_case: bool) -> frozenset[int]:
    items = value if opcode is syntax.IN else [(opcode, value)]
    literals, negated = b"", False
    for item_opcode, operand in items:
        negated |= item_opcode in (syntax.NEGATE, syntax.NOT_LITERAL)
        if item_opcode is syntax.RANGE:
            literals += bytes(range(operand[0], operand[1] + 1))
        elif item_opcode in (syntax.LITERAL, syntax.NOT_LITERAL):
            literals += bytes([operand])
        elif item_opcode is not syntax.NEGATE:
            raise ValueError(f"Patterns of an automaton cannot use {item_opcode}.")
    charset = frozenset(literals + literals.swapcase() if ignore_case else literals)
    return _ANY_BYTE - charset if negated else _ANY_BYTE & charset


def _determinise(nfa: _Nfa, accept_nodes: Sequence[int]) -> Automaton:
    """Convert the NFA to a DFA by subset construction over byte equivalence classes."""
    byte_sets = list({byte_set for edges in nfa.steps for byte_set, _ in edges})
    class_ids: dict[tuple[bool, ...], int] = {}
    classes = bytes(
        class_ids.setdefault(
            tuple(byte in byte_set for byte_set in byte_sets), len(class_ids)
        )
        for byte in range(256)
    )
    representatives = [classes.index(symbol) for symbol in range(len(class_ids))]

    subsets = [nfa.closure([0])]
    state_ids, transitions = {subsets[0]: 0}, []
    for subset in subsets:
        edges = [edge for node in subset for edge in nfa.steps[node]]
        for byte in representatives:
            next_subset = nfa.closure(
                [target for byte_set, target in edges if byte in byte_set]
            )
            if next_subset not in state_ids:
                state_ids[next_subset] = len(subsets)
                subsets.append(next_subset)
            transitions.append(state_ids[next_subset])
    accepts = [
        sum(
            1 << bit
            for bit, accept_node in enumerate(accept_nodes)
            if accept_node in subset
        )
        for subset in subsets
    ]
    return Automaton(
        classes,
        np.array(transitions, np.int32).reshape(len(subsets), -1),
        np.array(accepts, np.int64),
    )


def _minimise(automaton: Automaton) -> Automaton:
    """Minimise the DFA with Moore's partition refinement.

    States stay in one block as long as they accept the same patterns and transition to the same blocks.
    """
    state_blocks, n_blocks = automaton.accepts, 0
    while True:
        signatures = np.column_stack(
            [state_blocks, state_blocks[automaton.transitions]]
        )
        block_ids: dict[bytes, int] = {}
        state_blocks = np.array(
            [block_ids.setdefault(row.tobytes(), len(block_ids)) for row in signatures],
            np.int32,
        )
        if len(block_ids) == n_blocks:
            _, representatives = np.unique(state_blocks, return_index=True)
            return Automaton(
                automaton.classes,
                state_blocks[automaton.transitions[representatives]],
                automaton.accepts[representatives],
            )
        n_blocks = len(block_ids)
