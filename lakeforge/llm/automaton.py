"""Regular expressions over ASCII as minimal deterministic automata on bytes.

Supported are literals, character classes, groups, alternatives, greedy
repetition and ``(?i:...)``; anything else is refused.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable
from re import _constants as ops
from re import _parser
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Automaton(NamedTuple):
    """``table[state + byte]`` is the next state; states are multiples of 256.

    States from ``marked`` on accept; ``marks[state // 256]`` has a bit for each
    pattern accepted there.  Nothing is accepted any more after ``dead``.
    """

    table: list[int]
    start: int
    marked: int
    dead: int
    marks: list[int]


class Fragments:
    """States joined by byte sets and by empty moves, built up from parsed patterns."""

    def __init__(self, backward: bool):
        self.backward = backward
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.empty.append([])
        return len(self.moves) - 1

    def sequence(self, items: Iterable, at: int, any_case: bool) -> int:
        """Add the items behind the state ``at`` (in reverse, if built backward); returns the last state."""
        for kind, what in reversed(list(items)) if self.backward else items:
            at = self.item(kind, what, at, any_case)
        return at

    def item(self, kind, what, at: int, any_case: bool) -> int:
        if kind is ops.SUBPATTERN:
            return self.sequence(what[3], at, any_case or bool(what[1] & re.IGNORECASE))
        end = self.state()
        if kind is ops.BRANCH:
            for items in what[1]:
                self.empty[self.sequence(items, at, any_case)].append(end)
        elif kind is ops.MAX_REPEAT:
            least, most, items = what
            for _ in range(least):
                at = self.sequence(items, at, any_case)
            self.empty[at].append(end)
            if most is ops.MAXREPEAT:
                self.empty[self.sequence(items, end, any_case)].append(end)
            else:
                for _ in range(most - least):
                    at = self.sequence(items, at, any_case)
                    self.empty[at].append(end)
        else:
            self.moves[at].append((byte_set(kind, what, any_case), end))
        return end

    def closed(self, states: Iterable[int]) -> frozenset[int]:
        """The states and all that empty moves reach from them."""
        found, left = set(), list(states)
        while left:
            if (s := left.pop()) not in found:
                found.add(s)
                left += self.empty[s]
        return frozenset(found)


def byte_set(kind, what, any_case: bool) -> frozenset[int]:
    if kind is ops.LITERAL:
        codes = {what}
    elif kind is ops.IN and all(k in (ops.LITERAL, ops.RANGE) for k, _ in what):
        codes = {c for k, w in what for c in ([w] if k is ops.LITERAL else range(w[0], w[1] + 1))}
    else:
        raise ValueError(f"not supported in a pattern: {kind} {what}")
    if max(codes) > 127:
        raise ValueError("patterns may hold ASCII characters only")
    return frozenset(codes | {ord(chr(c).swapcase()) for c in codes} if any_case else codes)


def compiled(patterns: list[str], backward: bool = False, anywhere: bool = False) -> Automaton:
    """One minimal automaton for all patterns.

    Built ``backward``, it reads text from its end.  With ``anywhere``, a match may
    begin at any byte read; otherwise only at the first.
    """
    nfa = Fragments(backward)
    start = nfa.state()
    ends = [nfa.sequence(_parser.parse(p), start, False) for p in patterns]
    sets = {codes for moves in nfa.moves for codes, _ in moves}
    alike: dict[tuple[bool, ...], list[int]] = {}
    for byte in range(256):
        alike.setdefault(tuple(byte in codes for codes in sets), []).append(byte)
    first = nfa.closed([start])
    numbers, rows, queue = {first: 0}, [], [first]
    for states in queue:  # grows as new subsets are reached
        row = np.zeros(256, np.int64)
        for group in alike.values():
            reached = {to for s in states for codes, to in nfa.moves[s] if group[0] in codes}
            after = nfa.closed(reached | ({start} if anywhere else set()))
            if after not in numbers:
                numbers[after] = len(queue)
                queue.append(after)
            row[group] = numbers[after]
        rows.append(row)
    return minimal(np.array(rows), np.array([sum(1 << i for i, end in enumerate(ends) if end in states) for states in queue]), numbers.get(frozenset(), -1))


def minimal(table: np.ndarray, marks: np.ndarray, dead: int) -> Automaton:
    """Merge states that accept alike and lead to alike states; accepting ones come last."""
    label = np.unique(marks, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([label, label[table]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == label.max():
            break
        label = finer
    one_of_each = np.unique(label, return_index=True)[1]
    kept = marks[one_of_each]
    return Automaton(
        (label[table[one_of_each]] * 256).ravel().tolist(), int(label[0]) * 256, int(np.argmax(kept > 0) if kept.any() else len(kept)) * 256,
        int(label[dead]) * 256 if dead >= 0 else -1, kept.tolist(),
    )


def longest(automaton: Automaton, data: bytes, at: int) -> int:
    """Where the longest match that begins at ``at`` ends; ``at`` if there is none."""
    table, state, end = automaton.table, automaton.start, at
    for i in range(at, len(data)):
        state = table[state + data[i]]
        if state >= automaton.marked:
            end = i + 1
        elif state == automaton.dead:
            break
    return end
