"""Finding secrets (passwords, keys and tokens) in texts, all rules in one pass.

The rules' regular expressions are compiled into one minimal automaton.  It reads
each text once, byte by byte from the end, and so knows at every byte which rules
match from there on.  Only at these places a rule's own automaton looks for the
end of the match.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.automaton import Automaton, compiled, longest

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CONTINUES_CHARACTER = bytes(range(0x80, 0xC0))
SPANS = "array<struct<kind:string,start:int,end:int>>"


class Rule(NamedTuple):
    """A secret is ``lead`` followed by ``value``; values of fewer than ``least`` characters are passed over."""

    kind: str
    lead: str
    value: str
    least: int


#: Runs shorter than eight hexadecimal digits are left to no rule: ordinary words are full of them.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 8),
    Rule("access", "", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", "", r"[0-9a-f]{8,}", 32),
    Rule("github", "", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("slack", "", r"xox[abeprs]-[A-Za-z0-9-]+", 24),
    Rule("google", "", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("jwt", "", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("private_key", "", r"-----BEGIN ([A-Z]+ )*PRIVATE KEY-----", 0),
)


class Scanner(NamedTuple):
    """The automata of a set of rules."""

    rules: tuple[Rule, ...]
    starts: Automaton
    matches: list[Automaton]
    leads: list[Automaton]


def scanner(rules: tuple[Rule, ...]) -> Scanner:
    patterns = [r.lead + r.value for r in rules]
    return Scanner(tuple(rules), compiled(patterns, backward=True, anywhere=True), [compiled([p]) for p in patterns], [compiled([r.lead]) for r in rules])


def match_starts(automaton: Automaton, data: bytes) -> list[tuple[int, int]]:
    """(offset, patterns) wherever a match begins, last ones first."""
    table, state, marked, last = automaton.table, automaton.start, automaton.marked, len(data) - 1
    found = []
    for i, byte in enumerate(reversed(data)):
        state = table[state + byte]
        if state >= marked:
            found.append((last - i, automaton.marks[state >> 8]))
    return found


def secrets_in(data: bytes, scan: Scanner) -> list[tuple[int, int, int]]:
    """(start, end, rule) in bytes: each rule's leftmost longest matches without overlap, by start and then by rule."""
    free, found = [0] * len(scan.rules), []
    for at, patterns in reversed(match_starts(scan.starts, data)):
        for i, rule in enumerate(scan.rules):
            if patterns >> i & 1 and at >= free[i]:
                free[i] = end = longest(scan.matches[i], data, at)
                if end - longest(scan.leads[i], data, at) >= rule.least:
                    found.append((at, end, i))
    return found


def in_characters(data: bytes, spans: list[tuple[int, int, int]], rules: tuple[Rule, ...]) -> list[dict]:
    """Spans with their kind, counted in characters; matches are ASCII, so lengths stay."""
    out, at, characters = [], 0, 0
    for start, end, i in spans:
        characters += len(data[at:start].translate(None, CONTINUES_CHARACTER))
        at = start
        out.append({"kind": rules[i].kind, "start": characters, "end": characters + end - start})
    return out


def secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, text, spans) with the secrets of every row's whole text.

    ``spans`` are (kind, start, end) in characters, ends exclusive, by start and then in
    the order of the rules.  Each rule finds its leftmost longest matches; those of different
    rules may overlap.  Null and empty texts have none, rows are judged by
    themselves, and other columns are ignored.
    """
    scan = scanner(rules)

    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([in_characters(t, secrets_in(t, scan), scan.rules) for t in texts], dtype=object)

    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select("doc_id", "text", F.pandas_udf(spans, SPANS)(data).alias("spans"))
