"""Secrets found by the combined automaton against one regular expression after the other.

All keys, tokens and passwords here are made up for the test.
"""

from __future__ import annotations

import random
import re

import pytest

from lakeforge.llm import automaton, secret_scan

PIECES = [
    "token", "secret=", "PassWord", "api_key", "apikey", ":", "=", "  ", "'", '"', "abcdefgh", "AKIA", "AKIAABCDEFGHIJKL0", "0123456789abcdef" * 2,
    "é", "😀", "\n", "a", "0", "deadbeef", "ſecret", "ghp_", "x1Y2" * 9, "eyJ", "eyJab.", "xoxb-", "-----BEGIN ", "RSA ", "PRIVATE KEY-----",
]


def one_by_one(text: str) -> list[tuple]:
    found = []
    for i, rule in enumerate(secret_scan.RULES):
        for m in re.finditer(f"({rule.lead})({rule.value})", text, re.ASCII):
            if len(m[2]) >= rule.least:
                found.append((m.start(), i, rule.kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_same_as_regular_expressions_one_by_one(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 14))) for _ in range(4000)]
    texts += [None, "", "é" * 50_000 + " token: 'abcdefgh1' " + "b" * 100_000, 'password = "hunter2000"', "token=secret:abcdefghij"]
    docs = spark.createDataFrame([(i % 3000 or None, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, spans string, kind int")
    got = secret_scan.secrets(docs.repartition(3)).collect()
    assert sorted((str(r.doc_id), str(r.text), [tuple(s) for s in r.spans]) for r in got) == sorted((str(i % 3000 or None), str(t), one_by_one(t or "")) for i, t in enumerate(texts))
    assert sum(len(r.spans) for r in got) > 1000
    assert secret_scan.secrets(docs.limit(0)).collect() == []


def test_automata_match_like_expressions():
    patterns = ["a(b|cd)*e?", "[a-c]{2,4}", "(ab|a)c+", "(?i:ab)c"]
    draw = random.Random(4)
    each = [automaton.compiled([p]) for p in patterns]
    starts = automaton.compiled(patterns, backward=True, anywhere=True)
    for _ in range(3000):
        text = "".join(draw.choices("abcdeAB", k=draw.randint(0, 9)))
        found = dict(secret_scan.match_starts(starts, text.encode()))
        for i, pattern in enumerate(patterns):
            for at in range(len(text)):
                ends = [end for end in range(at + 1, len(text) + 1) if re.fullmatch(pattern, text[at:end])]
                assert automaton.longest(each[i], text.encode(), at) == max(ends, default=at)
                assert bool(found.get(at, 0) >> i & 1) == bool(ends)


@pytest.mark.parametrize("pattern", ["a.b", "[^a]", "é", r"\bx", "a*?"])
def test_other_syntax_is_refused(pattern):
    with pytest.raises(ValueError):
        automaton.compiled([pattern])
