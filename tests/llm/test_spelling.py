"""Spelling variants against all pairs of words, on words and texts made up for the test."""

from __future__ import annotations

import random
from zlib import crc32

from lakeforge.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def all_pairs(counts: dict[str, int]) -> list[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v), default=None) for w, vs in near.items()}
    form = {w: f if f and counts[f] >= 10 * counts[w] else None for w, f in form.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items())


def test_same_as_all_pairs(spark):
    draw = random.Random(8)
    counts = {"".join(draw.choices("abé𝄞", k=draw.randint(2, 6))): 10 ** draw.randint(0, 5) for _ in range(900)}
    counts |= {"aaaaaaaa": 5, "aaaaaaaaa": 50, "aaaaaaaaaa": 500, "aaaaaaaaaaa": 5000}
    words = spark.createDataFrame([(*x, "clash", 1) for x in counts.items()] + [(None, 3, "clash", 1)], "word string, n long, form string, other int")
    got = spelling.spelling_variants(words.repartition(3))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == all_pairs(counts)
    assert spelling.spelling_variants(words.where("n < 0")).collect() == []


def test_words_of_documents(spark):
    texts = [(1, "Straße, ÉCOLE don't ab_cd"), (None, "überall"), (2, None), (3, ""), (4, "zusammen " * 50_000), (4, "again and again")]
    docs = spark.createDataFrame([(*t, "clash") for t in texts], "doc_id long, text string, word string")
    words = spelling.document_words(docs, 4)
    want = [(1, "straße"), (1, "École"), (None, "überall"), *[(4, "zusammen")] * 50_000, (4, "again"), (4, "again")]
    assert sorted(map(str, map(tuple, words.collect()))) == sorted(map(str, want))

    def slipped(doc_id: int | None, word: str) -> str:
        h = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
        return word[: h % len(word)] + word[h % len(word) + 1 :] if h % 2 == 0 else word

    assert sorted(map(str, map(tuple, spelling.with_slips(words, 2).collect()))) == sorted(str((i, slipped(i, w))) for i, w in want)
    assert {r.word: r.n for r in spelling.frequent_words(words, 2).collect()} == {"zusammen": 50_000, "again": 2}
