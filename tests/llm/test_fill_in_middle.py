"""Fill-in-the-middle examples against a plain statement of the rules, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from lakeforge.llm import fill_in_middle

SCHEMA = "doc_id long, text string, n long, form string, key string, cut int"


def example(doc_id: int | None, text: str | None, percent: int, spm: int) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    a, b = sorted(d % (len(lines) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if draws[3] % 100 < spm:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_and_their_texts(spark):
    draw = random.Random(5)
    pieces = ["a", "é", "\n", "\n", "𝄞 x", "<", "P>", "0123456", "\r", "ßß", "\x00"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 40))) for _ in range(300)]
    texts += [None, "", "\n", "\n\n\n", "one line", "with <M> inside", "é\n" * 200_000, "x" * 300_000, "same", "same"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "a\nb\nc"), (3, "a second\ntext of one id"), (3, "a second\ntext of one id")]
    docs = spark.createDataFrame([(*r, 1, "clash", "clash", 2) for r in rows], SCHEMA).repartition(3)
    for percent, spm in ((100, 50), (50, 0)):
        made = fill_in_middle.fill_in_middle(docs, percent=percent, suffix_first=spm)
        got = made.withColumn("text", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
        want = [(i, *example(i, t, percent, spm), t or "") for i, t in rows]
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_other_units_and_no_rows(spark):
    one = spark.createDataFrame([(1, "a few words to cut")], "doc_id long, text string")
    assert fill_in_middle.fill_in_middle(one, unit_end=" ").first().n == 5
    assert fill_in_middle.fill_in_middle(one.where("doc_id > 1")).collect() == []
