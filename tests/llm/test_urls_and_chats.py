"""URL verdicts and preference formatting on made-up rows."""

from __future__ import annotations

import pytest

from lakeforge.llm import preference_chat, url_filter

RULES = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(f"http://{word}{i}.test.net/en/{i}", int(word == "badword")) for i in range(20) for word in ("badword", "gardens", "history")]
    return url_filter.fit(spark.createDataFrame([*rows, (None, 1), ("x", None)], "url string, blocked int"))


def test_rules_then_classifier(spark, model):
    urls = [
        (1, "http://www.Example.ORG/es/1?x=/a"), (2, "https://example.org/en#top"), (3, "http://a.com/de/"), (4, "http://a.com/dex"),
        (5, "http://badword77.test.net/en/5"), (6, "http://gardens77.test.net/en/5"), (7, None), (8, "no scheme"), (9, "http://notorg"), (10, "http://x.org"),
    ]
    got = {r.page_id: r for r in url_filter.judged_urls(spark.createDataFrame(urls, "page_id long, url string"), RULES, model).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("www.example.org", "/es/1", "example.org/es/", "block")
    assert (got[2].path, got[2].rule, got[2].verdict) == ("/en", "org/", "allow")
    assert got[3].rule == "com/de/" and got[4].rule is None
    assert got[5].verdict == "block" and got[6].verdict == "allow"
    assert (got[7].host, got[7].path) == ("", "") == (got[8].host, got[8].path)
    assert got[9].rule is None and got[10].rule is None


def test_common_turns_are_the_prompt(spark):
    """Conversations made up for the test."""
    a, b, c, d = ("user", "hi"), ("assistant", "hello"), ("user", "more"), ("assistant", "no")
    pairs = [(1, [a, b, c, b], [a, b, c, d, a]), (2, [a, b], [a, b]), (3, [a], [c]), (4, None, [a, d]), (5, [a], [a, b])]
    kind = "array<struct<role:string,text:string>>"
    got = {r.pair_id: r for r in preference_chat.preference_examples(spark.createDataFrame(pairs, f"pair_id int, chosen {kind}, rejected {kind}")).collect()}
    assert {i: r.prompt_turns for i, r in got.items()} == {1: 3, 2: 2, 3: 0, 4: 0, 5: 1}
    assert got[2].chosen == got[2].rejected == "" and got[3].prompt == ""
    assert [got[1].rejected[s.start : s.end] for s in got[1].rejected_loss] == ["no<|im_end|>\n"]
    assert got[1].prompt.count("<|im_start|>") == 3


def test_turns_come_in_order(spark):
    rows = [(1, 2, "assistant", "b"), (1, 1, "user", None), (1, 1, "user", None), (None, 1, "user", "x")]
    got = preference_chat.conversation_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in got] == [(1, [("user", ""), ("assistant", "b")])]
