"""Repeated passages that few lines give away, on texts made up for these tests."""

from __future__ import annotations

from lakeforge.llm import line_dedup
from test_text_operators import prose


def test_a_passage_of_one_line_is_found(spark):
    line = lambda i: prose(i, 60).replace(".", "")
    rows = [(100 * k + i, f"{prose(1000 + 100 * k + i, 45)} {line(i)}. {prose(2000 + 100 * k + i, 45)}") for k in (0, 1) for i in range(40)]
    left = {r.doc_id: r for r in line_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(left[i].n_runs == 0 and left[100 + i].n_runs == 1 and line(i) not in left[100 + i].text for i in range(40))


def test_a_common_line_does_not_hide_a_passage(spark):
    """The middle line of every passage also stands alone in an earlier text."""
    lines = lambda i: [prose(10 * i + k, 24).replace(".", "") + "." for k in range(3)]
    rows = [(i, f"{prose(5000 + i, 18)} {lines(i)[1]} {prose(6000 + i, 18)}") for i in range(60)]
    rows += [(100 * k + i, f"{prose(7000 + 100 * k + i, 18)} {' '.join(lines(i))} {prose(8000 + 100 * k + i, 18)}") for k in (1, 2) for i in range(60)]
    left = {r.doc_id: r.n_runs for r in line_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all((left[i], left[100 + i], left[200 + i]) == (0, 0, 1) for i in range(60))
