"""Stages of the corpus pipeline on rows made up for these tests."""

from __future__ import annotations

import corpus_pipeline
from lakeforge.llm import near_dedup
from test_text_operators import prose, shingle_set


def test_copies_that_are_80_percent_alike_go(spark):
    rows = [(2 * i + k, f"{prose(i, 180)} {prose(1000 + 2 * i + k, 20)}") for i in range(20) for k in (0, 1)]
    one, two = (shingle_set(t) for _, t in rows[:2])
    assert 0.8 <= len(one & two) / len(one | two) < 0.85
    left = corpus_pipeline.remove_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r.doc_id for r in left) == list(range(0, 40, 2))


def test_lower_thresholds_get_more_bands():
    for percent in (70, 80, 85, 95):
        assert (1 - (percent / 100) ** near_dedup.BAND_BINS) ** near_dedup.bands_for(percent) <= near_dedup.MISSED
    assert near_dedup.bands_for(85) == 21


def test_a_batch_loaded_twice_stays_once(spark):
    """Also where one id has two texts, ids are null, or texts are."""
    batch = [(1, prose(1, 90)), (1, prose(2, 90)), (2, prose(1, 90)), (None, prose(3, 90)), (4, None), (5, "")]
    left = corpus_pipeline.remove_near_copies(spark, spark.createDataFrame(batch * 2, "doc_id long, text string"), "").collect()
    assert sorted(map(str, left)) == sorted(str(r) for r in spark.createDataFrame(batch[:2] + batch[3:], "doc_id long, text string").collect())
