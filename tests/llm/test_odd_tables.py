"""Large ids beside null ones, and tables whose columns carry the names that operators use inside; rows are made up."""

from __future__ import annotations

import corpus_pipeline
from lakeforge.llm import decontamination, line_dedup, near_dedup, quality, toxicity
from test_text_operators import prose

BIG = 2**60 + 1


def docs(spark):
    inner = ("_doc", "_key", "_words", "row", "_lines", "text_key", "_runs")
    rows = [(i, t, *inner) for i, t in ((BIG, prose(1, 90)), (None, prose(2, 90)), (BIG + 2, prose(1, 90)), (3, None), (4, ""))]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{c}` string" for c in inner)).coalesce(1)


def test_large_ids_stay_whole(spark):
    found = near_dedup.near_duplicates(docs(spark)).collect()
    assert {r.doc_id: r.component_id for r in found} == {BIG: BIG, BIG + 2: BIG, None: None, 3: 3, 4: 4}
    scored = toxicity.scored(docs(spark), toxicity.ToxicityModel({"vile": 2.0})).collect()
    assert {r.doc_id for r in scored} == {BIG, BIG + 2, None, 3, 4}


def test_clashing_columns_stay_as_they_are(spark):
    table = docs(spark)
    items = spark.createDataFrame([("a", " ".join(prose(2, 90).split()[20:40]))], "item_id string, text string")
    left = decontamination.without_benchmark(table, items)
    assert left.columns == table.columns and sorted(r.doc_id for r in left.collect()) == [3, 4, BIG, BIG + 2]
    cut = line_dedup.without_repeats(table)
    assert cut.columns == [c for c in table.columns if c != "text"] + ["text", "n_runs"]
    assert {r.doc_id: (r.n_runs, r.text, r._words) for r in cut.collect()}[BIG + 2] == (1, "", "_words")
    assert all(r._words == "_words" and r.row == "row" for r in quality.judged(table).collect())
    for stage in (corpus_pipeline.remove_repeats, corpus_pipeline.remove_near_copies):
        kept = stage(spark, table, "")
        assert kept.columns == table.columns and kept.count() == 4
