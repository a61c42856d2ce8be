"""The document operators against plain statements of their rules, on rows made up for these tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeforge.llm import decontamination, line_dedup, near_dedup, packing, personal_data, quality, sharding, toxicity

SCHEMA = "doc_id long, text string, label string, text_key string, n string, runs int, kept int"


def prose(seed: int, n: int) -> str:
    """Made-up sentences of random words."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near-copies, a shared passage, nulls, empty, very long, Unicode and personal data, all made up."""
    base, passage = prose(1, 200), prose(2, 70)
    changed = base.split()
    changed[100] = "changed"
    return [
        (1, base), (2, base), (3, " ".join(changed)), (4, prose(4, 40) + " " + passage + ". " + prose(5, 40)),
        (5, prose(6, 30) + " " + passage + ". " + prose(7, 50)), (6, None), (7, ""), (None, "a null id"), (8, " \n \t"),
        (9, prose(9, 30_000)), (10, "one"), (10, "another text of the same id"), (11, "one"), (11, "one"),
        (12, "Éa ßü 12.5.6.7.8.9 x@y.zz_a@b.cc \U0001F600 4111 1111 1111 1111 +1 (555) 010-9999"), (13, "ab ab ab ab ab ab ab ab ab ab ab ab"),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "clash", "clash", 1, 2) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, texts, nothing):
    sets = [(i, shingle_set(t)) for i, t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            x, y = sets[a][1], sets[b][1]
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min((sets[i][0] for i in range(len(sets)) if group[i] == g and sets[i][0] is not None), default=None) for g in group}
    expected = Counter((i, len(s), smallest[g]) for (i, s), g in zip(sets, group))
    rows = near_dedup.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in rows) == expected
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_alike_pages_of_one_template_are_linked(spark):
    """Made-up pages, about 82 percent alike by their template, and pairs of them about 87 percent."""
    page = lambda pair, own: f"{prose(1, 184)} {prose(100 + pair, 5)} {prose(1000 + own, 14)}"
    texts = [(i, page(i // 2, i)) for i in range(600)]
    sets = [shingle_set(t) for _, t in texts]
    like = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    assert all(like(i, i + 1) >= 0.85 > like(i, (i + 2) % 600) for i in range(0, 600, 2))
    rows = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 for i in range(600)}


def test_later_repeats_are_cut_once(docs, texts, nothing):
    left = {(r.doc_id, r.n_runs): r.text for r in line_dedup.without_repeats(docs).collect()}
    assert left[(1, 0)] == texts[0][1]
    assert left[(2, 1)] == ""
    passage = prose(2, 70)
    assert passage in left[(4, 0)] and not any(passage[i : i + 150] in left[(5, 1)] for i in range(0, 300, 50))
    assert left[(5, 1)].split() == (prose(6, 30) + " " + prose(7, 50)).split()
    assert left[(6, 0)] is None and left[(7, 0)] == "" and left[(9, 0)] == texts[9][1]
    assert line_dedup.without_repeats(nothing).count() == 0


def test_contamination_matches_window_search(spark, docs, texts, nothing):
    items = [(1, " ".join(prose(4, 40).split()[5:25])), (2, "ONE"), (3, None), (4, ""), (None, "null id"), (5, prose(99, 30)), (2, "ONE")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = Counter()
    for i, t in texts:
        w, hit, found = words(t), set(), set()
        for item, it in items:
            v = words(it)
            for win in {tuple(v[k : k + 10]) for k in range(max(1, len(v) - 9))} if v else ():
                for at in range(len(w) - len(win) + 1):
                    if tuple(w[at : at + len(win)]) == win:
                        hit |= set(range(at, at + len(win)))
                        found |= {str(item)} if item is not None else set()
        expected[(i, len(w), len(hit), tuple(sorted(found)), bool(hit))] += 1
    rows = decontamination.contamination(docs, bench).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated) for r in rows) == expected
    assert not any(r.contaminated for r in decontamination.contamination(docs, bench.limit(0)).collect())
    assert decontamination.contamination(nothing, bench).count() == 0


def test_quality_counts_and_verdicts(docs, texts, nothing):
    rows = quality.judged(docs).collect()
    expected = Counter()
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, win in enumerate(windows) if often[win] > 1 for j in range(5)}
        expected[(i, len(w), sum(map(len, w)), len(repeated))] += 1
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_repeat_words) for r in rows) == expected
    verdicts = {r.doc_id: r.kept for r in rows}
    assert verdicts[1] and not verdicts[6] and not verdicts[13]
    assert quality.judged(nothing).count() == 0


def test_navigation_and_furniture_lines_go_first(spark):
    text = "Home | News | Sport | Contact\nThis is a sentence with quite enough words to stay in the text.\nAll rights reserved."
    row = quality.judged(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.cleaned == text.split("\n")[1] and row.kept


def test_packing_is_a_round_trip(docs, texts, nothing):
    from tokenizers import Tokenizer

    path = packing.default_vocabulary()
    placed = packing.pack_documents(docs, path, 512)
    rows = placed.collect()
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for i, t in texts:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        first = len(ids) % 512 or min(512, len(ids))
        for piece, (a, b) in enumerate(zip([0, *range(first, len(ids), 512)], range(first, len(ids) + 1, 512))):
            expected[(i, piece, a, b - a, zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids[a:b])))] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512
    assert packing.sequence_ids(docs, placed, path).where(F.size("ids") > 512).count() == 0
    assert packing.pack_documents(nothing, path).count() == 0


def test_bin_plan_places_every_piece():
    draw = random.Random(3)
    for _ in range(200):
        counts = Counter(draw.choice([draw.randint(1, 100), 100, 34, 50]) for _ in range(draw.randint(1, 300)))
        plan = packing.plan_bins(dict(counts), 100)
        placed = Counter()
        for items, times in plan:
            assert sum(items) <= 100 and times > 0
            for n in items:
                placed[n] += times
        assert placed == counts


def test_shards_are_even_and_reproducible(docs, texts, nothing):
    rows = sharding.shuffled_shards(docs, 5).collect()
    slots = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and max(slots.values()) - min(slots.values()) <= 1
    assert sorted((r.shard, r.slot) for r in rows) == [(s, k) for s in range(5) for k in range(slots[s])]
    again = sharding.shuffled_shards(docs.repartition(7), 5).collect()
    assert Counter((r.doc_id, r.text_crc32, r.shard, r.slot) for r in rows) == Counter((r.doc_id, r.text_crc32, r.shard, r.slot) for r in again)
    assert sharding.shuffled_shards(nothing, 5).count() == 0


@pytest.mark.parametrize("rows", [1, 2, 3, 10, 97, 1000])
def test_permutation_is_one_to_one(spark, rows):
    got = [r[0] for r in spark.range(rows).select(sharding.permuted(F.col("id"), rows, 5)).collect()]
    assert sorted(got) == list(range(rows))


def test_personal_data_places(docs, nothing):
    found = {r.doc_id: r for r in personal_data.personal_data(docs).collect()}
    text = "Éa ßü 12.5.6.7.8.9 x@y.zz_a@b.cc \U0001F600 4111 1111 1111 1111 +1 (555) 010-9999"
    assert [(e.kind, text[e.start : e.end]) for e in found[12].entities] == [
        ("email", "x@y.zz"), ("email", "_a@b.cc"), ("ip", "12.5.6.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    assert not found[6].entities and not found[9].entities
    assert personal_data.personal_data(nothing).count() == 0


def test_terms_that_only_stand_beside_an_address_are_found(spark):
    rows = [(i, f"{prose(i, 12)}. Write to zorro at hidden@mail.example. {prose(i + 50, 12)}") for i in range(6)]
    rows += [(i, f"{prose(i, 20)} write to or at") for i in range(10, 60)]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    told = {rows[r.doc_id][1][t.start : t.end] for r in found if r.doc_id < 6 for t in r.terms}
    assert told == {"zorro"} and not any(r.terms for r in found if r.doc_id >= 10)
    out = spark.createDataFrame([("call me@x.yy now", [("email", 5, 12)])], "text string, s array<struct<kind:string,start:int,end:int>>")
    assert out.select(personal_data.sanitised(F.col("text"), F.col("s"))).first()[0] == "call [email] now"


def test_terms_beside_entities_seen_once_or_twice(spark):
    """Names, numbers and addresses made up for the test; 'phone' and 'card' stand beside all of them."""
    rows = [(i, f"{prose(i, 30)}. The phone of nick{i}name is +1 555 010 {1000 + i}. {prose(i + 500, 9)}") for i in range(60)]
    rows += [(100 + i, f"Write to pair{i // 2}name at box{i // 2}@mail.example today.") for i in range(40)]
    rows += [(200 + i, f"The phone is today what nobody and nick{i}names write.") for i in range(60)]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    text = dict(rows)
    told = {r.doc_id: {text[r.doc_id][t.start : t.end] for t in r.terms} for r in found}
    assert all(told[i] == {f"nick{i}name"} for i in range(60)) and all(told[100 + i] == {f"pair{i // 2}name"} for i in range(40))
    assert not any(told[i] for i in range(200, 260))


def test_personal_data_in_long_texts_matches_plain_search(spark):
    """Thousands of made-up addresses in one text, and columns with clashing names."""
    import re

    text = " ".join(f"é{i} user{i}@host{i % 7}.example 10.0.{i % 300}.1" for i in range(3000))
    docs = spark.createDataFrame([(1, text, "a", "b", "c")], "doc_id long, text string, terms string, entities string, _doc string")
    got = [(e.kind, e.start, e.end) for e in personal_data.personal_data(docs).first().entities]
    emails = [("email", m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ips = [("ip", m.start(), m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if max(map(int, m[0].split("."))) <= 255]
    assert got == emails + ips


def test_maximal_segments_match_recursive_search():
    import numpy as np

    def best(scores, a, b):
        found = max(((sum(scores[i:j]), i - j, -i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=None)
        if not found or found[0] <= 0:
            return []
        i, j = found[3:]
        return best(scores, a, i) + [(i, j - 1, found[0])] + best(scores, j, b)

    draw = random.Random(4)
    for _ in range(150):
        scores = [draw.choice([-3.17, -1.29, -0.53, 0.71, 1.93, 2.41]) + draw.random() / 1000 for _ in range(14)]
        got = toxicity.maximal_segments(np.array(scores))
        assert [(a, b, round(s, 6)) for a, b, s in got] == [(a, b, round(s, 6)) for a, b, s in best(scores, 0, 14)]


def test_toxic_passages_are_learned(spark, nothing):
    """Labelled texts made up for the test; the insult is a stand-in word."""
    rows = [(i, prose(i, 60) + (" vilewort" * 2 + " " + prose(i + 900, 20) if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    found = toxicity.scored(docs, toxicity.fit(docs, labels)).collect()
    assert all(r.toxic == (r.doc_id % 4 == 0) == (r.score >= 0.7) for r in found)
    assert all("vilewort" in rows[r.doc_id][1][p.start : p.end] for r in found for p in r.passages)
    assert not any(r.toxic for r in toxicity.scored(docs, toxicity.fit(docs, labels.limit(0))).collect())
    assert toxicity.scored(nothing, toxicity.ToxicityModel({})).count() == 0
