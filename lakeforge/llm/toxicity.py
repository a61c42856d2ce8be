"""Toxic passages as maximum-scoring segments of token log-odds.

A term's score is the log-odds of meeting it in toxic rather than clean
labelled texts, with a Dirichlet prior in proportion to its overall frequency.
Terms are words and word stems, so an unseen form of a known insult still
counts.  A linear-time scan finds every maximal segment of a text; extreme-value
statistics turn a segment's score into the number of such segments expected by
chance in a clean text of that length, and labelled texts set the cut.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import keyed, written

# Ship this module's helpers with its functions, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIT_TEXTS = 20_000
STEMS = (6, 5, 4)
MIN_TOXIC_TEXTS = 3
PRIOR = 1.0
#: A term counts if its split over toxic and clean texts is this unlikely by chance (log-likelihood ratio; about one in a million).
MIN_SURPRISE = 14.0
#: What every token without evidence costs, so that segments end.
DRIFT = 0.25
KARLIN_K = 0.1
THRESHOLD = 0.7
CACHED_WORDS = 400_000
WORDS = re.compile(r"[^\W\d_]+")


@dataclass
class ToxicityModel:
    """Term scores, the decay of chance scores (lambda) and the evidence at which a text is called toxic."""

    scores: dict[str, float]
    decay: float = 1.0
    cut: float = math.inf


class TokenScores(dict):
    """Word -> score: the word's own, else that of its longest known stem, else the drift."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.known = scores

    def __missing__(self, word: str) -> float:
        score = self.known.get(word)
        for n in STEMS:
            if score is None and len(word) > n:
                score = self.known.get(word[:n] + "*")
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = score = -DRIFT if score is None else score
        return score


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score), in linear time.

    Each positive token starts a segment; it is merged with the nearest earlier
    segment that began at a lower running total, while that raises the score.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    first, last, low, high, link = [], [], [], [], []
    for i in np.flatnonzero(scores > 0).tolist():
        begin, before, after = i, total[i], total[i + 1]
        while True:
            j = len(low) - 1
            while j >= 0 and low[j] >= before:
                j = link[j]
            if j < 0 or high[j] >= after:
                break
            begin, before = first[j], low[j]
            for part in (first, last, low, high, link):
                del part[j:]
        first.append(begin)
        last.append(i)
        low.append(before)
        high.append(after)
        link.append(j)
    return [(a, b, h - l) for a, b, l, h in zip(first, last, low, high)]


def evidence(score: float, n_words: int, decay: float) -> float:
    """Minus the log of how many segments of this score a clean text of this length holds by chance."""
    return decay * score - math.log(KARLIN_K * max(n_words, 1) + 1)


def find_passages(text: str, tokens: TokenScores, decay: float, cut: float) -> tuple[float, list[dict]]:
    """The text's evidence, and its significant passages with their places in characters."""
    words = WORDS.findall(text.lower())
    scores = np.fromiter(map(tokens.__getitem__, words), float, len(words))
    if not len(words) or scores.max() <= 0:
        return evidence(0.0, len(words), decay), []
    found = [(a, b, evidence(s, len(words), decay)) for a, b, s in maximal_segments(scores)]
    strong = [x for x in found if x[2] >= cut]
    places = [m.span() for m in WORDS.finditer(text.lower())] if strong else []
    return max(x[2] for x in found), [{"start": places[a][0], "end": places[b][1], "evidence": e} for a, b, e in strong]


def passages(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, text_key, evidence, passages) of every text."""
    shipped = docs.sparkSession.sparkContext.broadcast((model.scores, model.decay, model.cut))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores, decay, cut = shipped.value
        tokens = TokenScores(scores)
        for batch in batches:
            found = [find_passages(t or "", tokens, decay, cut) for t in batch["text"]]
            yield batch[["doc_id", "text_key"]].assign(evidence=[e for e, _ in found], passages=[p for _, p in found])

    texts = keyed(docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string")))  # pandas would round large ids beside null ones
    found = texts.mapInPandas(scan, "doc_id string, text_key long, evidence double, passages array<struct<start:int,end:int,evidence:double>>")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def term_counts(texts: DataFrame) -> DataFrame:
    """(term, toxic, clean): how many labelled texts of either kind hold each word and stem."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    terms = texts.select("toxic", F.explode_outer(words).alias("word")).select(
        "toxic", "word", F.explode(F.array(F.col("word"), *[F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEMS])).alias("term")
    )
    one = lambda toxic: F.sum((F.col("toxic") == toxic).cast("long"))
    return terms.where("term is not null").groupBy("term").agg(one(1).alias("toxic"), one(0).alias("clean")).where(F.col("toxic") >= MIN_TOXIC_TEXTS)


def decay_of(chances: np.ndarray, scores: np.ndarray) -> float:
    """The positive root of sum(p * exp(x * score)) = 1 over the tokens of clean text."""
    low, high = 1e-3, 3.0
    for _ in range(60):
        x = (low + high) / 2
        mean = float((chances * np.exp(x * scores)).sum() + (1 - chances.sum()) * math.exp(-x * DRIFT))
        low, high = (x, high) if mean < 1 else (low, x)
    return low


def fit(docs: DataFrame, labels: DataFrame, max_texts: int = FIT_TEXTS) -> ToxicityModel:
    """Learn from labelled documents (``labels``: doc_id, toxic 0 or 1).

    At most ``max_texts`` labelled documents are used, drawn by a hash of their
    id, which bounds the model and what reaches the driver.  Equal texts count
    once, as toxic if one of them is.  Terms are learned from two thirds; the rest sets the cut.  Without labels of both kinds nothing is called toxic.
    """
    marked = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    texts = written(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").where("text is not null").groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")), "labelled-texts").repartition(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    apart = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(3)) == 0
    unseen, texts = texts.where(apart), texts.where(~apart)
    sizes = {r["toxic"]: (r["n"], r["words"]) for r in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n"), F.sum(F.regexp_count("text", F.lit(r"\p{L}+"))).alias("words")).collect()}
    if len(sizes) < 2:
        return ToxicityModel({})
    (clean, clean_words), (toxic, _) = sizes[0], sizes[1]
    share = (F.col("toxic") + F.col("clean")) / (toxic + clean)
    hits, misses = F.col("toxic") + PRIOR * share, F.col("clean") + PRIOR * share
    odds = F.log(hits / (toxic + PRIOR - hits)) - F.log(misses / (clean + PRIOR - misses))
    n, rate = F.col("toxic") + F.col("clean"), toxic / (toxic + clean)
    part = lambda count, share: F.when(count > 0, count * F.log(count / (n * share))).otherwise(0.0)
    surprise = part(F.col("toxic"), rate) + part(F.col("clean"), 1 - rate)
    kept = term_counts(texts).where(surprise > MIN_SURPRISE).select("term", odds.alias("score"), misses.alias("misses"))
    rows = kept.where("score > 0").collect()
    if not rows:
        return ToxicityModel({})
    scores = np.array([r["score"] for r in rows])
    chances = np.array([r["misses"] for r in rows]) / max(clean_words, 1)
    model = ToxicityModel({r["term"]: r["score"] for r in rows}, decay_of(chances, scores))
    seen = passages(unseen, model).select("doc_id", "evidence").join(unseen.select("doc_id", "toxic"), "doc_id").select("evidence", "toxic").toPandas().sort_values("evidence")
    values, marks = seen["evidence"].to_numpy(), seen["toxic"].to_numpy()
    if not len(values):
        return ToxicityModel({})
    errors = np.concatenate([[0], np.cumsum(marks)]) + np.concatenate([np.cumsum((1 - marks)[::-1])[::-1], [0]])
    best = np.flatnonzero(errors == errors.min())
    at = int(best[len(best) // 2])
    model.cut = float((values[max(at - 1, 0)] + values[min(at, len(values) - 1)]) / 2)
    return model


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each document's toxicity: doc_id, text_key, score (0 to 1), toxic and its significant passages.

    The score reaches 0.7 where the evidence reaches the model's cut.  Null and
    empty texts hold nothing and score low, each row is scored by itself, and
    other columns are ignored.
    """
    if math.isinf(model.cut):
        model = ToxicityModel(model.scores, model.decay, 50.0)
    odds = THRESHOLD / (1 - THRESHOLD)
    found = passages(docs, model)
    score = odds / (odds + F.exp(F.lit(model.cut) - F.col("evidence")))
    return found.select("doc_id", "text_key", score.alias("score"), (F.col("evidence") >= model.cut).alias("toxic"), "passages")
