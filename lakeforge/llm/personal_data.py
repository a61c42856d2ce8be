"""Finding personal data, and the terms that give it away.

Addresses, card and phone numbers follow fixed patterns.  Other terms can
reveal them by company: a nickname that only ever stands beside one address
says as much as the address.  The corpus measures this: how often a term stands
in the same line as a protected entity, and how much of the uncertainty about
which entity it is the term takes away.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import keyed, small_side, text_or_empty, written
from lakeforge.llm.line_dedup import text_lines

#: Runs start where no earlier character of the run is left, and never give characters back, so scans stay linear.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
KINDS = ("email", "ip", "card", "phone")
#: Share of an entity that a term may disclose.
DISCLOSURE = 0.55
#: Documents without any entity that every term is taken to have besides those seen, so that a single sighting is no certainty.
UNSEEN = 0.5
BLOCK = 500
TERM = r"[\p{L}\p{N}]{3,}"


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    turned = F.reverse(number)
    values = F.transform(F.sequence(F.lit(1), F.length(number)), lambda i: turned.substr(i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    return F.aggregate(values, F.lit(0), lambda acc, v: acc + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: m.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
    "card": lambda m: F.when(F.length(digits(m)).between(16, 19), passes_luhn(digits(m))).otherwise(False),
    "phone": lambda m: F.length(digits(m)).between(8, 15),
}


def places(text: Column, pattern: str | Column, valid: Callable[[Column], Column]) -> Column:
    """(start, end) in characters of the pattern's matches that are valid, in order."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)), lambda gap, m: F.struct(F.length(gap).alias("gap"), m.alias("m")))
    none = F.array().cast("array<struct<start:int,end:int>>")
    first = F.struct(F.lit(0).alias("at"), none.alias("found"), F.array().cast("array<array<struct<start:int,end:int>>>").alias("full"))

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + part["gap"]
        end = start + F.coalesce(F.length(part["m"]), F.lit(0))
        good = F.when(part["m"].isNotNull(), valid(part["m"])).otherwise(False)
        found = F.when(good, F.array_append(acc["found"], F.struct(start.alias("start"), end.alias("end")))).otherwise(acc["found"])
        full = F.size(acc["found"]) >= BLOCK  # appending copies the list, so long ones are kept in blocks
        return F.when(full, F.struct(end.alias("at"), F.slice(found, BLOCK + 1, 1).alias("found"), F.array_append(acc["full"], acc["found"]).alias("full"))).otherwise(
            F.struct(end.alias("at"), found.alias("found"), acc["full"].alias("full"))
        )

    return F.aggregate(parts, first, step, lambda acc: F.concat(F.flatten(acc["full"]), acc["found"]))


SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]"}


def entities(text: Column) -> Column:
    """All pattern matches as (kind, start, end), by kind as listed, then by start."""
    none = F.array().cast("array<struct<start:int,end:int>>")
    patterns = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}

    def of_kind(kind: str) -> Column:
        label = lambda p: F.struct(F.lit(kind).alias("kind"), p["start"].alias("start"), p["end"].alias("end"))
        return F.transform(F.when(text.rlike(SIGNS[kind]), places(text, patterns[kind], CHECKS[kind])).otherwise(none), label)

    return F.concat(*map(of_kind, KINDS))


def terms_in(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def company(lines: DataFrame) -> DataFrame:
    """(doc_id, text_key, entity, term) for the terms between an entity and the next ones in its line, from (doc_id, text_key, line)."""
    found = F.array_sort(F.transform(entities(F.col("line")), lambda e: F.struct(e["start"].alias("start"), e["end"].alias("end"))))
    lines = lines.select("doc_id", "text_key", "line", found.alias("_found"))
    part = lambda start, end: F.col("line").substr(start + 1, F.greatest(end - start, F.lit(0)))
    before = lambda i: F.when(i > 0, F.get("_found", i - 1)["end"]).otherwise(0)
    after = lambda i: F.coalesce(F.get("_found", i + 1)["start"], F.length("line"))
    beside = F.transform("_found", lambda e, i: F.struct(
        part(e["start"], e["end"]).alias("entity"), F.concat_ws(" ", part(before(i), e["start"]), part(e["end"], after(i))).alias("context")
    ))
    return lines.select("doc_id", "text_key", F.inline(beside)).select("doc_id", "text_key", "entity", F.explode(terms_in(F.col("context"))).alias("term")).distinct()


def revealing_terms(beside: DataFrame, words: DataFrame) -> DataFrame:
    """(term) for every term that discloses protected entities, from its ``company`` and all (doc_id, text_key, term).

    A term discloses the share of its documents in which it stands beside an entity, times the
    share of the uncertainty about the entity (the logarithm of their number) that
    is gone once the term is known.  This pools all entities of a term, so those seen only
    once or twice count as well, and words like "phone" that stand beside all of them disclose nothing.
    """
    pairs = beside.groupBy("term", "entity").agg(F.count(F.lit(1)).alias("n"))
    spread = pairs.groupBy("term").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.log2("n")).alias("n_log_n"))
    documents = beside.select("doc_id", "text_key", "term").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("n_beside"))
    everywhere = words.groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    unsure = F.log2("n") - F.col("n_log_n") / F.col("n")
    of_all = F.log2(F.lit(float(max(beside.select("entity").distinct().count(), 2))))
    share = F.col("n_beside") / (F.greatest("n_term", "n_beside") + UNSEEN) * (1 - unsure / of_all)
    candidates = small_side(written(spread.join(documents, "term"), "entity-terms"))
    return everywhere.join(candidates, "term").where(share >= DISCLOSURE).select("term")


def personal_data(docs: DataFrame) -> DataFrame:
    """Every document's personal data: doc_id, text_key, entities and terms.

    ``entities`` are (kind, start, end) of email and IP addresses, card and
    phone numbers; ``terms`` are those of revealing words, of kind ``term``, outside entities.
    Ends are exclusive and count characters.  A null or empty text has none;
    copies of a document count as documents of their own; other columns are ignored.
    """
    texts = keyed(docs).withColumn("text", text_or_empty(F.col("text")))
    telling = F.filter(text_lines(F.col("text")), lambda line: line.rlike("|".join(SIGNS.values())))
    spans = texts.select("doc_id", "text_key", "text", entities(F.col("text")).alias("entities"))
    spans = written(spans.select("doc_id", "text_key", "entities", F.when(F.size("entities") > 0, telling).alias("lines")), "entities")
    beside = written(company(spans.select("doc_id", "text_key", F.explode("lines").alias("line"))), "entity-company")
    words = texts.select("doc_id", "text_key", F.explode(terms_in(F.col("text"))).alias("term"))
    terms = small_side(written(revealing_terms(beside, words), "revealing-terms"))
    holding = written(words.join(terms, "term").groupBy("doc_id", "text_key").agg(F.collect_set("term").alias("_terms")).toDF("_doc", "_key", "_terms"), "telling-texts")
    same_doc = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key"))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.concat_ws("|", "_terms"), F.lit(r")(?![\p{L}\p{N}])"))
    marked = F.transform(places(F.col("text"), pattern, lambda m: F.lit(True)), lambda p: F.struct(F.lit("term").alias("kind"), p["start"].alias("start"), p["end"].alias("end")))
    extra = written(texts.join(small_side(holding), same_doc).dropDuplicates(["doc_id", "text_key"]).select("_doc", "_key", marked.alias("terms")), "term-spans")
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    outside = F.filter("terms", lambda t: ~F.exists("entities", lambda e: (e["start"] < t["end"]) & (t["start"] < e["end"])))
    return spans.join(small_side(extra), same_doc, "left").select("doc_id", "text_key", "entities", F.coalesce(outside, none).alias("terms"))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span generalised to its kind, as in ``[email]``; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    step = lambda acc, s: F.when(s["start"] < acc["at"], F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["out"].alias("out"))).otherwise(
        F.struct(s["end"].alias("at"), F.concat(acc["out"], text.substr(acc["at"] + 1, s["start"] - acc["at"]), F.lit("["), s["kind"], F.lit("]")).alias("out"))
    )
    return F.aggregate(ordered, first, step, lambda acc: F.concat(acc["out"], text.substr(acc["at"] + 1, F.length(text))))
