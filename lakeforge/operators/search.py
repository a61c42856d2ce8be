"""Full-table search and profiling of schemaless documents.

Templates are read as variants and every value's kind is tested, so the
number 7 never matches the term "7" and a template that is not an array
matches nothing.  All tests are higher-order functions evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.functions import json_kinds as J

TEMPLATE = "decode_template"


def _string_field(e: Column, name: str) -> Column:
    """Attribute ``name`` of variant ``e`` when it is a JSON string, else NULL."""
    f = F.variant_get(e, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(f) == "STRING", F.variant_get(f, "$", "string"))


def _array_at(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "array<variant>")


def field_values(v: Column, path: str = TEMPLATE) -> Column:
    """The string ``field_value``s of the objects directly in the array at ``path`` of ``v``."""
    items = F.coalesce(_array_at(v, path), F.array().cast("array<variant>"))
    return F.filter(F.transform(items, lambda e: _string_field(e, "field_value")), lambda s: s.isNotNull())


def section_values(v: Column, path: str = TEMPLATE) -> Column:
    """The string ``field_value``s of the objects inside each element's ``sections`` array."""
    items = F.coalesce(_array_at(v, path), F.array().cast("array<variant>"))
    per_item = F.transform(items, lambda e: F.coalesce(_array_at(e, "sections"), F.array().cast("array<variant>")))
    fields = F.flatten(per_item)
    return F.filter(F.transform(fields, lambda e: _string_field(e, "field_value")), lambda s: s.isNotNull())


def contains_term(values: Column, term: str) -> Column:
    """True when any string contains ``term`` literally (case-sensitive, no normalisation)."""
    return F.coalesce(F.exists(values, lambda s: F.instr(s, F.lit(term)) > 0), F.lit(False))


def one_level_match(doc: Column, term: str) -> Column:
    return contains_term(field_values(J.parse(doc)), term)


def two_level_match(doc: Column, term: str) -> Column:
    return contains_term(section_values(J.parse(doc)), term)


def search_documents(docs: DataFrame, term: str, doc: str = "doc") -> DataFrame:
    """Items whose template fields contain ``term``; each item at most once, no cap."""
    return docs.where(one_level_match(F.col(doc), term))


def search_stats(docs: DataFrame, term: str, doc: str = "doc") -> DataFrame:
    """Documents scanned and matched, over the whole table (partial then final count)."""
    return docs.agg(
        F.count(F.lit(1)).alias("scanned"),
        F.count_if(one_level_match(F.col(doc), term)).alias("matched"),
    )


def top_matches(matches: DataFrame, n: int, key: str = "code") -> DataFrame:
    """The n matches with the smallest key (code-point order), ranked 1..n; one global cap."""
    top = matches.orderBy(key).limit(n)
    return top.select(F.row_number().over(Window.orderBy(key)).alias("rank"), *matches.columns)


def batch_terms(docs: DataFrame, terms: list[str], key: str = "code", doc: str = "doc") -> DataFrame:
    """(term, key) for every item matching each term, with one parse of each document."""
    values = field_values(J.parse(F.col(doc)))
    hits = F.array(*[F.when(contains_term(F.col("_values"), t), F.lit(t)) for t in terms])
    out = docs.select(key, values.alias("_values")).select(key, F.explode(F.filter(hits, lambda t: t.isNotNull())).alias("term"))
    return out.select("term", key)


def template_field_index(docs: DataFrame, key: str = "code", doc: str = "doc") -> DataFrame:
    """Every string field value of stored templates, at both depths, with its position."""
    items = docs.select(key, _array_at(J.parse(F.col(doc)), TEMPLATE).alias("_t")).where(F.col("_t").isNotNull())
    elems = items.select(key, F.posexplode("_t").alias("item_index", "_e"))
    fields = elems.select(
        key,
        F.lit("field").alias("level"),
        "item_index",
        F.lit(None).cast("int").alias("section_index"),
        _string_field(F.col("_e"), "field_value").alias("field_value"),
    ).where(F.col("field_value").isNotNull())
    sections = elems.select(key, "item_index", F.posexplode(_array_at(F.col("_e"), "sections")).alias("section_index", "_s"))
    nested = sections.select(
        key,
        F.lit("section").alias("level"),
        "item_index",
        "section_index",
        _string_field(F.col("_s"), "field_value").alias("field_value"),
    ).where(F.col("field_value").isNotNull())
    return fields.unionByName(nested).select(key, "level", F.col("item_index").cast("int"), F.col("section_index").cast("int"), "field_value")


def attribute_profile(docs: DataFrame, doc: str = "doc") -> DataFrame:
    """(attribute, JSON kind, items) over the top-level attributes of object documents."""
    objects = docs.where(J.object_text(F.col(doc))).select(J.as_map(J.parse(F.col(doc))).alias("_m"))
    attrs = objects.select(F.explode("_m").alias("attribute", "_v"))
    return attrs.groupBy("attribute", J.json_kind(F.col("_v")).alias("kind")).agg(F.count(F.lit(1)).alias("items"))
