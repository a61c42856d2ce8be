"""Saved form-listing responses: unwrapping, validation, templates and the store sync."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.functions import json_kinds as J
from lakeforge.functions.text_leaves import normalise
from lakeforge.operators.dedupe import dedupe_by_key

EMPTY_TEMPLATE = "[]"


def envelope(body: Column) -> Column:
    """The listed array of a response body: a bare array, else ``data``, else ``myforms``; NULL if none."""
    v = J.parse(body)
    return F.coalesce(
        J.as_array(v),
        F.try_variant_get(v, "$.data", "array<variant>"),
        F.try_variant_get(v, "$.myforms", "array<variant>"),
    )


def unwrap(listing: DataFrame) -> DataFrame:
    """One row per listed element: response_id, fetched_at, position and the element as a variant."""
    rows = listing.select("response_id", "fetched_at", envelope(F.col("body")).alias("_arr")).where(F.col("_arr").isNotNull())
    return rows.select("response_id", "fetched_at", F.posexplode("_arr").alias("position", "form_v")).withColumn(
        "position", F.col("position").cast("int")
    )


def envelope_errors(listing: DataFrame) -> DataFrame:
    """Responses whose body has no recognised envelope (reported, never silently dropped)."""
    v = J.parse(F.col("body"))
    reason = F.when(v.isNull(), F.lit("unparseable")).otherwise(F.lit("unknown_envelope"))
    return listing.where(envelope(F.col("body")).isNull()).select("response_id", "fetched_at", reason.alias("reason"))


def as_text(forms: DataFrame) -> DataFrame:
    return forms.select("response_id", "position", F.to_json("form_v").alias("form"))


def _code_text(v: Column) -> Column:
    kind = J.json_kind(v)
    number, value = F.variant_get(v, "$", "string"), F.variant_get(v, "$", "double")
    whole = number.rlike("[.E]") & (value == F.floor(value)) & (F.abs(value) < 1e18)
    return (
        F.when(kind == "string", F.variant_get(v, "$", "string"))
        .when(kind == "boolean", F.when(F.variant_get(v, "$", "boolean"), F.lit("1")).otherwise(F.lit("")))
        .when(kind == "number", F.when(whole, value.cast("bigint").cast("string")).otherwise(number))
        .when(kind.isin("array", "object"), F.to_json(v))
    )


def classify(forms: DataFrame) -> DataFrame:
    """Adds form_id, code and reason (NULL when valid): not_object, bad_id or bad_code."""
    v = F.col("form_v")
    id_v = J.field(v, "id")
    code_v = J.field(v, "code_synchronisations")
    reason = (
        F.when(~J.is_object(v), F.lit("not_object"))
        .when(~J.is_truthy(id_v), F.lit("bad_id"))
        .when(~J.is_truthy(code_v), F.lit("bad_code"))
    )
    return forms.withColumns({"form_id": J.integral_id(id_v), "code": _code_text(code_v), "reason": reason})


def valid_forms(forms: DataFrame) -> DataFrame:
    """Elements whose id and sync code are present and truthy."""
    return classify(forms).where(F.col("reason").isNull()).drop("reason")


def rejected_forms(forms: DataFrame) -> DataFrame:
    """Elements the sync skips, with the first failing reason."""
    return classify(forms).where(F.col("reason").isNotNull()).select("response_id", "position", "reason")


def latest_details(details: DataFrame) -> DataFrame:
    """One detail response per form_id: the latest fetch, ties to the greatest body."""
    return dedupe_by_key(details.select("form_id", "fetched_at", "body"), ["form_id"], ["fetched_at", "body"])


def detail_template(body: Column) -> Column:
    """``myform.decode_template`` of a detail body as JSON text; NULL when unusable."""
    t = F.variant_get(J.parse(body), "$.myform.decode_template", "variant")
    return F.when(t.isNotNull() & (F.schema_of_variant(t) != "VOID"), F.to_json(t))


def attach_templates(valid: DataFrame, details: DataFrame) -> DataFrame:
    """Each valid form with the template of its latest detail, or an empty array."""
    d = latest_details(details).select(F.col("form_id").alias("_fid"), detail_template(F.col("body")).alias("_tpl"))
    joined = valid.join(d, valid["form_id"] == d["_fid"], "left")
    return joined.withColumn("template", F.coalesce(F.col("_tpl"), F.lit(EMPTY_TEMPLATE))).drop("_fid", "_tpl")


def sync_items(attached: DataFrame) -> DataFrame:
    """Store items written by a sync: one per code, the last in listing order winning.

    Each item is the listed element with ``template`` set, in text-leaf form.
    """
    order = F.struct("fetched_at", "response_id", "position")
    latest = attached.groupBy("code").agg(F.max_by(F.struct(F.to_json("form_v").alias("f"), "template"), order).alias("_w"))
    return latest.select("code", normalise(F.col("_w.f"), F.col("_w.template")).alias("doc"))


def upsert(store: DataFrame, items: DataFrame, key: str = "code") -> DataFrame:
    """Replace or insert whole items by key; items not written stay unchanged."""
    kept = store.join(items.select(key), key, "left_anti")
    return kept.unionByName(items.select(key, "doc"))


def forms_without_detail(valid: DataFrame, details: DataFrame) -> DataFrame:
    """Distinct non-NULL form ids of valid forms with no detail response at all."""
    ids = valid.where(F.col("form_id").isNotNull()).select("form_id").distinct()
    return ids.join(details.select("form_id").distinct(), "form_id", "left_anti")


def duplicate_codes(valid: DataFrame) -> DataFrame:
    """Codes carried by at least two distinct form ids, with forms and listings counted."""
    out = valid.groupBy("code").agg(
        F.count_distinct("form_id").alias("forms"), F.count(F.lit(1)).alias("listings")
    )
    return out.where(F.col("forms") >= 2)


def filter_listing(forms: DataFrame, types: list[str], parent_form_id: int) -> DataFrame:
    """Object elements of the given types under one parent (number or digit text)."""
    v = F.col("form_v")
    type_text = F.when(F.schema_of_variant(J.field(v, "type")) == "STRING", F.variant_get(v, "$.type", "string"))
    parent = J.integral_id(J.field(v, "parent_form_id"))
    kept = forms.where(J.is_object(v) & type_text.isin(*types) & (parent == parent_form_id))
    return kept.select("response_id", "position", J.integral_id(J.field(v, "id")).alias("form_id"), type_text.alias("type"))
