"""Batch commands against a keyed document table (code, doc).

Each command kind is a table of requests joined to the store by key, so a
batch of any size is one set of joins and aggregations rather than one
round trip per item.  Request order is (requested_at, request_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.functions import json_kinds as J
from lakeforge.functions.json_values import json_values
from lakeforge.operators.sequences import last_marker, with_previous

KEY = "code"
PROTECTED = ("code_synchronisations",)


def _order() -> Column:
    return F.struct("requested_at", "request_id")


def requests_of(requests: DataFrame, action: str) -> DataFrame:
    return requests.where(F.col("action") == action)


def _object_payload(requests: DataFrame) -> DataFrame:
    """Requests with a non-NULL code and a payload that is a JSON object."""
    return requests.where(F.col(KEY).isNotNull() & J.object_text(F.col("payload")))


def get_documents(store: DataFrame, codes: DataFrame) -> DataFrame:
    """Items whose code equals one of ``codes`` exactly; each item once, misses give nothing."""
    wanted = codes.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    return store.join(wanted, KEY, "left_semi")


def get_documents_by_id(store: DataFrame, ids: DataFrame) -> DataFrame:
    """(form_id, code) for items whose top-level id is that integer (or its digit text)."""
    id_v = J.field(J.parse(F.col("doc")), "id")
    s = F.schema_of_variant(id_v)
    text = F.variant_get(id_v, "$", "string")
    item_id = F.when(s == "BIGINT", F.try_variant_get(id_v, "$", "bigint")).when(
        (s == "STRING") & text.rlike(r"^[0-9]+\z"), text.try_cast("bigint")
    )
    items = store.select(KEY, item_id.alias("form_id")).where(F.col("form_id").isNotNull())
    return items.join(ids.select("form_id").distinct(), "form_id").select("form_id", KEY)


def delete_documents(store: DataFrame, codes: DataFrame) -> DataFrame:
    """The store without items whose code equals a delete code; unknown codes are no-ops."""
    gone = codes.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    return store.join(gone, KEY, "left_anti")


def last_puts(puts: DataFrame) -> DataFrame:
    """Per code, the payload of its last valid put."""
    valid = _object_payload(puts)
    return valid.groupBy(KEY).agg(F.max_by("payload", _order()).alias("doc"))


def put_documents(store: DataFrame, puts: DataFrame) -> DataFrame:
    """Insert or wholly replace items with their last put; other items stay."""
    new = last_puts(puts)
    return store.join(new.select(KEY), KEY, "left_anti").unionByName(new.select(KEY, "doc"))


def patch_sets(patches: DataFrame) -> DataFrame:
    """Per patched code: a map of attribute -> last value (JSON types kept), possibly empty."""
    valid = _object_payload(patches).select(KEY, "requested_at", "request_id", J.as_map(J.parse(F.col("payload"))).alias("_m"))
    entries = valid.select(KEY, "requested_at", "request_id", F.explode_outer("_m").alias("attr", "value"))
    entries = entries.where(F.col("attr").isNull() | ~F.col("attr").isin(*PROTECTED))
    last = entries.where(F.col("attr").isNotNull()).groupBy(KEY, "attr").agg(F.max_by(F.to_json("value"), _order()).alias("value"))
    per_code = last.groupBy(KEY).agg(F.map_from_entries(F.collect_list(F.struct("attr", "value"))).alias("_set"))
    codes = valid.select(KEY).distinct()
    return codes.join(per_code, KEY, "left").withColumn(
        "_set", F.coalesce("_set", F.create_map().cast("map<string,string>"))
    )


def apply_patch(doc: Column, patch: Column) -> Column:
    """JSON text of ``doc`` with the attributes of ``patch`` (attribute -> JSON text) set."""
    old = F.coalesce(J.as_map(J.parse(doc)), F.create_map().cast("map<string,variant>"))
    new = F.transform_values(patch, lambda k, v: F.parse_json(v))
    kept = F.map_filter(old, lambda k, v: ~F.array_contains(F.map_keys(new), k))
    return F.to_json(F.map_concat(kept, new))


def patch_documents(store: DataFrame, patches: DataFrame) -> DataFrame:
    """Set top-level attributes, last patch per attribute winning; a missing item is created."""
    sets = patch_sets(patches)
    joined = store.join(sets, KEY, "full_outer")
    doc = F.when(F.col("_set").isNull(), F.col("doc")).otherwise(apply_patch(F.col("doc"), F.col("_set")))
    return joined.select(KEY, doc.alias("doc"))


def effective(requests: DataFrame) -> DataFrame:
    """Adds ``applied``: false for a NULL code or a put or patch whose payload is not an object."""
    needs_object = F.col("action").isin("put", "patch")
    applied = F.col(KEY).isNotNull() & (~needs_object | J.object_text(F.col("payload")))
    return requests.withColumn("applied", F.coalesce(applied, F.lit(False)))


def apply_requests(store: DataFrame, requests: DataFrame) -> DataFrame:
    """The store after applying every request in order, each to the store the previous one left.

    Per code only the last put or delete matters (it resets the item), plus
    the patches after it, last value per attribute; so the sequential result
    is computed with aggregations by code, with no per-code loop.
    """
    reqs = effective(requests).where("applied")
    resets = reqs.where(F.col("action").isin("put", "delete")).groupBy(KEY).agg(
        F.max_by(F.struct("action", "payload"), _order()).alias("_reset"), F.max(_order()).alias("_reset_at")
    )
    patches = reqs.where(F.col("action") == "patch").join(resets.select(KEY, "_reset_at"), KEY, "left")
    patches = patches.where(F.col("_reset_at").isNull() | (_order() > F.col("_reset_at")))
    sets = patch_sets(patches.drop("_reset_at"))
    joined = store.join(resets, KEY, "full_outer").join(sets, KEY, "full_outer")
    base = (
        F.when(F.col("_reset").isNull(), F.col("doc"))
        .when(F.col("_reset.action") == "put", F.col("_reset.payload"))
    )
    doc = F.when(F.col("_set").isNull(), base).otherwise(apply_patch(base, F.col("_set")))
    return joined.select(KEY, doc.alias("doc")).where(F.col("doc").isNotNull())


def request_outcomes(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: whether its item existed just before and just after it, and whether it applied.

    Existence changes only on applied puts, patches (true) and deletes
    (false).  Each code's sequence is split by request minute (see
    ``sequences``) so a hot code is not one task.
    """
    reqs = effective(requests)
    present = store.select(KEY).distinct().withColumn("_initial", F.lit(True))
    reqs = reqs.join(present, KEY, "left").withColumn("_initial", F.coalesce("_initial", F.lit(False)))
    sets = F.col("applied") & F.col("action").isin("put", "patch", "delete")
    order = ["requested_at", "request_id"]
    reqs = reqs.withColumn("_mark", F.when(sets, F.struct(*[F.col(c) for c in order], (F.col("action") != "delete").alias("s"))))
    minute = F.date_trunc("minute", "requested_at")
    keyed = reqs.where(F.col(KEY).isNotNull())
    keyed = last_marker(keyed, KEY, minute, order, "_mark", "_after_mark")
    keyed = keyed.withColumn("exists_after", F.coalesce(F.col("_after_mark.s"), F.col("_initial")))
    keyed = with_previous(keyed, KEY, minute, order, ["exists_after"])
    keyed = keyed.withColumn("existed_before", F.coalesce(F.col("prev_exists_after"), F.col("_initial")))
    unkeyed = reqs.where(F.col(KEY).isNull()).withColumns(
        {"existed_before": F.lit(False), "exists_after": F.lit(False)}
    )
    cols = ["request_id", "action", "existed_before", "exists_after", "applied"]
    return keyed.select(*cols).unionByName(unkeyed.select(*cols))


def snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Codes whose item was added, removed or changed (docs compared as JSON, numbers by value)."""
    b = before.select(KEY, json_values("doc")["value"].alias("_b"))
    a = after.select(KEY, json_values("doc")["value"].alias("_a"))
    j = b.join(a, KEY, "full_outer")
    change = (
        F.when(F.col("_b").isNull(), F.lit("added"))
        .when(F.col("_a").isNull(), F.lit("removed"))
        .when(F.col("_a") != F.col("_b"), F.lit("changed"))
    )
    return j.select(KEY, change.alias("change")).where(F.col("change").isNotNull())


def drift(store: DataFrame, wanted: DataFrame) -> DataFrame:
    """How the store differs from the items wanted in it: (code, status, attributes), one row per code.

    ``status`` is missing, unlisted (only the store has it), current or outdated; ``attributes`` counts
    the top-level attributes to add, remove or change, compared by JSON value.
    """
    read = lambda df, side: df.select(KEY, F.lit(True).alias(f"_in_{side}"), json_values("doc").alias(f"_{side}"))
    both = read(store, "store").join(read(wanted, "wanted"), KEY, "full_outer")
    none = F.create_map().cast("map<string,string>")
    has, needs = (F.coalesce(F.col(f"_{side}.attributes"), none) for side in ("store", "wanted"))
    equal = F.size(F.filter(F.map_keys(needs), lambda k: F.coalesce(F.try_element_at(has, k) == F.try_element_at(needs, k), F.lit(False))))
    differing = F.size(F.array_union(F.map_keys(has), F.map_keys(needs))) - equal
    status = (
        F.when(F.col("_in_store").isNull(), "missing").when(F.col("_in_wanted").isNull(), "unlisted")
        .when(F.col("_store.value") == F.col("_wanted.value"), "current").otherwise("outdated")
    )
    return both.select(KEY, status.alias("status"), F.when(status == "unlisted", 0).otherwise(differing).cast("long").alias("attributes"))
