"""Kind tests and conversions for schemaless JSON held as Spark variants.

A typed ``from_json`` silently turns a number into text for a string field,
so documents and events are parsed to ``VariantType`` and every value's JSON
kind is tested before it is used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON kinds reported by json_kind.
KINDS = ("string", "number", "boolean", "null", "object", "array")


#: Ends the list that parse() wraps around a text; no text holds it.
END_MARK = "end-of-json-text-5b1f0c"


def listed(text: Column) -> Column:
    """The text as the first element of a list that ends with a mark, to be read by ``listed_value``."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))


def listed_value(v: Column) -> Column:
    """The one JSON value of a text read by ``listed``; NULL when the text as a whole is not one."""
    return F.when(F.try_variant_get(v, "$[1]", "string") == END_MARK, F.variant_get(v, "$[0]", "variant"))


def parse(text: Column) -> Column:
    """Text to variant; NULL when the text as a whole is not one valid JSON value.

    Spark's parser ignores what follows the first value.  The text is
    therefore parsed as the first element of a list, and the mark behind it must
    come second: junk, a second value or a stray bracket displaces it.
    """
    return listed_value(listed(text))


def field(v: Column, name: str) -> Column:
    """The top-level attribute ``name`` of an object variant (NULL when absent)."""
    return F.variant_get(v, _path(name), "variant")


def _path(name: str) -> str:
    if name.replace("_", "").isalnum():
        return f"$.{name}"
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def json_kind(v: Column) -> Column:
    """One of KINDS, or NULL for a missing value."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit("null"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))


def object_text(text: Column) -> Column:
    """True when the text is one valid JSON object, white space around allowed."""
    return F.coalesce(
        text.rlike(r"^[ \t\r\n]*\{") & parse(text).isNotNull(), F.lit(False)
    )


def as_array(v: Column) -> Column:
    """An array variant as ``array<variant>``, else NULL."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_map(v: Column) -> Column:
    """An object variant as ``map<string, variant>``, else NULL."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def is_truthy(v: Column) -> Column:
    """Present and truthy in the sync's sense.

    Falsy: missing, null, false, 0, 0.0, "", "0", an empty array or an empty
    object.
    """
    s = F.schema_of_variant(v)
    num = F.try_variant_get(v, "$", "double")
    text = F.variant_get(v, "$", "string")
    arr = F.try_variant_get(v, "$", "array<variant>")
    obj = F.try_variant_get(v, "$", "map<string,variant>")
    kind = json_kind(v)
    return F.coalesce(
        F.when(v.isNull(), False)
        .when(kind == "null", False)
        .when(kind == "boolean", F.variant_get(v, "$", "boolean"))
        .when(kind == "number", num != 0.0)
        .when(kind == "string", ~text.isin("", "0"))
        .when(kind == "array", F.size(arr) > 0)
        .when(kind == "object", F.size(obj) > 0)
        .otherwise(s.isNotNull()),
        F.lit(False),
    )


def integral_id(v: Column) -> Column:
    """An integral JSON number, or text of decimal digits, as a 64-bit integer; else NULL."""
    s = F.schema_of_variant(v)
    text = F.variant_get(v, "$", "string")
    d = F.try_variant_get(v, "$", "double")
    fractional = s.startswith("DECIMAL") | (s == "DOUBLE")
    return (
        F.when(s == "BIGINT", F.try_variant_get(v, "$", "bigint"))
        .when(fractional & (d == F.floor(d)), F.try_variant_get(v, "$", "bigint"))
        .when((s == "STRING") & text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
    )
