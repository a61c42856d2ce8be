"""The document store's text-leaf form of a JSON document.

Rewriting every leaf of a document of any depth to text needs recursion over
the JSON tree, which Spark's higher-order functions cannot express for an
unbounded depth.  It is therefore one small helper applied by an Arrow-batched
pandas UDF: a pure per-document codec with no state, run inside Spark tasks.
"""

from __future__ import annotations

import json
import sys
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's helpers with the UDF, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _leaf(value):
    if isinstance(value, bool):
        return "1" if value else ""
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        text = format(Decimal(repr(value)), "f")
        return text[:-2] if text.endswith(".0") else text
    if value is None:
        return "null"
    return value


def _no_json(name: str):
    raise ValueError(f"{name} is not JSON")


def _rewrite(value):
    if isinstance(value, dict):
        return {k: _rewrite(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_rewrite(v) for v in value]
    return _leaf(value)


def normalise_text(text: str | None, template: str | None = None) -> str | None:
    """Drop top-level nulls, keep nesting, turn every leaf into text.

    A ``template`` (JSON text) is first set as the ``template`` attribute.
    Text that is not a JSON object is returned unchanged.
    """
    if text is None:
        return None
    try:
        doc = json.loads(text, parse_constant=_no_json)
    except ValueError:
        return text
    if not isinstance(doc, dict):
        return text
    if template is not None:
        doc["template"] = json.loads(template)
    out = {k: _rewrite(v) for k, v in doc.items() if v is not None}
    return json.dumps(out, ensure_ascii=False)


@F.pandas_udf(T.StringType())
def _normalise_udf(docs: pd.Series) -> pd.Series:
    return docs.map(normalise_text)


@F.pandas_udf(T.StringType())
def _normalise_with_template_udf(docs: pd.Series, templates: pd.Series) -> pd.Series:
    return pd.Series([normalise_text(d, t) for d, t in zip(docs, templates)], index=docs.index)


def normalise(doc: Column, template: Column | None = None) -> Column:
    """The text-leaf form of a document column (optionally with a template set first)."""
    if template is None:
        return _normalise_udf(doc)
    return _normalise_with_template_udf(doc, template)
