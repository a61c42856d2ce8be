"""JSON documents in a form that is equal text for equal values.

Keys are sorted, white space goes, and numbers are told by value: 100, 100.0 and
1e2 are one number.  Numbers may have any size and stand at any depth, which is why this
is a small codec and not a column expression.
"""

from __future__ import annotations

import json
import sys
from decimal import Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Stands before a number; no text of a document can begin with it unescaped.
NUMBER = "\x00"
#: Documents that are taken apart together.
PIECE = 200
VALUES = T.StructType().add("value", T.StringType()).add("attributes", T.MapType(T.StringType(), T.StringType()))


def _number(text: str) -> str:
    value = Decimal(text)
    return NUMBER + (str(value.normalize()) if value else "0")


def _no_json(text: str) -> None:
    raise ValueError(text)


def _plain(value) -> str:
    return json.dumps(value, sort_keys=True, ensure_ascii=False, separators=(",", ":"))


def values_of(text: str | None) -> tuple[str | None, dict[str, str] | None]:
    """The whole document, and its top-level attributes if it is an object; a text that is not JSON stands for itself."""
    if text is None:
        return None, None
    try:
        value = json.loads(text, parse_int=_number, parse_float=_number, parse_constant=_no_json)
    except (ValueError, ArithmeticError, RecursionError):
        return text, None
    return _plain(value), {k: _plain(v) for k, v in value.items()} if isinstance(value, dict) else None


@F.arrow_udf(VALUES)
def json_values(docs: pa.Array) -> pa.Array:
    """(value, attributes) of each document, to compare documents and their attributes by value.

    Only ``PIECE`` documents at a time are Python objects, which take many times the room of their text.
    """
    kind = pa.struct([("value", pa.string()), ("attributes", pa.map_(pa.string(), pa.string()))])
    pieces = []
    for start in range(0, len(docs), PIECE):
        values = [values_of(doc) for doc in docs.slice(start, PIECE).to_pylist()]
        rows = [{"value": value, "attributes": None if found is None else list(found.items())} for value, found in values]
        pieces.append(pa.array(rows, kind))
    return pa.concat_arrays(pieces) if pieces else pa.array([], kind)
