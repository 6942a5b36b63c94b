"""Strict JSON checks for audit-log details.

A value is valid when it is exactly one well-formed JSON document (surrounding
whitespace allowed) and no object repeats a key at any depth. Spark's JSON readers
accept trailing text after the first document, so the check runs as a vectorised
pandas UDF over Arrow batches; it is a per-value helper and does no grouping.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

_LONG_MIN, _LONG_MAX = -(2 ** 63), 2 ** 63 - 1


class _DuplicateKey(ValueError):
    pass


def _pairs(pairs):
    seen = set()
    for k, _ in pairs:
        if k in seen:
            raise _DuplicateKey(k)
        seen.add(k)
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def _whole_number(digits: str):
    """Numbers beyond 64 bits stay unread: they are valid, but no id."""
    return int(digits) if len(digits) < 21 else float("inf")


_ATOM = re.compile(r'''[ \t\n\r]*(?:([][{}:,])|("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*")|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))''')


def _valid_nested(text: str) -> bool:
    """The same rules for documents nested too deeply for a recursive parser."""
    stack, expected, at = [], "value", 0
    end = len(text.rstrip(" \t\n\r"))
    while at < end:
        m = _ATOM.match(text, at)
        if not m or expected == "nothing":
            return False
        at, (sign, string, other) = m.end(), m.groups()
        if expected in ("value", "value or ]") and (string or other or sign in ("{", "[")):
            if sign:
                stack.append(set() if sign == "{" else None)
                expected = "key or }" if sign == "{" else "value or ]"
                continue
        elif expected in ("key", "key or }") and string:
            key = json.loads(string)
            if key in stack[-1]:
                return False
            stack[-1].add(key)
            expected = ":"
            continue
        elif expected == ":" and sign == ":":
            expected = "value"
            continue
        elif expected == "next" and sign == ",":
            expected = "value" if stack[-1] is None else "key"
            continue
        elif sign and stack and expected in ("next", "value or ]", "key or }") and sign == ("]" if stack[-1] is None else "}"):
            stack.pop()
        else:
            return False
        expected = "next" if stack else "nothing"
    return expected == "nothing"


def parse_strict(text: str):
    """(valid, document) for one string; NaN/Infinity and repeated keys are invalid.

    A document too deep for the parser has no target that could be read: it is (valid, None).
    """
    try:
        return True, json.loads(text, object_pairs_hook=_pairs, parse_constant=_reject_constant, parse_int=_whole_number)
    except ValueError:
        return False, None
    except RecursionError:
        return _valid_nested(text), None


def _target(doc):
    table = doc.get("table") if isinstance(doc, dict) else None
    ident = doc.get("id") if isinstance(doc, dict) else None
    table = table if isinstance(table, str) else None
    if not (isinstance(ident, int) and not isinstance(ident, bool) and _LONG_MIN <= ident <= _LONG_MAX):
        ident = None
    return table, ident


DETAILS_SCHEMA = StructType([
    StructField("valid", BooleanType()),
    StructField("json_table", StringType()),
    StructField("json_id", LongType()),
])


@F.pandas_udf(DETAILS_SCHEMA)
def _parse_details(texts: pd.Series) -> pd.DataFrame:
    valid, tables, ids = [], [], []
    for text in texts:
        if text is None or (isinstance(text, float) and pd.isna(text)):
            valid.append(None)
            tables.append(None)
            ids.append(None)
            continue
        ok, doc = parse_strict(text)
        t, i = _target(doc) if ok else (None, None)
        valid.append(ok)
        tables.append(t)
        ids.append(i)
    return pd.DataFrame({"valid": pd.array(valid, dtype="boolean"),
                         "json_table": pd.array(tables, dtype="string"),
                         "json_id": pd.array(ids, dtype="Int64")})


def parsed_details(col: str | Column) -> Column:
    """Struct (valid, json_table, json_id) of a JSON text column; all NULL for a NULL input."""
    c = F.col(col) if isinstance(col, str) else col
    return _parse_details(c)


def _ship_by_value() -> None:
    """Serialise this module's functions by value, so Python workers run them without the
    package installed on their path."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
