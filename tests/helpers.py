"""Shared test helpers: typed frames from rows, DuckDB over a table folder, row comparison."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import duckdb

from clinicflow.sources.schemas import PATIENT_SERVICE_DDL, TABLES, columns_of, schema_of


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame of ``table`` with its declared schema; missing columns are NULL."""
    cols = columns_of(table)
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema_of(table))


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in [*TABLES, *PATIENT_SERVICE_DDL]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def d(text: str) -> date:
    return date.fromisoformat(text)
