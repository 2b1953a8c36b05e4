"""Helpers for building small inputs and comparing result sets."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

from pyspark.sql import DataFrame, SparkSession

from paycurrent.schemas import TABLES


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=False))
    if isinstance(v, (list, tuple)):
        return json.dumps([norm(x) for x in v], sort_keys=True, default=str)
    if isinstance(v, dict):
        return json.dumps({k: norm(x) for k, x in v.items()}, sort_keys=True, default=str)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def rows_of(df: DataFrame, cols: list[str] | None = None) -> list[tuple]:
    cols = cols or df.columns
    out = [tuple(norm(r[c]) for c in cols) for r in df.collect()]
    return sorted(out, key=lambda t: json.dumps(t, default=str))


def duck_rows(con, sql: str, cols: list[str]) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    out = [tuple(norm(r[i]) for i in idx) for r in res.fetchall()]
    return sorted(out, key=lambda t: json.dumps(t, default=str))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A table with its declared schema; columns missing from the dicts are null."""
    schema = TABLES[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def net_doc(amount) -> str:
    return json.dumps({"monto_depositar": float(amount)})
