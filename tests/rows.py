"""Comparing result rows from Spark, DuckDB and plain Python."""

import datetime as dt
from collections import Counter
from decimal import Decimal

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        v = v.astimezone(dt.timezone.utc)  # a naive value is the process's local time
        return (v - _EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, bool):
        return v
    return v


def bag(rows, columns=None):
    out = Counter()
    for r in rows:
        if isinstance(r, dict):
            vals = [r[c] for c in columns] if columns else list(r.values())
        elif hasattr(r, "asDict") and columns:
            d = r.asDict()
            vals = [d[c] for c in columns]
        else:
            vals = list(r)
        out[tuple(norm(v) for v in vals)] += 1
    return out


def spark_bag(df):
    return bag(df.collect(), df.columns)


def diff(a: Counter, b: Counter, limit: int = 5):
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return only_a, only_b
