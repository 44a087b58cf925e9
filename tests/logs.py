"""Building small record logs for tests."""

import datetime as dt
import json

from tidelog.sources.logs import ENVELOPE

ORIGIN = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return ORIGIN + dt.timedelta(milliseconds=round(seconds * 1000))


def int_key(k):
    return None if k is None else int(k).to_bytes(4, "big", signed=True)


def text(s):
    return None if s is None else s.encode("utf-8")


def write_table(spark, folder, name, rows, topic=None):
    """rows: (key bytes, value bytes, partition, offset, timestamp)."""
    full = [(k, v, topic or name, p, o, ts) for k, v, p, o, ts in rows]
    spark.createDataFrame(full, ENVELOPE).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def status_value(key, status="S"):
    return json.dumps({"key": key, "status": status}).encode()


def utc(value: dt.datetime) -> dt.datetime:
    """A collected timestamp as an aware UTC datetime (naive means local time)."""
    return value.astimezone(dt.timezone.utc)
