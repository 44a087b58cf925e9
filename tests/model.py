"""A plain-Python statement of what each job returns, for brute-force checks.

Slow and single-threaded on purpose: it follows the rules record by record,
with no shared code with the Spark jobs.
"""

import datetime as dt
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc
I32 = (-(2 ** 31), 2 ** 31 - 1)


def records(folder, table):
    rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen[(r["topic"], r["partition"], r["offset"])] = r
    return list(seen.values())


def text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def int32(b):
    return None if b is None or len(b) != 4 else int.from_bytes(bytes(b), "big", signed=True)


def java_split(s):
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def decode(value, fields):
    """('tombstone'|'malformed'|'decoded', dict|None) under the strict JSON rules."""
    if value is None:
        return "tombstone", None
    t = text(value)
    if t.strip() == "null":
        return "tombstone", None
    try:
        obj = json.loads(t)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    out = {}
    for name, kind in fields:
        v = obj.get(name)
        if v is None:
            out[name] = None
        elif kind == "int":
            if isinstance(v, bool) or not isinstance(v, int) or not (I32[0] <= v <= I32[1]):
                return "malformed", None
            out[name] = v
        else:
            if not isinstance(v, str):
                return "malformed", None
            out[name] = v
    return "decoded", out


IMPRESSION = [("id", "int"), ("some_num", "int"), ("name", "str"), ("type", "str")]
STATUS = [("key", "int"), ("status", "str")]
PAYLOAD = [("key", "int"), ("data", "str")]


def word_count(recs):
    c = Counter()
    for r in recs:
        if r["value"] is not None:
            c.update(java_split(text(r["value"]).lower()))
    return c


def seek(recs, at):
    starts = {}
    for r in recs:
        if r["timestamp"] >= at:
            p = r["partition"]
            if p not in starts or r["offset"] < starts[p][0]:
                starts[p] = (r["offset"], r["timestamp"])
    return starts


def replay(recs, at):
    starts = seek(recs, at)
    return [r for r in recs if r["partition"] in starts and r["offset"] >= starts[r["partition"]][0]]


def join_side(recs):
    out = []
    for r in recs:
        k = int32(r["key"])
        status, d = decode(r["value"], STATUS)
        if k is not None and status == "decoded":
            out.append((k, d["key"], d["status"], r["timestamp"], r["partition"], r["offset"]))
    return out


def band_join(left, right, distance_s, how):
    d = dt.timedelta(seconds=distance_s)
    by_key = defaultdict(list)
    for r in right:
        by_key[r[0]].append(r)
    rows, matched_right = [], set()
    for l in left:
        hit = False
        for r in by_key.get(l[0], []):
            if abs(l[3] - r[3]) <= d:
                hit = True
                matched_right.add((r[4], r[5]))
                rows.append((l[0], l[1], r[1], l[2], r[2], max(l[3], r[3]), l[4], l[5], r[4], r[5]))
        if not hit and how in ("left", "full"):
            rows.append((l[0], l[1], None, l[2], None, l[3], l[4], l[5], None, None))
    if how == "full":
        for r in right:
            if (r[4], r[5]) not in matched_right:
                rows.append((r[0], None, r[1], None, r[2], r[3], None, None, r[4], r[5]))
    return rows


def tick_tags(recs):
    counted = [r for r in recs if r["value"] is not None]
    counted.sort(key=lambda r: (r["partition"], r["offset"]))
    out, cur, best = [], None, None
    for r in counted:
        if r["partition"] != cur:
            cur, best = r["partition"], None
        best = r["timestamp"] if best is None else max(best, r["timestamp"])
        ms = (r["timestamp"] - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(milliseconds=1)
        ws = ms - ms % 10_000
        st = (best - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(milliseconds=1)
        out.append(dict(r, ws=ws, st=st, late=ws + 10_000 <= st, late_grace=ws + 20_000 <= st))
    return out
