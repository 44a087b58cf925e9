"""Current statuses, changed entities, moved logs and the time index against plain Python and their own laws."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tests import model as M
from tests.rows import bag, diff, spark_bag
from tidelog.operators.replay import replay_with_index, seek_with_index
from tidelog.plans import entities, profile, status
from tidelog.plans.common import ENTITY_LOG, load_log
from tidelog.session import session_conf

FOLDERS = ["odd", "sf0.01"]
STATUS = [("key", "int"), ("status", "string")]
IMPRESSION = [("id", "int"), ("some_num", "int"), ("name", "string"), ("type", "string")]


@pytest.mark.parametrize("folder", FOLDERS)
def test_current_statuses(spark, root, folder):
    latest = defaultdict(dict)
    for side, table in enumerate(("status_log_a", "status_log_b")):
        for r in M.records(f"{root}/{folder}", table):
            kind, fields = M.decode(r["value"], STATUS)
            key = M.int32(r["key"])
            if key is not None and kind != "malformed":
                found = ((r["timestamp"], r["partition"], r["offset"]), kind, fields and fields["status"])
                latest[key][side] = max(latest[key].get(side, found), found, key=lambda v: v[0])
    want = []
    for key, sides in latest.items():
        shown = [(s[2], s[0][0]) if s and s[1] == "decoded" else (None, None) for s in (sides.get(0), sides.get(1))]
        if any(time for _, time in shown):
            want.append((key, *shown[0], *shown[1]))
    got = spark_bag(status.status_current_table(spark, f"{root}/{folder}"))
    assert got == bag(want), diff(got, bag(want))


def snapshot(recs, at):
    rows = {}
    for r in sorted(recs, key=lambda r: r["offset"]):
        if r["key"] is not None and r["timestamp"] <= at:
            rows[r["partition"], bytes(r["key"])] = r["value"]
    return {k: bytes(v) for k, v in rows.items() if v is not None}


def changed_entities(recs, since, until):
    old, new = snapshot(recs, since), snapshot(recs, until)
    for key in {*old, *new}:
        a, b = old.get(key), new.get(key)
        (kind_a, fields_a), (kind_b, fields_b) = M.decode(a, IMPRESSION), M.decode(b, IMPRESSION)
        names = None
        if a is not None and b is not None:
            if kind_a == kind_b == "decoded":
                names = tuple(n for n, _ in IMPRESSION if fields_a[n] != fields_b[n])
            if names == () or (names is None and a == b):
                continue
        yield *key, "added" if a is None else "removed" if b is None else "changed", a, b, names


@pytest.mark.parametrize("partitions", [1, 6])
def test_moved_log(spark, root, partitions):
    log = status.status_logs(spark, f"{root}/sf0.01")[0]
    rows = status.repartitioned(log, partitions).collect()
    source = {(r["partition"], r["offset"]): (r["key"], r["value"]) for r in M.records(f"{root}/sf0.01", "status_log_a")}
    assert {(r.source_partition, r.source_offset): (r.key, r.value) for r in rows} == source and len(rows) == len(source)
    places = defaultdict(list)
    for r in rows:
        places[r.partition].append(r)
    homes = defaultdict(set)
    for number, held in places.items():
        held.sort(key=lambda r: r.offset)
        assert 0 <= number < partitions and [r.offset for r in held] == list(range(len(held)))
        last = {}
        for r in held:
            if r.key is not None:
                homes[bytes(r.key)].add(number)
                place = last.get((r.key, r.source_partition), -1)
                assert r.source_offset > place
                last[r.key, r.source_partition] = r.source_offset
    assert all(len(h) == 1 for h in homes.values())
    keys = Counter(next(iter(h)) for h in homes.values())
    assert max(keys.values()) <= 2 * len(homes) / partitions


@pytest.mark.parametrize("at", ["2026-02-01T00:00:00", "2026-03-05T12:00:00", "2026-03-05T12:34:56.789", "2026-03-08T23:10:00", "2027-01-01T00:30:00"])
def test_replay_from_the_time_index(spark, root, at):
    data = f"{root}/sf0.01"
    index = profile.log_time_index(spark, data).where("topic = 'impressions'")
    log, instant = load_log(spark, data, ENTITY_LOG), dt.datetime.fromisoformat(f"{at}+00:00")
    starts = seek_with_index(log, index, instant)
    assert spark_bag(starts.drop("topic")) == spark_bag(entities.offsets_for_time(spark, data, f"{at}Z"))
    replayed = replay_with_index(log, index, instant).distinct().select("key", "value", "partition", "offset", "timestamp")
    assert spark_bag(replayed) == spark_bag(entities.replay_from_time(spark, data, f"{at}Z"))


def test_a_replay_from_the_index_skips_what_lies_before(spark, root):
    log = load_log(spark, f"{root}/sf0.01", ENTITY_LOG)
    index = profile.log_time_index(spark, f"{root}/sf0.01").where("topic = 'impressions' AND partition = 0")
    with session_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = replay_with_index(log, index, dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc))._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(offset," in plan.split("PushedFilters")[1]
