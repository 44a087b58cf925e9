"""Sessions, trending words, join distances and published tables against plain Python and their own laws."""

import json
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests import model as M
from tests.logs import at, text, write_table
from tests.rows import bag, diff, spark_bag
from tidelog.plans import sessions, status, words

FOLDERS = ["odd", "sf0.01"]


def sessions_of(ticks):
    """(device, start, end, ticks, mean reading) of (device, time, reading) rows."""
    found, by_device = [], defaultdict(list)
    for device, time, reading in ticks:
        by_device[device].append((time, reading))
    for device, rows in by_device.items():
        runs = []
        for time, reading in sorted(rows, key=lambda r: r[0]):
            if not runs or time - runs[-1][-1][0] > timedelta(seconds=10):
                runs.append([])
            runs[-1].append((time, reading))
        for run in runs:
            known = [r for _, r in run if r is not None]
            found.append((device, run[0][0], run[-1][0], len(run), round(sum(known) / len(known), 6) if known else None))
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_device_sessions(spark, root, folder):
    import re
    ticks = []
    for r in M.records(f"{root}/{folder}", "tick_log"):
        if r["key"] is not None and r["value"] is not None:
            m = re.fullmatch(r"[0-9]+,(-?[0-9]+(?:\.[0-9]+)?)", M.text(r["value"]))
            ticks.append((M.text(r["key"]), r["timestamp"], float(m[1]) if m else None))
    got = sessions.device_sessions(spark, f"{root}/{folder}").withColumn("avg_reading", F.round("avg_reading", 6))
    got, want = spark_bag(got), bag(sessions_of(ticks))
    assert {k[:4] for k in got} == {k[:4] for k in want}
    means = {k[:2]: k[4] for k in got}
    assert all(means[k[:2]] == pytest.approx(k[4], abs=2e-6) for k in want)


def test_sessions_end_after_more_than_ten_seconds_and_cross_hours(spark, scratch):
    times = [3590, 3600, 3610, 3620.001, 3620.001, 11000, 3595]
    write_table(spark, scratch, "tick_log", [(b"d", text(f"{i},{i}"), i % 2, i, at(t)) for i, t in enumerate(times)])
    rows = sorted(tuple(r) for r in sessions.device_sessions(spark, scratch).select("ticks", "avg_reading").collect())
    assert rows == [(1, 5.0), (2, 3.5), (4, 2.25)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_words_per_day(spark, root, folder):
    counts = Counter()
    for r in M.records(f"{root}/{folder}", "text_lines"):
        if r["value"] is not None:
            counts.update((r["timestamp"].astimezone(M.UTC).date(), w) for w in M.java_split(M.text(r["value"]).lower()))
    by_day = defaultdict(list)
    for (day, _), n in counts.items():
        by_day[day].append(n)
    want = []
    for (day, word), n in counts.items():
        rank = 1 + sum(m > n for m in by_day[day])
        if rank <= 20:
            want.append((day, word, rank, n, counts.get((day - timedelta(days=1), word), 0)))
    got, want = spark_bag(words.top_words_per_day(spark, f"{root}/{folder}")), bag(want)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_join_distances_agree_with_the_joins(spark, root, folder):
    data = f"{root}/{folder}"
    report = {r.distance_s: r for r in status.join_distance_report(spark, data).collect()}
    assert sorted(report) == [10, 20, 30]
    for d, r in report.items():
        outer = status.status_join_outer(spark, data, d)
        left = F.col("left_offset").isNotNull()
        right = F.col("right_offset").isNotNull()
        one = outer.agg(F.count_if(left & right), F.count_if(~right), F.count_if(~left)).first()
        assert (r.pairs, r.left_unmatched, r.right_unmatched) == tuple(one)
    assert len({r.left_matched + r.left_unmatched for r in report.values()}) == 1


def test_join_distances_of_empty_logs(spark, scratch):
    for name in ("status_log_a", "status_log_b"):
        write_table(spark, scratch, name, [])
    assert sorted(tuple(r) for r in status.join_distance_report(spark, scratch).collect()) == [
        (d, 0, 0, 0, 0, 0) for d in (10, 20, 30)]
