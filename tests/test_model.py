"""Jobs against the brute-force model, on the odd tables and at sf0.01."""

import datetime as dt
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import pytest

from tests import model as M
from tests.rows import bag, diff, spark_bag
from tidelog.plans import entities, records, status, ticks, words

FOLDERS = ["odd", "sf0.01"]
T_SEEK = dt.datetime(2026, 3, 5, 12, tzinfo=M.UTC)


@pytest.fixture(params=FOLDERS)
def folder(request, root):
    return f"{root}/{request.param}"


def check(df, expected_rows):
    got = spark_bag(df)
    want = bag(expected_rows)
    assert got == want, diff(got, want)


def test_word_count(spark, folder):
    want = M.word_count(M.records(folder, "text_lines"))
    check(words.word_count(spark, folder), list(want.items()))


def test_word_count_changelog_laws(spark, folder):
    rows = words.word_count_changelog(spark, folder).collect()
    want = M.word_count(M.records(folder, "text_lines"))
    per_word = defaultdict(list)
    for r in rows:
        per_word[r["word"]].append((r["partition"], r["offset"], r["position"], r["count"]))
    assert {w: len(v) for w, v in per_word.items()} == dict(want)
    for w, ups in per_word.items():
        assert sorted(u[3] for u in ups) == list(range(1, len(ups) + 1))
        by_part = defaultdict(list)
        for p, o, pos, c in ups:
            by_part[p].append(((o, pos), c))
        for seq in by_part.values():
            counts = [c for _, c in sorted(seq)]
            assert counts == sorted(counts)
    # positions are the token indexes of each record
    recs = {(r["partition"], r["offset"]): r for r in M.records(folder, "text_lines")}
    for r in rows[:2000]:
        toks = M.java_split(M.text(recs[(r["partition"], r["offset"])]["value"]).lower())
        assert toks[r["position"]] == r["word"]


def test_changelog_to_table(spark, folder):
    want = M.word_count(M.records(folder, "text_lines"))
    check(words.changelog_to_table(spark, folder), list(want.items()))


def test_word_count_from_time(spark, folder):
    at = dt.datetime(2026, 3, 5, tzinfo=M.UTC)
    want = M.word_count(M.replay(M.records(folder, "text_lines"), at))
    check(words.word_count_from_time(spark, folder), list(want.items()))


def test_word_count_from_early_time_is_word_count(spark, folder):
    df = words.word_count_from_time(spark, folder, at="2000-01-01T00:00:00Z")
    assert spark_bag(df) == spark_bag(words.word_count(spark, folder))


def _impressions(folder):
    out, bad = [], []
    for r in M.records(folder, "entity_log"):
        st, d = M.decode(r["value"], M.IMPRESSION)
        if st == "decoded":
            out.append((r, d))
        elif st == "malformed":
            bad.append(r)
    return out, bad


def test_json_decode_and_quarantine(spark, folder):
    ok, bad = _impressions(folder)
    check(entities.json_decode(spark, folder),
          [(r["partition"], r["offset"], d["id"], d["some_num"], d["name"], d["type"]) for r, d in ok])
    check(entities.json_quarantine(spark, folder),
          [(r["partition"], r["offset"], r["key"], M.text(r["value"])) for r in bad])


def test_count_by_value_field(spark, folder):
    ok, _ = _impressions(folder)
    want = Counter(d["type"] for _, d in ok if d["type"] is not None)
    check(entities.count_by_value_field(spark, folder), list(want.items()))


def _pretty(d):
    lines = [f'  "{k}" : {"null" if d[k] is None else __import__("json").dumps(d[k], ensure_ascii=False)}'
             for k in ("id", "some_num", "name", "type")]
    return "{\n" + ",\n".join(lines) + "\n}"


def test_json_encode(spark, folder):
    ok, _ = _impressions(folder)
    check(entities.json_encode(spark, folder), [(r["partition"], r["offset"], _pretty(d)) for r, d in ok])


def test_table_to_log_decodes_back(spark, folder):
    ok, _ = _impressions(folder)
    want = [(r["partition"], r["offset"], r["key"], r["timestamp"], tuple(d.values())) for r, d in ok]
    got = []
    for r in entities.table_to_log(spark, folder).collect():
        st, d = M.decode(r["value"], M.IMPRESSION)
        assert st == "decoded"
        got.append((r["source_partition"], r["source_offset"], r["key"], r["timestamp"], tuple(d.values())))
    assert bag(got) == bag(want)


def test_tombstone_audit(spark, folder):
    want = [(r["partition"], r["offset"], M.text(r["key"]), r["value"] is None, r["value"])
            for r in M.records(folder, "entity_log")]
    check(entities.tombstone_audit(spark, folder), want)


def test_record_time_render(spark, folder):
    zone = ZoneInfo("Europe/Warsaw")
    want = []
    for r in M.records(folder, "entity_log"):
        ts = r["timestamp"]
        ms = (ts - dt.datetime(1970, 1, 1, tzinfo=M.UTC)) // dt.timedelta(milliseconds=1)

        def fmt(x):
            return x.strftime("%Y-%m-%d %H:%M:%S.") + f"{x.microsecond // 1000:03d}"
        want.append((r["partition"], r["offset"], ms, fmt(ts.astimezone(M.UTC)), fmt(ts.astimezone(zone))))
    check(entities.record_time_render(spark, folder), want)


def test_offsets_for_local_time(spark, folder):
    t = dt.datetime(2026, 3, 5, 13, 30, tzinfo=ZoneInfo("Europe/Berlin"))
    recs = M.records(folder, "entity_log")
    starts = M.seek(recs, t)
    parts = {r["partition"] for r in recs}
    want = [(p, t, *starts.get(p, (None, None))) for p in parts]
    check(entities.offsets_for_local_time(spark, folder), want)


def test_replay_then_decode(spark, folder):
    want = []
    for r in M.replay(M.records(folder, "entity_log"), T_SEEK):
        st, d = M.decode(r["value"], M.IMPRESSION)
        if st == "decoded":
            want.append((r["partition"], r["offset"], r["timestamp"], M.text(r["key"]), *d.values()))
    check(entities.replay_then_decode(spark, folder), want)


def test_map_upper_values(spark, folder):
    want = [(r["partition"], r["offset"], r["key"], None if r["value"] is None else M.text(r["value"]).upper(),
             r["timestamp"]) for r in M.records(folder, "record_log")]
    check(records.map_upper_values(spark, folder), want)


def test_map_upper_decoded(spark, folder):
    want = []
    for r in M.records(folder, "record_log"):
        st, d = M.decode(r["value"], M.PAYLOAD)
        if st == "decoded":
            want.append((r["partition"], r["offset"], M.int32(r["key"]), d["key"],
                         None if d["data"] is None else d["data"].upper()))
    check(records.map_upper_decoded(spark, folder), want)


def test_binary_key_decode(spark, folder):
    want = [(r["partition"], r["offset"], M.int32(r["key"]), M.text(r["value"]),
             None if r["key"] is None else len(r["key"])) for r in M.records(folder, "record_log")]
    check(records.binary_key_decode(spark, folder), want)


def _sides(folder):
    return M.join_side(M.records(folder, "status_log_a")), M.join_side(M.records(folder, "status_log_b"))


@pytest.mark.parametrize("job,distance,how", [
    (status.status_join_inner, 30, "inner"),
    (status.status_join_left, 30, "left"),
    (status.status_join_outer, 20, "full"),
    (status.status_join_outer_cross_layout, 30, "full"),
])
def test_status_joins(spark, folder, job, distance, how):
    left, right = _sides(folder)
    check(job(spark, folder), M.band_join(left, right, distance, how))


def test_status_join_labelled(spark, folder):
    left, right = _sides(folder)
    want = [(r[0], "not-joined" if r[9] is None else "joined", r[5], r[6], r[7], r[8], r[9])
            for r in M.band_join(left, right, 10, "left")]
    check(status.status_join_labelled(spark, folder), want)


def test_join_pairs_per_window(spark, folder):
    left, right = _sides(folder)
    c = Counter()
    for r in M.band_join(left, right, 30, "inner"):
        ms = (r[5] - dt.datetime(1970, 1, 1, tzinfo=M.UTC)) // dt.timedelta(milliseconds=1)
        c[ms - ms % 10_000] += 1
    e = dt.datetime(1970, 1, 1, tzinfo=M.UTC)
    want = [(e + dt.timedelta(milliseconds=w), e + dt.timedelta(milliseconds=w + 10_000), n) for w, n in c.items()]
    check(status.join_pairs_per_window(spark, folder), want)


def test_status_log_decode(spark, folder):
    want = []
    for t in ("status_log_a", "status_log_b"):
        for r in M.records(folder, t):
            st, d = M.decode(r["value"], M.STATUS)
            d = d or {"key": None, "status": None}
            want.append((r["topic"], r["partition"], r["offset"], r["timestamp"], M.int32(r["key"]),
                         d["key"], d["status"], st == "tombstone", st == "malformed"))
    check(status.status_log_decode(spark, folder), want)


def test_tick_window_count_by_key(spark, folder):
    c = Counter()
    for r in M.tick_tags(M.records(folder, "tick_log")):
        if not r["late"] and r["key"] is not None:
            c[(M.text(r["key"]), r["ws"])] += 1
    e = dt.datetime(1970, 1, 1, tzinfo=M.UTC)
    want = [(d, e + dt.timedelta(milliseconds=w), e + dt.timedelta(milliseconds=w + 10_000), n)
            for (d, w), n in c.items()]
    check(ticks.tick_window_count_by_key(spark, folder), want)


def test_record_quarantine(spark, folder):
    want = [(r["partition"], r["offset"], r["key"], M.text(r["value"])) for r in M.records(folder, "record_log")
            if M.decode(r["value"], M.PAYLOAD)[0] == "malformed"]
    check(records.record_quarantine(spark, folder), want)


def test_status_quarantine_report(spark, folder):
    want = [(r["topic"], r["partition"], r["offset"], r["timestamp"], r["key"], r["value"])
            for t in ("status_log_a", "status_log_b") for r in M.records(folder, t)
            if M.decode(r["value"], M.STATUS)[0] == "malformed"]
    check(status.status_quarantine_report(spark, folder), want)


def test_log_conflicts_empty_on_consistent_dumps(spark, folder):
    assert entities.log_conflicts(spark, folder).count() == 0


@pytest.mark.parametrize("job", [entities.record_time_render, entities.offsets_for_local_time,
                                 ticks.tick_late_records, status.join_pairs_per_window])
def test_results_do_not_depend_on_session_zone(spark, root, job):
    from tidelog.session import session_conf
    folder = f"{root}/sf0.01"
    utc = spark_bag(job(spark, folder))
    # New York's spring-forward hour falls inside the data's time span
    with session_conf(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        other = spark_bag(job(spark, folder))
    assert utc == other, diff(utc, other)
