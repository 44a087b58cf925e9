"""Property tests of the scalar rules against plain-Python statements of them."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import model as M
from tidelog.functions.codec import int32_from_bytes, int32_to_bytes, utf8_text
from tidelog.functions.json import decode_json, encode_json
from tidelog.functions.text import java_split
from tidelog.plans.entities import IMPRESSION

SETTINGS = settings(max_examples=15, deadline=None)
text = st.text(alphabet=st.sampled_from(list(" a bB\tß İ\nΣς.,é")), max_size=30)


@SETTINGS
@given(st.lists(text, min_size=1, max_size=20))
def test_split_matches_string_split(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.t for r in df.select(java_split(F.lower("s")).alias("t")).collect()]
    assert got == [M.java_split(v.lower()) for v in values]


@SETTINGS
@given(st.lists(st.binary(max_size=12), min_size=1, max_size=20))
def test_utf8_repair_and_int_keys(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "b binary")
    rows = df.select(utf8_text("b").alias("t"), int32_from_bytes("b").alias("k")).collect()
    assert [r.t for r in rows] == [M.text(v) for v in values]
    assert [r.k for r in rows] == [M.int32(v) for v in values]


@SETTINGS
@given(st.lists(st.integers(min_value=-(2 ** 31), max_value=2 ** 31 - 1), min_size=1, max_size=20))
def test_int_keys_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    rows = df.select(int32_to_bytes("v").alias("b")).select("b", int32_from_bytes("b").alias("k")).collect()
    assert [bytes(r.b) for r in rows] == [v.to_bytes(4, "big", signed=True) for v in values]
    assert [r.k for r in rows] == values


impression = st.fixed_dictionaries({
    "id": st.one_of(st.none(), st.integers(-(2 ** 31), 2 ** 31 - 1)),
    "some_num": st.one_of(st.none(), st.integers(-(2 ** 31), 2 ** 31 - 1)),
    "name": st.one_of(st.none(), st.text(max_size=12)),
    "type": st.one_of(st.none(), st.sampled_from(["video", " Video", "banner", ""])),
})


@SETTINGS
@given(st.lists(impression, min_size=1, max_size=15))
def test_encode_then_decode_gives_the_row(spark, rows):
    fields = ["id", "some_num", "name", "type"]
    df = spark.createDataFrame([tuple(r[f] for f in fields) for r in rows], IMPRESSION)
    enc = df.select(encode_json(F.struct(*df.columns)).alias("j"))
    back = enc.select(decode_json(F.col("j"), IMPRESSION, binary=False).alias("d")).collect()
    assert all(r.d.status == "decoded" for r in back)
    assert [tuple(r.d.data) for r in back] == [tuple(r[f] for f in fields) for r in rows]
    texts = [r.j for r in enc.collect()]
    assert [json.loads(t) for t in texts] == rows


@SETTINGS
@given(st.lists(st.one_of(st.text(max_size=10), st.builds(json.dumps, impression),
                          st.sampled_from(["null", "", "[1]", "{bad", '{"id":"7"}', '{"id":1.5}', "{}"])),
                min_size=1, max_size=20))
def test_decode_status_matches_model(spark, values):
    df = spark.createDataFrame([(v.encode(),) for v in values], "v binary")
    got = [r.d.status for r in df.select(decode_json(F.col("v"), IMPRESSION).alias("d")).collect()]
    assert got == [M.decode(v.encode(), M.IMPRESSION)[0] for v in values]


def _band_brute(left, right, d_ms, how):
    rows, matched = [], set()
    for lid, lk, lt in left:
        hit = False
        for rid, rk, rt in right:
            if lk is not None and lk == rk and abs(lt - rt) <= d_ms:
                rows.append((lid, rid))
                matched.add(rid)
                hit = True
        if not hit and how in ("left", "full"):
            rows.append((lid, None))
    if how == "full":
        rows += [(None, rid) for rid, _, _ in right if rid not in matched]
    return sorted(rows, key=str)


side = st.lists(st.tuples(st.sampled_from([1, 2, 3, None]), st.integers(0, 200_000)), max_size=25)


@settings(max_examples=25, deadline=None)
@given(side, side, st.integers(1, 40_000), st.sampled_from(["inner", "left", "full"]))
def test_band_join_matches_brute_force(spark, lrows, rrows, d_ms, how):
    import datetime as dt

    from tidelog.operators.joins import band_join
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    left = [(i, k, t) for i, (k, t) in enumerate(lrows)]
    right = [(100 + i, k, t) for i, (k, t) in enumerate(rrows)]
    def to_ts(ms):
        return base + dt.timedelta(milliseconds=ms)
    ldf = spark.createDataFrame([(i, k, to_ts(t)) for i, k, t in left], "lid int, lk int, lt timestamp")
    rdf = spark.createDataFrame([(i, k, to_ts(t)) for i, k, t in right], "rid int, rk int, rt timestamp")
    got = sorted(((r.lid, r.rid) for r in band_join(ldf, rdf, "lk", "rk", "lt", "rt", d_ms / 1000, how)
                  .select("lid", "rid").collect()), key=str)
    assert got == _band_brute(left, right, d_ms, how)


records_strategy = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 60), st.sampled_from(["a", "b", "c"]), st.integers(0, 50)),
    max_size=60, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=20, deadline=None)
@given(records_strategy, st.sampled_from([1, 3, 8, 1 << 16]))
def test_running_count_matches_brute_force(spark, rows, span):
    from tidelog.operators.aggregates import offset_block, running_count
    df = spark.createDataFrame(rows, "partition int, offset bigint, grp string, ts int")
    out = running_count(df, ["grp"], ["partition", "offset"], ["partition", offset_block("offset", span)])
    got = {(r.partition, r.offset): r["count"] for r in out.collect()}
    want = {}
    for p, o, g, _ in rows:
        want[(p, o)] = sum(1 for p2, o2, g2, _ in rows if g2 == g and (p2, o2) <= (p, o))
    assert got == want


@settings(max_examples=20, deadline=None)
@given(records_strategy, st.sampled_from([1, 3, 8, 1 << 16]))
def test_stream_time_matches_brute_force(spark, rows, span):
    import datetime as dt

    from tidelog.operators.windows import with_stream_time
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(p, o, base + dt.timedelta(seconds=t)) for p, o, _, t in rows],
                               "partition int, offset bigint, timestamp timestamp")
    got = {(r.partition, r.offset): r.stream_time.astimezone(dt.timezone.utc)
           for r in with_stream_time(df, block_span=span).collect()}
    want = {(p, o): base + dt.timedelta(seconds=max(t2 for p2, o2, _, t2 in rows if p2 == p and o2 <= o))
            for p, o, _, _ in rows}
    assert got == want


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1), st.sampled_from([b"a", b"b", b"A", b"a "]), st.integers(0, 40),
                          st.one_of(st.none(), st.binary(max_size=3))),
                max_size=40, unique_by=lambda r: (r[0], r[2])))
def test_compaction_matches_brute_force(spark, rows):
    import datetime as dt

    from tidelog.plans.entities import compact
    from tidelog.sources.logs import ENVELOPE
    ts = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([(k, v, "t", p, o, ts) for p, k, o, v in rows], ENVELOPE)
    got = {(r.partition, bytes(r.key)): (r.offset, bytes(r.value)) for r in compact(log).collect()}
    want = {}
    for p, k, o, v in rows:
        if (p, k) not in want or o > want[(p, k)][0]:
            want[(p, k)] = (o, v)
    assert got == {pk: (o, v) for pk, (o, v) in want.items() if v is not None}


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 30), st.integers(0, 100)), max_size=40,
                unique_by=lambda r: (r[0], r[1])), st.integers(0, 100))
def test_seek_and_replay_match_brute_force(spark, rows, at_s):
    import datetime as dt

    from tidelog.operators.replay import offsets_for_time, replay_from
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(p, o, base + dt.timedelta(seconds=t)) for p, o, t in rows],
                               "partition int, offset bigint, timestamp timestamp")
    at = F.timestamp_seconds(F.lit(int(base.timestamp()) + at_s))
    starts = offsets_for_time(df, at)
    got = {r.partition: r.offset for r in starts.collect()}
    want = {p: min((o for p2, o, t in rows if p2 == p and t >= at_s), default=None) for p, _, _ in rows}
    assert got == want
    replayed = sorted((r.partition, r.offset) for r in replay_from(df, starts).collect())
    assert replayed == sorted((p, o) for p, o, _ in rows if want[p] is not None and o >= want[p])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-(2 ** 31), 2 ** 31 - 1)), max_size=30))
def test_routing_matches_rules(spark, keys):
    from tidelog.operators.routing import branch, fan_out, parity_branches
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id int, k int")
    routes = parity_branches(F.col("k"), "odd", "even")
    got = {r.id: r.destination for r in branch(df, routes, "default").collect()}
    assert got == {i: ("default" if k is None else "odd" if k % 2 else "even") for i, k in enumerate(keys)}
    fanned = sorted((r.id, r.destination) for r in fan_out(df, routes + [("all", None)]).collect())
    want = sorted([(i, "all") for i in range(len(keys))]
                  + [(i, "odd" if k % 2 else "even") for i, k in enumerate(keys) if k is not None])
    assert fanned == want
