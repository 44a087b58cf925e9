"""Streaming jobs: any split into micro-batches, repeated copies, restarts."""

import datetime as dt
import threading
import time
from functools import reduce

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.rows import spark_bag
from tidelog.operators.joins import stream_band_join
from tidelog.plans import entities, records, status, words
from tidelog.plans.common import ALL_LOGS
from tidelog.sources.logs import ENVELOPE, read_log_stream
from tidelog.streaming import jobs as J
from tidelog.streaming.sinks import append_files, run
from tidelog.streaming.tables import new_records


def split_into_files(spark, source, folder, parts):
    """Copy a log into ``parts`` files in time order (each written after the
    previous, so a file stream takes them in that order), then a file that
    repeats records of the first."""
    df = spark.read.schema(ENVELOPE).parquet(source)
    tagged = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("timestamp", "partition", "offset"))).cache()
    for i in range(1, parts + 1):
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)
    tagged.where(F.col("_part") == 1).limit(50).drop("_part").coalesce(1).write.mode("append").parquet(folder)
    tagged.unpersist()


# Each streaming job that has no watermark, with its batch job and the log it reads.
JOBS = [
    (J.run_word_count_stream, words.word_count, "text_lines"),
    (J.run_count_by_key_stream, entities.count_by_key, "entity_log"),
    (J.run_latest_by_key_upsert_stream, entities.latest_by_key, "entity_log"),
    (J.run_json_decode_stream, entities.json_decode, "entity_log"),
    (J.run_tombstone_audit_stream, entities.tombstone_audit, "entity_log"),
    (J.run_replay_stream, entities.replay_from_time, "entity_log"),
    (J.run_map_upper_stream, records.map_upper_values, "record_log"),
    (J.run_branch_stream, records.branch_by_parity, "record_log"),
    (J.run_fan_out_stream, records.fan_out_by_parity, "record_log"),
]


@pytest.mark.parametrize("stream_job, batch_job, name", JOBS, ids=lambda f: getattr(f, "__name__", ""))
def test_restart_with_more_input_and_copies(spark, root, scratch, stream_job, batch_job, name):
    log = spark.read.schema(ENVELOPE).parquet(f"{root}/odd/{name}.parquet")
    source = f"{scratch}/{name}.parquet"
    later = F.col("offset") % 3 == 0  # what comes after the restart includes lower offsets
    log.where(~later).coalesce(1).write.parquet(source)
    stream_job(spark, scratch, work=f"{scratch}/work")
    log.where(later).coalesce(1).write.mode("append").parquet(source)
    log.where("offset % 5 = 0").coalesce(1).write.mode("append").parquet(source)
    got = stream_job(spark, scratch, work=f"{scratch}/work", max_files=1)
    want = batch_job(spark, f"{root}/odd").select(*got.columns)
    assert spark_bag(got) == spark_bag(want)


def test_replay_starts_earlier_when_a_late_record_says_so(spark, scratch):
    noon = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)
    source = f"{scratch}/entity_log.parquet"

    def arrive(*offsets):
        rows = [(b"k", b"v", "t", 0, o, noon + dt.timedelta(seconds=0 if o != 6 else -5)) for o in offsets]
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(source)

    arrive(6, 7, 10)
    assert sorted(r.offset for r in J.run_replay_stream(spark, scratch, work=f"{scratch}/work").collect()) == [7, 10]
    arrive(5)
    assert sorted(r.offset for r in J.run_replay_stream(spark, scratch, work=f"{scratch}/work").collect()) == [5, 6, 7, 10]


def test_entity_table_takes_batches_in_any_order_and_twice(spark, root, scratch):
    log = spark.read.schema(ENVELOPE).parquet(f"{root}/odd/entity_log.parquet")
    path = f"{scratch}/table"
    for batch_id, part in enumerate(["offset % 2 = 1", "offset % 2 = 0"]):
        for _ in range(2):  # the same batch again after a failure
            J.merge_latest(log.where(part), batch_id, path)
    assert spark_bag(J.read_latest(spark, path)) == spark_bag(entities.latest_by_key(spark, f"{root}/odd"))


def test_counts_stay_right_when_a_batch_runs_again(spark, scratch):
    rows = [(b"k", b"v", "t", 0, o, dt.datetime(2026, 3, 5)) for o in range(4)]
    log = spark.createDataFrame(rows, ENVELOPE)
    for _ in range(2):
        assert new_records(log.where("offset < 3"), f"{scratch}/seen", 0).count() == 3
    assert [r.offset for r in new_records(log, f"{scratch}/seen", 1).collect()] == [3]


def test_a_job_runs_from_a_given_stream_until_stopped(spark, root, scratch):
    source = read_log_stream(spark, f"{root}/sf0.001/text_lines.parquet")
    table = {}
    job = threading.Thread(target=lambda: table.update(rows=J.run_word_count_stream(
        spark, "", work=f"{scratch}/work", source=source, trigger={"processingTime": "1 second"})))
    job.start()
    while not spark.streams.active:
        time.sleep(0.1)
    query = spark.streams.active[0]
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    job.join()
    assert spark_bag(table["rows"]) == spark_bag(words.word_count(spark, f"{root}/sf0.001"))


def test_archive_holds_every_record_of_every_log_once(spark, root, scratch):
    data = f"{root}/odd"
    for _ in range(2):
        got = J.run_topic_archive_stream(spark, data, work=f"{scratch}/work")
    logs = [entities.log_scan_dedup(spark, data, name) for name in ALL_LOGS]
    want = reduce(lambda a, b: a.unionByName(b), logs).withColumn("day", F.expr("to_date(timestamp)"))
    assert spark_bag(got) == spark_bag(want.select(*got.columns))


def test_join_of_late_feeds(spark, root, scratch):
    data = f"{root}/odd"
    near = "abs(unix_micros(arrived) - unix_micros(timestamp)) <= 1200000000"
    feeds = [spark.read.parquet(f"{data}/status_feed_{side}.parquet") for side in "ab"]
    for side, feed in zip("ab", feeds):  # in order of arrival, over several files
        parts = feed.withColumn("part", F.ntile(3).over(Window.orderBy("arrived")))
        for i in (1, 2, 3):
            parts.where(F.col("part") == i).drop("part").coalesce(1).write.mode("append").parquet(
                f"{scratch}/status_feed_{side}.parquet")
    got = J.run_status_join_stream_late_arrival(spark, scratch, work=f"{scratch}/work", max_files=1, finish=True)
    want = status.status_join(*[feed.where(near).drop("arrived") for feed in feeds], 20, "full")
    assert spark_bag(got) == spark_bag(want)


def test_status_join_stream_over_many_batches(spark, root, scratch):
    data = f"{root}/sf0.001"
    for name in ("status_log_a", "status_log_b"):
        split_into_files(spark, f"{data}/{name}.parquet", f"{scratch}/{name}", 4)
    got = J.run_status_join_stream(spark, data, 30, "full", work=f"{scratch}/work",
                                   left_source=f"{scratch}/status_log_a",
                                   right_source=f"{scratch}/status_log_b", max_files=1, finish=True)
    assert spark_bag(got) == spark_bag(status.status_join_outer(spark, data, 30))


def test_status_join_stream_restart_with_more_input(spark, root, scratch):
    data = f"{root}/sf0.001"
    src = {}
    for name in ("status_log_a", "status_log_b"):
        df = spark.read.schema(ENVELOPE).parquet(f"{data}/{name}.parquet")
        cut = df.selectExpr("percentile_approx(unix_micros(timestamp), 0.5) AS m").collect()[0].m
        first = df.where(F.unix_micros("timestamp") <= cut)
        first.coalesce(1).write.parquet(f"{scratch}/{name}")
        src[name] = (f"{scratch}/{name}", df.where(F.unix_micros("timestamp") > cut))
    work = f"{scratch}/work"
    J.run_status_join_stream(spark, data, 30, "left", work=work,
                             left_source=src["status_log_a"][0], right_source=src["status_log_b"][0])
    for path, rest in src.values():  # the rest of the input arrives after a stop
        rest.coalesce(1).write.mode("append").parquet(path)
    got = J.run_status_join_stream(spark, data, 30, "left", work=work, finish=True,
                                   left_source=src["status_log_a"][0], right_source=src["status_log_b"][0])
    assert spark_bag(got) == spark_bag(status.status_join_left(spark, data, 30))


def test_streaming_join_keeps_few_copies_in_state_and_does_not_count_them(spark, scratch):
    sides = []
    for side in "lr":
        rows = spark.range(400).selectExpr(f"id % 5 AS {side}_key", f"timestamp_seconds(1000 + id * 7) AS {side}_time")
        rows.coalesce(1).write.parquet(f"{scratch}/{side}")
        sides.append(spark.readStream.schema(rows.schema).parquet(f"{scratch}/{side}"))
    joined = stream_band_join(*sides, "l_key", "r_key", "l_time", "r_time", 10)
    with J.stream_conf(spark, 2):
        query = append_files(joined, f"{scratch}/joined", f"{scratch}/checkpoint")
        run(query)
    state = [p["stateOperators"][0] for p in query.recentProgress if p["stateOperators"]]
    assert 800 <= sum(s["numRowsUpdated"] for s in state) < 400 + 1.6 * 400
    assert all(s["numRowsTotal"] == 0 for s in state)  # not counted
    assert spark.read.parquet(f"{scratch}/joined").count() == 400  # each record meets its own time only
