"""What streams publish besides their result: changed counts, joined records, folded tables."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.rows import spark_bag
from tidelog.functions.codec import int64_from_bytes, utf8_text
from tidelog.plans import status, ticks, words
from tidelog.sources.logs import ENVELOPE, read_log
from tidelog.streaming import jobs as J
from tidelog.streaming import tables

COUNTS = "word string, count bigint"


def in_files(spark, source, folder, parts, order="offset"):
    """A log in several files, each partition's records in order of their offsets."""
    log = spark.read.schema(ENVELOPE).parquet(source)
    cut = log.withColumn("part", F.ntile(parts).over(Window.partitionBy("partition").orderBy(order))).persist()
    for i in range(1, parts + 1):
        cut.where(F.col("part") == i).drop("part").coalesce(1).write.mode("append").parquet(folder)
    cut.unpersist()


def add(rows):
    return rows.groupBy("word").agg(F.sum("count").alias("count"))


def test_each_batch_publishes_its_changed_counts(spark, root, scratch):
    in_files(spark, f"{root}/odd/text_lines.parquet", f"{scratch}/text_lines.parquet", 3)
    got = J.run_word_count_stream(spark, scratch, work=f"{scratch}/work", max_files=1)
    log = read_log(spark, f"{scratch}/work/changed")
    published = log.select("partition", "offset", utf8_text("key").alias("word"), int64_from_bytes("value").alias("count"))
    last = published.groupBy("word").agg(F.max_by("count", "offset").alias("count"), F.count_distinct("partition").alias("places"))
    assert last.where("places > 1").isEmpty()
    assert spark_bag(last.drop("places")) == spark_bag(got) == spark_bag(words.word_count(spark, f"{root}/odd"))

    changes = tables.read_changes(spark, f"{scratch}/work/table", COUNTS)
    first = spark.read.schema(ENVELOPE).parquet(f"{root}/odd/text_lines.parquet").withColumn(
        "part", F.ntile(3).over(Window.partitionBy("partition").orderBy("offset"))).where("part = 1").drop("part")
    assert spark_bag(changes.where("batch = 0").drop("batch")) == spark_bag(words.count_words(words.tokens(first)))
    assert changes.count() == log.count()


def test_a_batch_writes_only_what_it_changes_and_may_run_again(spark, scratch):
    def merge(batch_id, **counts):
        return {tuple(r) for r in tables.merge_batch(
            spark.createDataFrame(list(counts.items()), COUNTS), f"{scratch}/t", batch_id, ["word"], add).collect()}

    merge(0, a=1, b=1, c=1)
    for _ in range(2):
        assert merge(1, a=2, d=5) == {("a", 3), ("d", 5)}
    assert {tuple(r) for r in tables.read_table(spark, f"{scratch}/t", COUNTS, ["word"]).collect()} == {("a", 3), ("b", 1), ("c", 1), ("d", 5)}
    assert tables.read_changes(spark, f"{scratch}/t", COUNTS).count() == 5


def test_tables_fold_and_drop_what_is_not_needed(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_AFTER", 3)
    for batch_id in range(10):
        for _ in range(1 + (batch_id == 7)):
            tables.merge_batch(spark.createDataFrame([(None, 1), (f"w{batch_id % 2}", 1)], COUNTS), f"{scratch}/t", batch_id, ["word"], add,
                               keep_changes=False)
    rows = {tuple(r) for r in tables.read_table(spark, f"{scratch}/t", COUNTS, ["word"]).collect()}
    assert rows == {(None, 10), ("w0", 5), ("w1", 5)}
    assert len(tables._folders(spark, f"{scratch}/t/base")) == 2 and len(tables._folders(spark, f"{scratch}/t/changes")) < 7


def test_seen_offsets_take_a_bit_each(spark, scratch):
    def batch(offsets):
        return spark.createDataFrame([(b"k", b"v", t, p, o, dt.datetime(2026, 3, 5)) for t, p, o in offsets], ENVELOPE)

    size = tables.BITMAP_OFFSETS
    first = [("t", 0, o) for o in (0, 1, 7, 8, 9, size - 1, size, 5 * size + 3)] + [("t", 1, 2), ("u", 0, 2)]
    assert tables.new_records(batch(first), f"{scratch}/seen", 0).count() == len(first)
    second = [("t", p, o) for p in (0, 1) for o in (*range(12), size - 2, size - 1, size, size + 1, 5 * size + 3)]
    found = {(r.topic, r.partition, r.offset) for r in tables.new_records(batch(second), f"{scratch}/seen", 1).collect()}
    assert found == set(second) - set(first)


@pytest.mark.parametrize("stream_job, batch_job", [(J.run_tick_window_count_stream, ticks.tick_window_count),
                                                   (J.run_tick_window_count_grace_stream, ticks.tick_window_count_grace)])
def test_ticks_are_judged_alike_in_any_batches(spark, root, scratch, stream_job, batch_job):
    in_files(spark, f"{root}/odd/tick_log.parquet", f"{scratch}/tick_log.parquet", 4)
    got = stream_job(spark, scratch, work=f"{scratch}/work", max_files=1)
    assert spark_bag(got) == spark_bag(batch_job(spark, f"{root}/odd").select(*got.columns))


def test_joined_records_and_pair_counts(spark, root, scratch):
    data = f"{root}/sf0.001"
    for name in ("status_log_a", "status_log_b"):
        in_files(spark, f"{data}/{name}.parquet", f"{scratch}/{name}.parquet", 2, "timestamp")
    options = {"work": f"{scratch}/work", "state_partitions": 2}
    J.run_status_pair_count_stream(spark, scratch, finish=False, max_files=1, **options)
    got = J.run_status_pair_count_stream(spark, scratch, finish=True, **options)  # after a restart
    joined = status.status_join_inner(spark, data)
    counts = joined.groupBy("statusA", "statusB").count()
    assert spark_bag(got) == spark_bag(counts)
    columns = ["key", "value", "timestamp"]
    assert spark_bag(read_log(spark, f"{scratch}/work/log").select(*columns)) == spark_bag(status.joined_records(joined).select(*columns))
    changed = read_log(spark, f"{scratch}/work/pairs/changed").groupBy("key").agg(F.max_by("value", "offset").alias("value"))
    assert spark_bag(changed.select(int64_from_bytes("value"))) == spark_bag(counts.select("count"))


@pytest.mark.parametrize("job, log", [
    (J.run_word_count_stream, "text_lines"), (J.run_json_decode_stream, "entity_log"), (J.run_tombstone_audit_stream, "entity_log"),
    (J.run_replay_stream, "entity_log"), (J.run_latest_by_key_upsert_stream, "entity_log"), (J.run_tick_window_count_stream, "tick_log")])
def test_streams_take_logs_without_records(spark, scratch, job, log):
    spark.createDataFrame([], ENVELOPE).write.parquet(f"{scratch}/{log}.parquet")
    assert job(spark, scratch, work=f"{scratch}/work").collect() == []
