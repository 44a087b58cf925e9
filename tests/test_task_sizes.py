"""Tasks hold a bounded number of rows, however well the rows compress."""

import pytest
from pyspark.sql import functions as F

from tidelog.functions.codec import int32_to_bytes
from tidelog.operators import records
from tidelog.plans import status, words
from tidelog.sources import logs
from tidelog.sources.logs import ENVELOPE
from tidelog.streaming.sinks import append_records

ROWS = 4000


@pytest.fixture()
def small_tasks(monkeypatch):
    monkeypatch.setattr(records, "ROWS_PER_TASK", 500, raising=False)


def log(spark, topic, key, value):
    """A made-up log of one partition, a record a second."""
    at = F.timestamp_seconds(F.lit(1_772_000_000) + F.col("id"))
    rows = spark.range(ROWS).select(key.cast("binary").alias("key"), F.encode(value, "UTF-8").alias("value"), F.lit(topic).alias("topic"),
                                    F.lit(0).alias("partition"), F.col("id").alias("offset"), at.alias("timestamp"))
    return spark.createDataFrame(rows.collect(), ENVELOPE)


def largest_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_outer_join_spreads_rows_and_does_not_broadcast(spark, small_tasks):
    value = F.lit('{"key":1,"status":"StatusA"}')
    left = log(spark, "a", int32_to_bytes(F.col("id").cast("int")), value)
    right = log(spark, "b", int32_to_bytes((F.col("id") + ROWS // 2).cast("int")), value).withColumn("timestamp", F.col("timestamp") + F.expr(f"INTERVAL {ROWS // 2} SECONDS"))
    joined = status.status_join(left, right, 20, "full")
    assert joined.count() == ROWS + ROWS // 2
    assert joined.where("left_offset = right_offset + 2000").count() == ROWS // 2
    assert largest_task(joined) < ROWS // 4
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()


def test_cross_layout_join_spreads_rows(spark, small_tasks, scratch):
    key, value = int32_to_bytes(F.col("id").cast("int")), F.lit('{"key":1,"status":"StatusA"}')
    for name, partitions in (("status_log_a", 3), ("status_log_b", 6)):
        log(spark, name, key, value).withColumn("partition", (F.col("offset") % partitions).cast("int")).write.parquet(f"{scratch}/{name}.parquet")
    joined = status.status_join_outer_cross_layout(spark, scratch)
    assert joined.where("left_offset = right_offset").count() == joined.count() == ROWS
    assert largest_task(joined) < ROWS // 4


def test_outer_join_removes_copies_before_it_joins(spark, small_tasks):
    logs_ = [log(spark, name, int32_to_bytes(F.col("id").cast("int")), F.lit('{"key":1,"status":"StatusA"}')) for name in "ab"]
    plan = status.status_join(*logs_, 20, "full")._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and all("REPARTITION_BY_NUM" in line for line in shuffles)  # none that Spark sizes by bytes


@pytest.mark.parametrize("decode", [lambda records_: status.join_side(records_, "l"), status.decode_status])
def test_status_records_are_decoded_in_parts(spark, small_tasks, decode):
    decoded = decode(log(spark, "a", int32_to_bytes(F.col("id").cast("int")), F.lit('{"key":1,"status":"StatusA"}')))
    assert decoded.count() == ROWS
    assert largest_task(decoded) < ROWS // 4


def test_changelog_spreads_words(spark, small_tasks, scratch):
    text = log(spark, "text", F.lit(None), F.concat(F.lit("some word "), F.col("id").cast("string")))
    text.write.parquet(f"{scratch}/text_lines.parquet")
    assert largest_task(words.word_count_changelog(spark, scratch)) < 3 * ROWS // 2
    counts = {r["word"]: r["count"] for r in words.changelog_to_table(spark, scratch).collect()}
    assert counts == {"some": ROWS, "word": ROWS, **{str(i): 1 for i in range(ROWS)}}


def test_changelog_is_folded_where_it_lies(spark, small_tasks, scratch):
    log(spark, "text", F.lit(None), F.concat(F.lit("some word "), F.col("id").cast("string"))).write.parquet(f"{scratch}/text_lines.parquet")
    plan = words.changelog_to_table(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(words_counted" not in plan  # updates don't move once more to be told apart
    assert plan.count("Join [") == 2  # one per running count: numbering the log doesn't count its words again


def test_published_records_are_written_in_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(logs, "ROWS_PER_FILE", 16 * 500)
    records_ = log(spark, "a", int32_to_bytes(F.lit(1)), F.lit("x")).select("key", "value", "timestamp", F.struct("offset").alias("source"))
    append_records(records_, f"{scratch}/log", 0, "joined", tasks=8)
    stored = spark.read.parquet(f"{scratch}/log")
    assert [r["offset"] for r in stored.orderBy("offset").collect()] == list(range(ROWS))
    assert stored.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] < ROWS


def test_records_are_numbered_alike_by_minutes_and_by_parts_of_seconds(spark, scratch):
    records_ = log(spark, "a", int32_to_bytes((F.col("id") % 7).cast("int")), F.lit("x")).select(
        "key", "value", F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 30) * 30).alias("timestamp"), F.struct("offset").alias("source"))
    stored = []
    for block_s in (60, None):
        append_records(records_, f"{scratch}/{block_s}", 3, "joined", tasks=4, block_s=block_s)
        stored.append({(r["partition"], r["offset"], r["source"][0]) for r in spark.read.parquet(f"{scratch}/{block_s}").collect()})
    assert len(stored[0]) == ROWS and stored[0] == stored[1]
