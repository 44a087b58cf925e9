"""Sessions of device activity in the tick log, separated by silence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.codec import utf8_text
from tidelog.operators.records import distinct_records
from tidelog.plans.ticks import ticks

SILENCE_S = 10
BLOCK_S = 3600
# A tick's value: a sequence number, a comma and the reading.
READING = r"\A[0-9]+,(-?[0-9]+(?:\.[0-9]+)?)\z"


def with_session_start(events: DataFrame, key: str, time: str, silence_s: float = SILENCE_S,
                       block_s: int = BLOCK_S) -> DataFrame:
    """Add ``session_start``: the first time of the run that an event belongs to.

    A run of one key's events goes on while each comes at most ``silence_s``
    after the one before.  Events are compared inside blocks of time, so a busy
    key is spread over many tasks; one row per key and block says whether a
    run goes on from the block before.
    """
    silent = silence_s * 1_000_000
    us = F.unix_micros(time)
    blocks = [key, "_block"]
    placed = events.withColumn("_block", F.floor(us / (block_s * 1_000_000)))
    order = Window.partitionBy(*blocks).orderBy(time)
    pause = us - F.unix_micros(F.lag(time).over(order))
    started = placed.withColumn("_new", F.when(pause > silent, F.col(time)))
    summary = started.groupBy(*blocks).agg(F.min(time).alias("_first"), F.max(time).alias("_last"), F.max("_new").alias("_new"))
    by_key = Window.partitionBy(key).orderBy("_block")
    gap = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(by_key))
    summary = summary.withColumn("_opens", F.when(gap.isNull() | (gap > silent), F.col("_first")))
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    carried = F.last(F.coalesce("_new", "_opens"), ignorenulls=True).over(before)
    carry = summary.select(*blocks, F.coalesce("_opens", carried).alias("_carry"))
    so_far = F.max("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (started.withColumn("_new", so_far).join(carry, blocks)
            .withColumn("session_start", F.coalesce("_new", "_carry")).drop("_block", "_new", "_carry"))


def device_sessions(spark: SparkSession, data_dir: str, silence_s: float = SILENCE_S) -> DataFrame:
    """Each device's sessions: first and last tick, number of ticks and mean reading.

    All ticks with a key and a value count, however late they came.
    """
    log = ticks(spark, data_dir).where("key IS NOT NULL AND value IS NOT NULL")
    events = distinct_records(log, "timestamp", utf8_text("key").alias("device"),
                              F.regexp_extract(utf8_text("value"), READING, 1).alias("reading"))
    reading = F.when(F.col("reading") != "", F.col("reading").cast("double"))
    sessions = with_session_start(events.withColumn("reading", reading), "device", "timestamp", silence_s)
    return sessions.groupBy("device", "session_start").agg(
        F.max("timestamp").alias("session_end"), F.count(F.lit(1)).alias("ticks"), F.avg("reading").alias("avg_reading"))
