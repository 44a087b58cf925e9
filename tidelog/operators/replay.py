"""Seeking a log by time and replaying it from there.

``offsets_for_time`` gives, per partition, the lowest offset whose record is
stamped at or after an instant (the lowest offset, not the nearest time), or
null when there is none.  ``replay_from`` keeps every record at or after that
offset -- including later records stamped before the instant, as a consumer
that seeks and reads on would see them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "partition"]


def offsets_for_time(log: DataFrame, at: Column, scope: Iterable[str] = ("partition",)) -> DataFrame:
    """One row per partition present: partition, offset, timestamp (nulls if none).

    A grouped hash aggregation on the partition number, so each task folds
    its share of the log into one row per partition before the shuffle.
    """
    scope = list(scope)
    qualifying = F.when(F.col("timestamp") >= at, F.col("offset"))
    # fixed-width buffers (a long and a timestamp) keep this a hash aggregation
    return log.groupBy(*scope).agg(F.min(qualifying).alias("offset"),
                                   F.min_by(F.col("timestamp"), qualifying).alias("timestamp"))


def replay_from(log: DataFrame, starts: DataFrame, scope: Iterable[str] = ("partition",)) -> DataFrame:
    """Records at or after each partition's start offset.

    ``starts`` has one row per partition (the output of
    :func:`offsets_for_time`); partitions with a null start give nothing.
    """
    scope = list(scope)
    s = starts.where(F.col("offset").isNotNull()).select(*scope, F.col("offset").alias("_start"))
    return log.join(s, scope, "inner").where(F.col("offset") >= F.col("_start")).drop("_start")


def time_index(log: DataFrame) -> DataFrame:
    """Per topic, partition and hour with records: the first offset stamped in it or later, and its time.

    Records fold to one row per hour before the shuffle; the rest works on
    those few rows.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600).alias("hour")
    first = log.groupBy(*PARTITION, hour).agg(F.min(F.struct("offset", "timestamp")).alias("first"))
    later = Window.partitionBy(*PARTITION).orderBy(F.desc("hour"))
    return first.withColumn("first", F.min("first").over(later)).select(*PARTITION, "hour", "first.offset", "first.timestamp")


def seek_with_index(log: DataFrame, index: DataFrame, at: dt.datetime) -> DataFrame:
    """``offsets_for_time`` per topic and partition, reading only the stretch of the log that the index leaves open.

    A start lies between the offsets that the index has for the instant's hour
    and for the next one.  These bounds, one row per partition, become filters
    on the scan.
    """
    hour = at.replace(minute=0, second=0, microsecond=0)
    later = F.min_by(F.struct("offset", "timestamp"), F.when(F.col("hour") > hour, F.col("hour")))
    bounds = index.groupBy(*PARTITION).agg(F.max(F.when(F.col("hour") == hour, F.col("offset"))).alias("low"), later.alias("next"))
    stretches = [(F.col("topic") == b["topic"]) & (F.col("partition") == b["partition"]) & (F.col("offset") >= b["low"])
                 & (F.lit(True) if b["next"] is None else F.col("offset") <= b["next"]["offset"])
                 for b in bounds.where("low IS NOT NULL").collect()]
    found = log.where(reduce(or_, stretches, F.lit(False))).where(F.col("timestamp") >= at)
    first = found.groupBy(*PARTITION).agg(F.min(F.struct("offset", "timestamp")).alias("first"))
    start = F.coalesce("first", "next")
    return bounds.join(first, PARTITION, "left").select(*PARTITION, start["offset"].alias("offset"), start["timestamp"].alias("timestamp"))


def replay_with_index(log: DataFrame, index: DataFrame, at: dt.datetime) -> DataFrame:
    """Records from each partition's first one stamped at or after ``at``; the scan skips all before."""
    starts = seek_with_index(log, index, at).where("offset IS NOT NULL").collect()  # one row per partition
    return log.where(reduce(or_, [(F.col("topic") == s["topic"]) & (F.col("partition") == s["partition"]) & (F.col("offset") >= s["offset"])
                                  for s in starts], F.lit(False)))
