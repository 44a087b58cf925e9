"""What a replay should know beforehand about the partitions of every log, and where it starts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.replay import time_index
from tidelog.plans.common import ALL_FEEDS, ALL_LOGS, load_log
from tidelog.sources.logs import RECORD_ID


def profile_partitions(log: DataFrame) -> DataFrame:
    """Per topic and partition: records, extra copies, tombstones, offset gaps and range, time range."""
    recs = log.groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("copies"), F.first(F.col("value").isNull()).alias("tombstone"),
        F.min("timestamp").alias("timestamp"))
    profile = recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("copies") - 1).alias("extra_copies"),
        F.count_if("tombstone").alias("tombstones"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")
    return profile.select("topic", "partition", "records", "extra_copies", "tombstones", "first_offset",
                          "last_offset", missing.alias("missing_offsets"), "first_time", "last_time")


def log_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile of every partition of every log in a data folder."""
    return profile_partitions(reduce(DataFrame.unionByName, (load_log(spark, data_dir, t) for t in ALL_LOGS)))


def log_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where to start reading every partition of every log for a replay from any hour."""
    logs = (load_log(spark, data_dir, t).select("topic", "partition", "offset", "timestamp") for t in ALL_LOGS + ALL_FEEDS)
    return time_index(reduce(DataFrame.unionByName, logs))


LOG_TIME_INDEX_SQL = """
WITH logs AS (
  SELECT topic, "partition", "offset", "timestamp" FROM entity_log
  UNION ALL BY NAME SELECT topic, "partition", "offset", "timestamp" FROM text_lines
  UNION ALL BY NAME SELECT topic, "partition", "offset", "timestamp" FROM status_log_a
  UNION ALL BY NAME SELECT topic, "partition", "offset", "timestamp" FROM status_log_b
  UNION ALL BY NAME SELECT topic, "partition", "offset", "timestamp" FROM tick_log
  UNION ALL BY NAME SELECT topic, "partition", "offset", "timestamp" FROM record_log
  UNION ALL BY NAME SELECT topic, "partition", "offset", "timestamp" FROM status_feed_a
  UNION ALL BY NAME SELECT topic, "partition", "offset", "timestamp" FROM status_feed_b),
firsts AS (
  SELECT topic, "partition", date_trunc('hour', "timestamp") AS hour, min("offset") AS first
  FROM logs GROUP BY ALL),
found AS (
  SELECT topic, "partition", hour, min(first) OVER (PARTITION BY topic, "partition" ORDER BY hour DESC) AS "offset" FROM firsts)
SELECT DISTINCT f.topic, f."partition", f.hour, f."offset", l."timestamp"
FROM found f JOIN logs l USING (topic, "partition", "offset")
"""

LOG_PARTITION_PROFILE_SQL = """
WITH logs AS (
  SELECT * FROM entity_log UNION ALL BY NAME SELECT * FROM text_lines
  UNION ALL BY NAME SELECT * FROM status_log_a UNION ALL BY NAME SELECT * FROM status_log_b
  UNION ALL BY NAME SELECT * FROM tick_log UNION ALL BY NAME SELECT * FROM record_log)
SELECT topic, "partition", count(DISTINCT "offset") AS records, count(*) - count(DISTINCT "offset") AS extra_copies,
       count(DISTINCT "offset") FILTER (WHERE value IS NULL) AS tombstones,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM logs GROUP BY topic, "partition"
"""
