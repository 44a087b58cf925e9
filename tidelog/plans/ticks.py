"""Tumbling-window counts over the device tick log, with late records.

Counted records are the distinct ticks with a non-null value.  Windows are
epoch-aligned, half-open 10-second windows.  A record's stream time is the
highest timestamp its log partition had delivered up to and including it
(offset order); it is accepted while ``window_end + grace > stream_time``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.codec import utf8_text
from tidelog.operators.aggregates import offset_block, running_count
from tidelog.operators.publishing import append_records
from tidelog.operators.records import distinct_records_clustered
from tidelog.operators.windows import classify_late, window_counts
from tidelog.plans.common import TICK_LOG, load_log

WINDOW_MS = 10_000
GRACE_MS = 10_000


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick log of a data folder, read with the envelope schema."""
    return load_log(spark, data_dir, TICK_LOG)


def counted(log: DataFrame, *extra: str) -> DataFrame:
    """Distinct ticks with a value, partitioned by log partition and offset block."""
    kept = log.where(F.col("value").isNotNull())
    return distinct_records_clustered(kept, ["partition"], {"_block": offset_block("offset")},
                                      "timestamp", *extra)


def tagged(log: DataFrame, *extra: str, size_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS) -> DataFrame:
    """Counted records with window, stream time, and late flags (no grace, grace)."""
    raw = log.where(F.col("value").isNotNull()).select("partition", "offset", "timestamp")
    return classify_late(counted(log, *extra), size_ms, {"late": 0, "late_with_grace": grace_ms},
                         maxima_from=raw)


def tick_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every counted tick with its window, stream time and late flags."""
    t = tagged(ticks(spark, data_dir))
    return t.select("partition", "offset", "timestamp", "window_start", "stream_time",
                    "late", "late_with_grace")


def tick_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted ticks per window, no grace."""
    return window_counts(tagged(ticks(spark, data_dir)), "late")


def tick_window_count_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted ticks per window, windows kept open 10 s longer."""
    return window_counts(tagged(ticks(spark, data_dir)), "late_with_grace")


def tick_window_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """A window's running count after every accepted tick (offset order per partition)."""
    t = tagged(ticks(spark, data_dir)).where(~F.col("late"))
    out = running_count(t, ["window_start"], ["partition", "offset"], ["partition", offset_block("offset")])
    return out.select("partition", "offset", "window_start", "count")


def window_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window: ticks accepted, dropped as late, and in total."""
    t = tagged(ticks(spark, data_dir))
    late = F.col("late").cast("bigint")
    return (t.groupBy("window_start")
            .agg(F.sum(1 - late).alias("accepted"), F.sum(late).alias("dropped"),
                 F.count(F.lit(1)).alias("total")))


def window_record() -> dict[str, Column]:
    """A windowed count as text: epoch-ms start as key, count as value."""
    return {"key": F.unix_millis("window_start").cast("string"), "value": F.col("count").cast("string")}


def project_window_keys(counts: DataFrame) -> DataFrame:
    """Windowed counts in output record form."""
    return counts.select(*[c.alias(n) for n, c in window_record().items()])


def publish_windows(counts: DataFrame, path: str, topic: str) -> None:
    """Add windowed counts to an output log; a window whose count has changed gets another record."""
    source = F.struct("window_start", "count").alias("source")
    records = counts.select(*[F.encode(c, "UTF-8").alias(n) for n, c in window_record().items()],
                            F.col("window_start").alias("timestamp"), source)
    append_records(records, path, topic, blocks=[F.floor(F.unix_seconds("timestamp") / 86_400)])


def window_key_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed counts in output record form (epoch-ms text key, count text value)."""
    return project_window_keys(tick_window_count(spark, data_dir))


def tick_window_count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted ticks per device and window; lateness judged before re-keying."""
    t = tagged(ticks(spark, data_dir), "key")
    kept = t.where(~F.col("late") & F.col("key").isNotNull())
    return (kept.groupBy(utf8_text("key").alias("device"), "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("count")))


# -- the window results stated in SQL (DuckDB), used as test oracles ----------

_TAGGED_SQL = """
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", key, "timestamp" FROM tick_log WHERE value IS NOT NULL),
timed AS (
  SELECT *, epoch_us("timestamp") // 1000 AS ms,
         max(epoch_us("timestamp") // 1000) OVER (
           PARTITION BY "partition" ORDER BY "offset"
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st_ms
  FROM recs),
tagged AS (
  SELECT *, ms - ms % 10000 AS ws_ms,
         (ms - ms % 10000) + 10000 <= st_ms AS late,
         (ms - ms % 10000) + 20000 <= st_ms AS late_with_grace
  FROM timed)
"""

TICK_LATE_RECORDS_SQL = _TAGGED_SQL + """
SELECT "partition", "offset", "timestamp", to_timestamp(ws_ms // 1000) AS window_start,
       to_timestamp(st_ms / 1000.0) AS stream_time, late, late_with_grace
FROM tagged
"""

TICK_WINDOW_COUNT_SQL = _TAGGED_SQL + """
SELECT to_timestamp(ws_ms // 1000) AS window_start, to_timestamp(ws_ms // 1000 + 10) AS window_end,
       count(*) AS count
FROM tagged WHERE NOT late GROUP BY ws_ms
"""

TICK_WINDOW_COUNT_GRACE_SQL = _TAGGED_SQL + """
SELECT to_timestamp(ws_ms // 1000) AS window_start, to_timestamp(ws_ms // 1000 + 10) AS window_end,
       count(*) AS count
FROM tagged WHERE NOT late_with_grace GROUP BY ws_ms
"""

WINDOW_DROP_REPORT_SQL = _TAGGED_SQL + """
SELECT to_timestamp(ws_ms // 1000) AS window_start,
       count(*) FILTER (WHERE NOT late) AS accepted, count(*) FILTER (WHERE late) AS dropped,
       count(*) AS total
FROM tagged GROUP BY ws_ms
"""

WINDOW_KEY_PROJECTION_SQL = _TAGGED_SQL + """
SELECT CAST(ws_ms AS VARCHAR) AS key, CAST(count(*) AS VARCHAR) AS value
FROM tagged WHERE NOT late GROUP BY ws_ms
"""

TICK_WINDOW_CHANGELOG_SQL = _TAGGED_SQL + """
SELECT "partition", "offset", to_timestamp(ws_ms // 1000) AS window_start,
       row_number() OVER (PARTITION BY ws_ms ORDER BY "partition", "offset") AS count
FROM tagged WHERE NOT late
"""
