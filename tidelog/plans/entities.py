"""Jobs over the entity (impression) log.

Keys are account ids as bytes (compared exactly: case and trailing spaces
matter); values are JSON impressions ``{id, some_num, name, type}``; a null
value is a tombstone that deletes its key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.codec import utf8_text
from tidelog.functions.json import DECODED, MALFORMED, encode_json, with_decoded
from tidelog.functions.time import epoch_ms, instant, local_instant, render_time
from tidelog.operators.aggregates import count_by, latest_per_key, offset_block, running_count
from tidelog.operators.records import (
    by_record,
    checked_distinct_records,
    distinct_records,
    distinct_records_clustered,
)
from tidelog.operators.replay import offsets_for_time as seek_offsets
from tidelog.operators.replay import replay_from
from tidelog.plans.common import ENTITY_LOG, load_log
from tidelog.session import shared_dir
from tidelog.sources.logs import ENVELOPE, read_log, write_log

IMPRESSION = T.StructType([
    T.StructField("id", T.IntegerType(), True),
    T.StructField("some_num", T.IntegerType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("type", T.StringType(), True),
])
IMPRESSION_FIELDS = [f.name for f in IMPRESSION.fields]

SEEK_AT = "2026-03-05T12:00:00Z"
SNAPSHOT_AT = "2026-03-05T12:00:00Z"
LOCAL_SEEK_AT = "2026-03-05 13:30:00"
LOCAL_SEEK_ZONE = "Europe/Berlin"
RENDER_ZONE = "Europe/Warsaw"
SCAN_PARTITIONS = (0, 5, 20)


def entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entity log of a data folder, read with the envelope schema."""
    return load_log(spark, data_dir, ENTITY_LOG)


# -- counting ----------------------------------------------------------------

def live_records(log: DataFrame) -> DataFrame:
    """Distinct records with a key and a non-null value."""
    kept = log.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return distinct_records(kept, "key")


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per key, tombstones and null keys not counted."""
    return count_by(live_records(entities(spark, data_dir)), "key")


def count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key running count after each record, in (partition, offset) order.

    Records are shuffled once, by (key, partition, offset block); the
    de-duplication, block totals and in-block numbering all run inside that
    partitioning, and only the small table of block totals moves again.
    """
    log = entities(spark, data_dir)
    kept = log.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    recs = distinct_records_clustered(kept, ["key", "partition"], {"_block": offset_block("offset")})
    out = running_count(recs, ["key"], ["partition", "offset"], ["partition", "_block"])
    return out.select("partition", "offset", "key", "count")


# -- decoding ----------------------------------------------------------------

def decoded(log: DataFrame) -> DataFrame:
    """Distinct records with their decode status and typed payload.

    Records are shuffled once by id; each value is then parsed once, on
    every core, and copies are dropped locally.
    """
    d = with_decoded(by_record(log), "value", IMPRESSION)
    return distinct_records(d, "key", "timestamp", "_d")


def impressions(log: DataFrame) -> DataFrame:
    """Typed impression rows of the records whose value decodes."""
    d = decoded(log)
    return (d.where(F.col("_d.status") == DECODED)
            .select("partition", "offset", "key", "timestamp",
                    *[F.col(f"_d.data.{c}").alias(c) for c in IMPRESSION_FIELDS]))


def quarantine(log: DataFrame) -> DataFrame:
    """Records whose value cannot be decoded, with the raw text; only these are shuffled."""
    bad = with_decoded(log, "value", IMPRESSION).where(F.col("_d.status") == MALFORMED)
    return distinct_records(bad, "key", utf8_text("value").alias("raw")).select("partition", "offset", "key", "raw")


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed impression rows (partition, offset, fields) of the values that decode."""
    rows = impressions(entities(spark, data_dir))
    return rows.select("partition", "offset", *IMPRESSION_FIELDS)


def json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity records whose values are malformed, with their raw text."""
    return quarantine(entities(spark, data_dir))


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows as indented JSON text with null fields kept."""
    rows = impressions(entities(spark, data_dir))
    return rows.select("partition", "offset",
                       encode_json(F.struct(*IMPRESSION_FIELDS)).alias("json"))


def count_by_value_field(spark: SparkSession, data_dir: str, field: str = "type") -> DataFrame:
    """Impressions re-keyed by a decoded field and counted per value."""
    rows = impressions(entities(spark, data_dir))
    return count_by(rows, field)


def table_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows as records: source key, JSON value as UTF-8, source timestamp."""
    rows = impressions(entities(spark, data_dir))
    value = F.encode(encode_json(F.struct(*IMPRESSION_FIELDS)), "UTF-8")
    return rows.select(F.col("partition").alias("source_partition"),
                       F.col("offset").alias("source_offset"),
                       "key", value.alias("value"), "timestamp")


# More partitions than a source topic has; published offsets leave room for them.
SOURCE_PARTITIONS = 1 << 20


def publish_records(records: DataFrame, path: str, topic: str = "impressions_json",
                    partitions: int = 21) -> None:
    """Write keyed records to a log folder; equal keys share a partition.

    A record's offset comes from its place in the source, so it is the same
    however much of the source is published, and grows with the source offset.
    """
    dest = F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")
    place = F.col("source_offset") * SOURCE_PARTITIONS + F.col("source_partition")
    write_log(records.select("key", "value", F.lit(topic).alias("topic"), dest.alias("partition"),
                             place.alias("offset"), "timestamp"), path)


# -- compaction --------------------------------------------------------------

def compact(log: DataFrame, until=None) -> DataFrame:
    """Latest record per (partition, key); keys whose latest is a tombstone go.

    ``until`` keeps only records stamped at or before that instant, which
    rebuilds the table as it stood then.
    """
    kept = log.where(F.col("key").isNotNull())
    if until is not None:
        kept = kept.where(F.col("timestamp") <= until)
    recs = distinct_records(kept, "key", "timestamp", "value")
    latest = latest_per_key(recs, ["partition", "key"], "offset", ["timestamp", "value"])
    return (latest.where(F.col("value").isNotNull())
            .select("partition", "key", "offset", "timestamp", "value"))


def compact_batch(batch: DataFrame) -> DataFrame:
    """Newest record per (partition, key) of a bounded batch, tombstones kept.

    Used to merge micro-batches into an upsert table, where a tombstone must
    survive to delete the key.
    """
    kept = batch.where(F.col("key").isNotNull())
    recs = distinct_records(kept, "key", "timestamp", "value")
    return latest_per_key(recs, ["partition", "key"], "offset", ["timestamp", "value"])


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compacted entity table: latest record per (partition, key), deletes applied."""
    return compact(entities(spark, data_dir))


def snapshot_as_of(spark: SparkSession, data_dir: str, at: str = SNAPSHOT_AT) -> DataFrame:
    """The entity table as it stood at ``at``: compaction of the records stamped by then."""
    return compact(entities(spark, data_dir), until=instant(at))


# -- scanning, sinks ---------------------------------------------------------

def log_scan_dedup(spark: SparkSession, data_dir: str, table: str = ENTITY_LOG) -> DataFrame:
    """Every record of a log once, all six columns; copies that disagree fail the job."""
    return checked_distinct_records(load_log(spark, data_dir, table))


def log_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids whose copies in the dump differ, with the number of variants."""
    from tidelog.operators.records import conflicting_copies
    return conflicting_copies(entities(spark, data_dir))


def roundtrip(log: DataFrame, path: str) -> DataFrame:
    """Write records to a log folder and read them back with the envelope."""
    write_log(log, path)
    return read_log(log.sparkSession, path, verify=False).select(*[f.name for f in ENVELOPE.fields])


def log_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated entity log, after a trip through a log folder sink."""
    recs = checked_distinct_records(entities(spark, data_dir))
    return roundtrip(recs, shared_dir(spark, "log_roundtrip"))


def scan_partitions(log: DataFrame, partitions: Iterable[int]) -> DataFrame:
    """Only the listed partitions; the filter reaches the Parquet scan."""
    wanted = sorted(set(int(p) for p in partitions))
    return log.where(F.col("partition").isin(wanted))


def partition_scan(spark: SparkSession, data_dir: str,
                   partitions: Iterable[int] = SCAN_PARTITIONS) -> DataFrame:
    """Distinct records of the listed partitions only, all six columns."""
    recs = scan_partitions(entities(spark, data_dir), partitions)
    return distinct_records(recs, "key", "value", "timestamp").select(
        "key", "value", "topic", "partition", "offset", "timestamp")


# -- seeking and replay ------------------------------------------------------

def offsets_for_time(spark: SparkSession, data_dir: str, at: str = SEEK_AT) -> DataFrame:
    """Per partition, the lowest offset stamped at or after ``at``."""
    log = entities(spark, data_dir).select("partition", "offset", "timestamp")
    return seek_offsets(log, instant(at))


def offsets_for_local_time(spark: SparkSession, data_dir: str, local: str | None = None,
                           zone: str | None = None) -> DataFrame:
    """Start offsets for a wall-clock time in a named zone; a time given without one is in UTC."""
    t = local_instant(local, zone or "UTC") if local else local_instant(LOCAL_SEEK_AT, zone or LOCAL_SEEK_ZONE)
    log = entities(spark, data_dir).select("partition", "offset", "timestamp")
    return seek_offsets(log, t).select("partition", t.alias("t"), "offset", "timestamp")


def replay(log: DataFrame, at, partitions: Iterable[int] | None = None) -> DataFrame:
    """Distinct records of the listed partitions from each one's start offset."""
    if partitions is not None:
        log = scan_partitions(log, partitions)
    starts = seek_offsets(log.select("partition", "offset", "timestamp"), at)
    recs = distinct_records(log, "key", "value", "timestamp")
    return replay_from(recs, starts).select("key", "value", "partition", "offset", "timestamp")


def replay_from_time(spark: SparkSession, data_dir: str, at: str = SEEK_AT,
                     zone: str | None = None, partitions: Iterable[int] | None = None) -> DataFrame:
    """Replay from ``at`` (an instant, or a wall-clock time in ``zone``)."""
    t = local_instant(at, zone) if zone else instant(at)
    return replay(entities(spark, data_dir), t, partitions)


def replay_then_decode(spark: SparkSession, data_dir: str, at: str = SEEK_AT) -> DataFrame:
    """Replayed records decoded into typed impression rows."""
    replayed = replay(entities(spark, data_dir), instant(at))
    d = with_decoded(replayed, "value", IMPRESSION)
    return (d.where(F.col("_d.status") == DECODED)
            .select("partition", "offset", "timestamp", utf8_text("key").alias("key_text"),
                    *[F.col(f"_d.data.{c}").alias(c) for c in IMPRESSION_FIELDS]))


def audit_tombstones(log: DataFrame) -> DataFrame:
    """Per record: key as text, whether it is a tombstone, and the value bytes."""
    recs = distinct_records(log, "key", "value")
    return recs.select("partition", "offset", utf8_text("key").alias("key_text"),
                       F.col("value").isNull().alias("is_tombstone"), "value")


def tombstone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record: key as text, tombstone flag and the value bytes."""
    return audit_tombstones(entities(spark, data_dir))


def publish_audit(audit: DataFrame, report_path: str, values_path: str) -> None:
    """Write the tombstone keys as a report and pass the other values on."""
    audit.where("is_tombstone").select("partition", "offset", "key_text").write.parquet(report_path)
    audit.where(~F.col("is_tombstone")).select("partition", "offset", "value").write.parquet(values_path)


def render_times(log: DataFrame, zone: str) -> DataFrame:
    """Per record: epoch milliseconds and wall-clock text in UTC and in ``zone``."""
    recs = distinct_records(log, "timestamp")
    ts = F.col("timestamp")
    return recs.select("partition", "offset", epoch_ms(ts).alias("epoch_ms"),
                       render_time(ts, "UTC").alias("utc_text"),
                       render_time(ts, zone).alias("local_text"))


def record_time_render(spark: SparkSession, data_dir: str, zone: str = RENDER_ZONE) -> DataFrame:
    """Event times of the entity log rendered for auditing replays."""
    return render_times(entities(spark, data_dir), zone)


# -- the results above stated in SQL (DuckDB), used as test oracles -----------

COUNT_BY_KEY_SQL = """
WITH live AS (
  SELECT DISTINCT topic, "partition", "offset", key FROM entity_log
  WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT key, count(*) AS count FROM live GROUP BY key
"""

COUNT_CHANGELOG_SQL = """
WITH live AS (
  SELECT DISTINCT topic, "partition", "offset", key FROM entity_log
  WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT "partition", "offset", key,
       row_number() OVER (PARTITION BY key ORDER BY "partition", "offset") AS count
FROM live
"""

LATEST_BY_KEY_SQL = """
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM entity_log
  WHERE key IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) AS rn FROM recs)
SELECT "partition", key, "offset", "timestamp", value FROM ranked
WHERE rn = 1 AND value IS NOT NULL
"""

SNAPSHOT_AS_OF_SQL = """
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM entity_log
  WHERE key IS NOT NULL AND "timestamp" <= TIMESTAMPTZ '2026-03-05 12:00:00+00'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) AS rn FROM recs)
SELECT "partition", key, "offset", "timestamp", value FROM ranked
WHERE rn = 1 AND value IS NOT NULL
"""

DISTINCT_RECORDS_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM entity_log
"""

OFFSETS_FOR_TIME_SQL = """
SELECT "partition",
       min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-05 12:00:00+00') AS "offset",
       arg_min("timestamp", "offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-05 12:00:00+00')
         AS "timestamp"
FROM entity_log GROUP BY "partition"
"""

REPLAY_FROM_TIME_SQL = """
WITH starts AS (
  SELECT "partition",
         min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-05 12:00:00+00') AS start
  FROM entity_log GROUP BY "partition"),
recs AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM entity_log)
SELECT r.key, r.value, r."partition", r."offset", r."timestamp"
FROM recs r JOIN starts s ON r."partition" = s."partition"
WHERE r."offset" >= s.start
"""

PARTITION_SCAN_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM entity_log
WHERE "partition" IN (0, 5, 20)
"""

OFFSETS_FOR_LOCAL_TIME_SQL = """
WITH t AS (SELECT timezone('Europe/Berlin', TIMESTAMP '2026-03-05 13:30:00') AS t)
SELECT "partition", t.t AS t,
       min("offset") FILTER (WHERE "timestamp" >= t.t) AS "offset",
       arg_min("timestamp", "offset") FILTER (WHERE "timestamp" >= t.t) AS "timestamp"
FROM entity_log, t GROUP BY "partition", t.t
"""
