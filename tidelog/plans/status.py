"""Windowed joins of the two status logs.

Both logs carry 4-byte int record keys and JSON values ``{key, status}``.
Records with a null or non-4-byte key, a tombstone (null or the text
``null``) or a malformed value are dropped before joining.  Left is log A,
right log B; rows carry the payload key and status of each side (``key1``,
``statusA`` from the left; ``key2``, ``statusB`` from the right), the record
key, the later of the two timestamps, and each side's partition and offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.codec import int32_from_bytes, int32_to_bytes
from tidelog.functions.json import DECODED, MALFORMED, TOMBSTONE, encode_json, with_decoded
from tidelog.functions.time import window_end, window_start
from tidelog.operators.aggregates import assign_offsets, offset_block
from tidelog.operators.joins import band_join
from tidelog.operators.records import by_record, distinct_records, tasks_for
from tidelog.plans.common import STATUS_LOG_A, STATUS_LOG_B, load_log

STATUS = T.StructType([
    T.StructField("key", T.IntegerType(), True),
    T.StructField("status", T.StringType(), True),
])

JOIN_COLUMNS = ["key", "key1", "key2", "statusA", "statusB", "timestamp",
                "left_partition", "left_offset", "right_partition", "right_offset"]
LABEL_COLUMNS = ["key", "label", "timestamp", "left_partition", "left_offset",
                 "right_partition", "right_offset"]


def status_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The two status logs of a data folder (left, right)."""
    return load_log(spark, data_dir, STATUS_LOG_A), load_log(spark, data_dir, STATUS_LOG_B)


def decode_status(log: DataFrame) -> DataFrame:
    """Per record: ids, time, record key, payload fields and decode flags."""
    d = with_decoded(by_record(log, tasks_for(log, log.count())), "value", STATUS)
    rows = d.select("topic", "partition", "offset", "timestamp",
                    int32_from_bytes("key").alias("record_key"),
                    F.col("_d.data.key").alias("payload_key"),
                    F.col("_d.data.status").alias("status"),
                    (F.col("_d.status") == TOMBSTONE).alias("is_tombstone"),
                    (F.col("_d.status") == MALFORMED).alias("is_malformed"))
    return rows.distinct()  # copies meet in the by-record partitioning: no further shuffle


def status_log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both status logs decoded, one row per distinct record."""
    a, b = status_logs(spark, data_dir)
    return decode_status(a).unionByName(decode_status(b))


def status_quarantine(log: DataFrame) -> DataFrame:
    """Raw records of a status log whose value does not decode."""
    d = with_decoded(log, "value", STATUS)
    bad = d.where(F.col("_d.status") == MALFORMED).drop("_d")
    return distinct_records(bad, "key", "value", "timestamp")


def status_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed records of both status logs, raw, as the joins set them aside."""
    a, b = status_logs(spark, data_dir)
    return status_quarantine(a).unionByName(status_quarantine(b)).select(
        "topic", "partition", "offset", "timestamp", "key", "value")


def join_side(log: DataFrame, prefix: str) -> DataFrame:
    """Records that can join, with columns prefixed for one side."""
    records = by_record(log, tasks_for(log, log.count()))
    d = with_decoded(records.withColumn("rkey", int32_from_bytes("key")), "value", STATUS)
    # timestamps are never null in a log; stating it keeps both uses of a
    # side in a full join identical, so Spark computes the side once
    kept = d.where(F.col("rkey").isNotNull() & F.col("timestamp").isNotNull()
                   & (F.col("_d.status") == DECODED))
    recs = distinct_records(kept, "timestamp", "rkey", F.col("_d.data").alias("_p"))
    return recs.select(F.col("rkey").alias(f"{prefix}_rkey"),
                       F.col("_p.key").alias(f"{prefix}_pkey"),
                       F.col("_p.status").alias(f"{prefix}_status"),
                       F.col("timestamp").alias(f"{prefix}_ts"),
                       F.col("partition").alias(f"{prefix}_partition"),
                       F.col("offset").alias(f"{prefix}_offset"))


def shape_join(joined: DataFrame, *extra: str) -> DataFrame:
    """The joined record: key, payload keys and statuses, later timestamp, ids, and any ``extra`` columns."""
    return joined.select(
        F.coalesce("l_rkey", "r_rkey").alias("key"),
        F.col("l_pkey").alias("key1"), F.col("r_pkey").alias("key2"),
        F.col("l_status").alias("statusA"), F.col("r_status").alias("statusB"),
        F.greatest("l_ts", "r_ts").alias("timestamp"),
        F.col("l_partition").alias("left_partition"), F.col("l_offset").alias("left_offset"),
        F.col("r_partition").alias("right_partition"), F.col("r_offset").alias("right_offset"), *extra)


def join_tasks(left_log: DataFrame, right_log: DataFrame) -> int | None:
    """Partitions for joining the logs; a right record may sit in two time buckets."""
    return tasks_for(left_log, left_log.count() + 2 * right_log.count())


def status_join(left_log: DataFrame, right_log: DataFrame, distance_s: float, how: str) -> DataFrame:
    """Join two status logs within ``distance_s`` seconds (``inner``, ``left``, ``full``)."""
    l, r = join_side(left_log, "l"), join_side(right_log, "r")
    joined = band_join(l, r, "l_rkey", "r_rkey", "l_ts", "r_ts", distance_s, how, tasks=join_tasks(left_log, right_log))
    return shape_join(joined)


def label_join(joined: DataFrame) -> DataFrame:
    """Label left-join rows ``joined`` or ``not-joined``."""
    label = F.when(F.col("right_offset").isNull(), F.lit("not-joined")).otherwise(F.lit("joined"))
    return joined.withColumn("label", label).select(*LABEL_COLUMNS)


def status_join_inner(spark: SparkSession, data_dir: str, distance_s: float = 30) -> DataFrame:
    """Matching pairs of the status logs within 30 seconds."""
    a, b = status_logs(spark, data_dir)
    return status_join(a, b, distance_s, "inner")


def status_join_left(spark: SparkSession, data_dir: str, distance_s: float = 30) -> DataFrame:
    """Matching pairs within 30 seconds plus unmatched left records."""
    a, b = status_logs(spark, data_dir)
    return status_join(a, b, distance_s, "left")


def status_join_outer(spark: SparkSession, data_dir: str, distance_s: float = 20) -> DataFrame:
    """Matching pairs within 20 seconds plus unmatched records of both logs."""
    a, b = status_logs(spark, data_dir)
    return status_join(a, b, distance_s, "full")


def status_join_outer_cross_layout(spark: SparkSession, data_dir: str, distance_s: float = 30) -> DataFrame:
    """Full outer join of a 3-partition and a 6-partition log.

    The join shuffles both sides by (key, time bucket), so neither log's
    partition numbering matters.
    """
    a, b = status_logs(spark, data_dir)
    return status_join(a, b, distance_s, "full")


def status_join_labelled(spark: SparkSession, data_dir: str, distance_s: float = 10) -> DataFrame:
    """Left join within 10 seconds, each row labelled joined or not-joined."""
    a, b = status_logs(spark, data_dir)
    return label_join(status_join(a, b, distance_s, "left"))


def join_pairs_per_window(spark: SparkSession, data_dir: str, distance_s: float = 30,
                          size_ms: int = 10_000) -> DataFrame:
    """Inner-joined pairs per tumbling window of their (later) timestamp."""
    pairs = status_join_inner(spark, data_dir, distance_s)
    start = window_start(F.col("timestamp"), size_ms)
    return (pairs.groupBy(start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("pairs"))
            .select("window_start", window_end(F.col("window_start"), size_ms).alias("window_end"), "pairs"))


def compare_distances(left_log: DataFrame, right_log: DataFrame, distances_s: Sequence[int]) -> DataFrame:
    """Per distance: matching pairs, and the records of each side with and without a match.

    The logs are joined once, at the largest distance.  Both records of a pair
    get its time gap, so one aggregation counts every record's matches within
    each distance.
    """
    left, right = join_side(left_log, "l"), join_side(right_log, "r")

    def record(prefix: str, gap: Column) -> Column:
        return F.struct(F.lit(prefix).alias("side"), F.col(f"{prefix}_partition").alias("partition"),
                        F.col(f"{prefix}_offset").alias("offset"), gap.cast("bigint").alias("gap"))

    gap = F.abs(F.unix_micros("l_ts") - F.unix_micros("r_ts"))
    pairs = band_join(left, right, "l_rkey", "r_rkey", "l_ts", "r_ts", max(distances_s),
                      tasks=join_tasks(left_log, right_log))
    met = pairs.select(F.inline(F.array(record("l", gap), record("r", gap))))
    alone = [df.select(record(prefix, F.lit(None)).alias("x")).select("x.*") for prefix, df in (("l", left), ("r", right))]
    records = met.unionByName(alone[0]).unionByName(alone[1]).groupBy("side", "partition", "offset").agg(
        *[F.count_if(F.col("gap") <= d * 1_000_000).alias(f"within_{d}") for d in distances_s])

    def counts(d: int) -> Column:
        matched = F.col(f"within_{d}") > 0
        of = {name: F.col("side") == prefix for name, prefix in (("left", "l"), ("right", "r"))}
        return F.struct(F.lit(d).alias("distance_s"),
                        F.coalesce(F.sum(F.when(of["left"], F.col(f"within_{d}"))), F.lit(0)).alias("pairs"),
                        *[F.count_if(side & kept).alias(f"{name}_{state}") for name, side in of.items()
                          for state, kept in (("matched", matched), ("unmatched", ~matched))])

    return records.agg(F.array(*map(counts, distances_s)).alias("rows")).select(F.inline("rows"))


def join_distance_report(spark: SparkSession, data_dir: str, distances_s: Sequence[int] = (10, 20, 30)) -> DataFrame:
    """How many status records join at distances of 10, 20 and 30 seconds, to choose one."""
    return compare_distances(*status_logs(spark, data_dir), distances_s)


def current_statuses(left_log: DataFrame, right_log: DataFrame) -> DataFrame:
    """Each key's latest status in both logs, side by side; null where a log has none or its latest is a tombstone.

    The greatest timestamp, then partition, then offset is the latest.  Both
    sides fold in one aggregation, and copies change nothing in it.
    """
    def latest(log: DataFrame, side: str) -> DataFrame:
        d = with_decoded(log.withColumn("rkey", int32_from_bytes("key")), "value", STATUS)
        kept = d.where(F.col("rkey").isNotNull() & F.col("_d.status").isin(DECODED, TOMBSTONE))
        return kept.select(F.lit(side).alias("side"), F.col("rkey").alias("key"), F.struct(
            "timestamp", "partition", "offset", (F.col("_d.status") == TOMBSTONE).alias("gone"), "_d.data.status").alias("record"))

    rows = latest(left_log, "A").unionByName(latest(right_log, "B"))
    newest = rows.groupBy("key").agg(*[F.max(F.when(F.col("side") == side, F.col("record"))).alias(side) for side in "AB"])
    shown = {f"{name}{side}": F.when(~F.col(f"{side}.gone"), F.col(f"{side}.{field}"))
             for side in "AB" for name, field in (("status", "status"), ("time", "timestamp"))}
    table = newest.select("key", *[c.alias(name) for name, c in shown.items()])
    return table.where(F.col("timeA").isNotNull() | F.col("timeB").isNotNull())


def status_current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current status of every key in both status logs."""
    return current_statuses(*status_logs(spark, data_dir))


def repartitioned(log: DataFrame, partitions: int) -> DataFrame:
    """The log's records dealt anew into ``partitions`` by key, each with its old place.

    Logs dealt into as many partitions line up by key.  Offsets follow the old
    partition and offset, so records of a key keep their order; records
    without a key are spread evenly.
    """
    moved = distinct_records(log, "key", "value", "timestamp").withColumnsRenamed({"partition": "source_partition", "offset": "source_offset"})
    spread = F.coalesce(F.col("key"), F.encode(F.concat_ws("/", "source_partition", "source_offset"), "UTF-8"))
    placed = moved.withColumn("partition", F.pmod(F.xxhash64(spread), F.lit(partitions)).cast("int"))
    order = ["source_partition", "source_offset"]
    numbered = assign_offsets(placed, "partition", order, ["source_partition", offset_block("source_offset")], "offset")
    return numbered.select(*order, "partition", "offset", "key", "value", "timestamp")


def log_repartition(spark: SparkSession, data_dir: str, partitions: int = 6) -> DataFrame:
    """The first status log with as many partitions as the second has."""
    return repartitioned(status_logs(spark, data_dir)[0], partitions)


def joined_records(joined: DataFrame) -> DataFrame:
    """Joined rows as output records: 4-byte key, JSON value, row timestamp, and the row itself as ``source``."""
    value = encode_json(F.struct("key1", "key2", "statusA", "statusB"))
    return _records(joined, value)


def labelled_records(labelled: DataFrame) -> DataFrame:
    """Labelled rows as output records: 4-byte key, label text, timestamp, and the row itself as ``source``."""
    return _records(labelled, F.col("label"))


def _records(rows: DataFrame, value: Column) -> DataFrame:
    return rows.select(int32_to_bytes("key").alias("key"), F.encode(value, "UTF-8").alias("value"), "timestamp",
                       F.struct(*rows.columns).alias("source"))
