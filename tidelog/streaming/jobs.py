"""Streaming jobs over the project's logs.

Each ``run_*`` function runs a job from a log into a sink with a checkpoint and
returns the sink's current contents as a batch DataFrame.  Started again with
the same ``work`` folder and more input, a job picks up where it stopped.

Jobs take these options by name (the joins read two logs, so no ``source``):

* ``source``: a stream with the six log columns to read instead of the log in
  the data folder, for example ``read_kafka(..., stream=True)``;
* ``max_files``: how many files a micro-batch may take;
* ``trigger``: for example ``{"processingTime": "1 minute"}`` to keep running
  until stopped, instead of ending with the input available now;
* ``state_partitions``, for joins: see ``stream_conf``.

Records are told apart by topic, partition and offset, and copies count once,
whatever batch brings them.  Jobs that store records compare a batch with what
is stored; jobs that store totals mark the offsets they have seen in a table of
their own.  Joins, which have a watermark, leave it to Spark.

Counting jobs keep a table (``table``), whose changes can be read batch by
batch, and publish each batch's changed counts to a log (``changed``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.codec import int32_from_bytes, int64_to_bytes, utf8_text
from tidelog.functions.json import DECODED, encode_json, with_decoded
from tidelog.functions.time import instant
from tidelog.operators.aggregates import latest_per_key, offset_block
from tidelog.operators.joins import settle_unmatched, stream_band_join
from tidelog.operators.records import distinct_records, distinct_stream_records, tasks_for
from tidelog.operators.windows import is_late, tag_windows, window_counts, with_stream_time
from tidelog.plans import entities as E
from tidelog.plans import records as R
from tidelog.plans import status as S
from tidelog.plans import ticks as K
from tidelog.plans import words as W
from tidelog.plans.common import (ALL_LOGS, ENTITY_LOG, RECORD_LOG, STATUS_FEED_A, STATUS_FEED_B, STATUS_LOG_A,
                                  STATUS_LOG_B, TEXT_LOG, TICK_LOG, log_path)
from tidelog.session import session_conf, shared_dir
from tidelog.sources.logs import ENVELOPE, ROWS_PER_FILE, log_exists, read_log, read_log_stream
from tidelog.streaming.sinks import append_files, append_new, append_records, each_batch, run
from tidelog.streaming.tables import merge_batch, new_records, read_table

STATE_PARTITIONS = 24  # even shares for most numbers of cores
ROWS_PER_BLOCK = 1 << 14  # joined records of a minute that one task may number


# Join state on disk, in one store per partition for both sides.  Counting a
# store's rows would take a lookup before every write and removal, and files
# allocated ahead take 4 MB a store, however little is in it.
JOIN_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def stream_conf(spark: SparkSession, state_partitions: int | None = None):
    """Settings a streaming join starts with.

    A query's first run fixes its number of state partitions for good, so it is
    a setting of the job and doesn't follow the executors that happen to be
    there.  Large joins want more than the default.
    """
    return session_conf(spark, {"spark.sql.shuffle.partitions": str(state_partitions or STATE_PARTITIONS), **JOIN_STATE})


def _run_batches(spark: SparkSession, log: str, work: str, handle: Callable[[DataFrame, int], None],
                 source: DataFrame | None = None, max_files: int | None = None, trigger: dict | None = None) -> None:
    """Hand a log's micro-batches to ``handle``."""
    stream = source if source is not None else read_log_stream(spark, log, max_files_per_trigger=max_files)
    run(each_batch(stream, handle, f"{work}/checkpoint", trigger=trigger))


# -- counts ------------------------------------------------------------------

def add_counts(counts: DataFrame, work: str, batch_id: int, topic: str, key: Column, timestamp: Column | None = None) -> None:
    """Add a batch's ``counts`` to the table under ``work`` and publish the new totals.

    A total's record has ``key`` as its key, the count as an 8-byte big-endian
    integer and, unless it is given, the epoch as its ``timestamp``.
    """
    keys = [c for c in counts.columns if c != "count"]
    changed = merge_batch(counts, f"{work}/table", batch_id, keys, lambda rows: rows.groupBy(*keys).agg(F.sum("count").alias("count")))
    append_records(changed.select(key.cast("binary").alias("key"), int64_to_bytes("count").alias("value"),
                                  (F.timestamp_millis(F.lit(0)) if timestamp is None else timestamp).alias("timestamp"),
                                  F.struct(*changed.columns).alias("source")), f"{work}/changed", batch_id, topic)


def _run_counts(spark: SparkSession, log: str, count: Callable[[DataFrame], DataFrame], key: str, kind: str, topic: str,
                work: str, **options) -> DataFrame:
    """Keep counts by ``key`` current, counting each batch's new records."""
    _run_batches(spark, log, work, lambda batch, batch_id: add_counts(
        count(new_records(batch, f"{work}/seen", batch_id)), work, batch_id, topic, F.col(key)), **options)
    return read_table(spark, f"{work}/table", f"{key} {kind}, count bigint", [key])


def run_word_count_stream(spark: SparkSession, data_dir: str, work: str | None = None, **options) -> DataFrame:
    """Word counts over the text log, kept current batch by batch."""
    return _run_counts(spark, log_path(data_dir, TEXT_LOG), lambda log: W.count_words(W.tokens(log)), "word", "string",
                       "words_counted", work or shared_dir(spark, "word_count_stream"), **options)


def run_word_count_upsert_stream(spark: SparkSession, data_dir: str, work: str | None = None, **options) -> DataFrame:
    """Word counts merged per micro-batch into a table keyed by word."""
    return run_word_count_stream(spark, data_dir, work or shared_dir(spark, "word_count_upsert"), **options)


def run_count_by_key_stream(spark: SparkSession, data_dir: str, work: str | None = None, **options) -> DataFrame:
    """Per-key counts over the entity log, kept current batch by batch."""
    return _run_counts(spark, log_path(data_dir, ENTITY_LOG), lambda log: E.count_by(E.live_records(log), "key"), "key",
                       "binary", "entities_counted", work or shared_dir(spark, "count_by_key_stream"), **options)


# -- compaction ---------------------------------------------------------------

LATEST = "partition int, key binary, offset bigint, timestamp timestamp, value binary"


def merge_latest(batch: DataFrame, batch_id: int, path: str) -> None:
    """Merge a batch into the entity table: the highest offset wins, a tombstone deletes its key.

    The table keeps tombstones, so an older record that comes later doesn't
    bring a deleted key back.
    """
    merge_batch(E.compact_batch(batch), path, batch_id, ["partition", "key"],
                lambda rows: latest_per_key(rows, ["partition", "key"], "offset", ["timestamp", "value"]))


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The entity table that ``merge_latest`` keeps."""
    return read_table(spark, path, LATEST, ["partition", "key"]).where(F.col("value").isNotNull())


def run_latest_by_key_upsert_stream(spark: SparkSession, data_dir: str, work: str | None = None, **options) -> DataFrame:
    """The current entity table, merged batch by batch from the log stream."""
    work = work or shared_dir(spark, "latest_by_key_upsert")
    _run_batches(spark, log_path(data_dir, ENTITY_LOG), work,
                 lambda batch, batch_id: merge_latest(batch, batch_id, f"{work}/table"), **options)
    return read_latest(spark, f"{work}/table")


# -- per-record maps -----------------------------------------------------------

def _append(rows: DataFrame, path: str) -> None:
    """Store rows that come from one record each, once per record."""
    append_new(rows.withColumn("block", offset_block("offset", ROWS_PER_FILE)), path, ["partition", "offset"], ["block"])


def _appended(spark: SparkSession, path: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``_append`` has stored at ``path`` of the rows that ``build`` makes; none before the first."""
    empty = build(spark.createDataFrame([], ENVELOPE))
    if not log_exists(spark, path):
        return spark.createDataFrame([], empty.schema)
    return spark.read.schema(empty.schema).parquet(path).select(*empty.columns)


def run_json_decode_stream(spark: SparkSession, data_dir: str, work: str | None = None, part: str = "decoded",
                           **options) -> DataFrame:
    """Typed rows (``part='decoded'``) or quarantined records (``'quarantine'``), each in a table of its own."""
    work = work or shared_dir(spark, "json_decode_stream")
    tables = {"decoded": lambda log: E.impressions(log).select("partition", "offset", *E.IMPRESSION_FIELDS), "quarantine": E.quarantine}

    def decode(batch: DataFrame, batch_id: int) -> None:
        for name, build in tables.items():
            _append(build(batch), f"{work}/{name}")

    _run_batches(spark, log_path(data_dir, ENTITY_LOG), work, decode, **options)
    return _appended(spark, f"{work}/{part}", tables[part])


def run_tombstone_audit_stream(spark: SparkSession, data_dir: str, work: str | None = None, **options) -> DataFrame:
    """Tombstone audit of the entity log as a stream."""
    work = work or shared_dir(spark, "tombstone_audit_stream")
    _run_batches(spark, log_path(data_dir, ENTITY_LOG), work,
                 lambda batch, _: _append(E.audit_tombstones(batch), f"{work}/out"), **options)
    return _appended(spark, f"{work}/out", E.audit_tombstones)


def run_replay_stream(spark: SparkSession, data_dir: str, at: str = E.SEEK_AT, work: str | None = None,
                      source: DataFrame | None = None, **options) -> DataFrame:
    """Replay as a stream: each partition's records from its first one stamped at or after ``at``.

    Only records from that start on are stored.  In a log whose files come out
    of order a later file can move a start back; what earlier batches left out
    is then read from the log again.  A given ``source`` must bring the
    records of a partition in order.
    """
    work, log = work or shared_dir(spark, "replay_stream"), log_path(data_dir, ENTITY_LOG)
    places = "partition int, start bigint, end bigint"

    def replay(batch: DataFrame, batch_id: int) -> None:
        known = read_table(spark, f"{work}/starts", places, ["partition"], batch_id).alias("k")
        found = batch.groupBy("partition").agg(F.min(F.when(F.col("timestamp") >= instant(at), F.col("offset"))).alias("start"),
                                               F.max("offset").alias("end")).alias("f")
        starts = found.join(known, "partition", "left").select(
            "partition", F.least("k.start", "f.start").alias("start"), F.greatest("k.end", "f.end").alias("end"),
            # Records from the new start up to the old one, or to the last one seen, were left out so far.
            F.least(F.col("k.start") - 1, "k.end").alias("left_out")).where("start IS NOT NULL OR end IS NOT NULL").persist()
        rows = batch.join(starts, "partition").where(F.col("offset") >= F.col("start"))
        back = starts.where(F.col("start") <= F.col("left_out"))
        if source is None and not back.isEmpty():
            missed = read_log(spark, log, verify=False).join(back, "partition").where(F.col("offset").between(F.col("start"), F.col("left_out")))
            rows = rows.unionByName(missed)
        _append(rows.select(*ENVELOPE.names), f"{work}/out")
        merge_batch(starts.drop("left_out"), f"{work}/starts", batch_id, ["partition"],
                    lambda rows: rows.groupBy("partition").agg(F.min("start").alias("start"), F.max("end").alias("end")))
        starts.unpersist()

    _run_batches(spark, log, work, replay, source=source, **options)
    return _appended(spark, f"{work}/out", lambda rows: rows.select("key", "value", "partition", "offset", "timestamp"))


def run_map_upper_stream(spark: SparkSession, data_dir: str, work: str | None = None, **options) -> DataFrame:
    """The record log upper-cased as a stream, appended to an output log."""
    work = work or shared_dir(spark, "map_upper_stream")
    _run_batches(spark, log_path(data_dir, RECORD_LOG), work,
                 lambda batch, _: R.publish_mapped(R.upper_values(batch), f"{work}/out"), **options)
    return read_log(spark, f"{work}/out", verify=False).select("partition", "offset", "key", utf8_text("value").alias("value"), "timestamp")


def _run_routed(spark: SparkSession, data_dir: str, exclusive: bool, work: str, **options) -> DataFrame:
    """Append each record, unchanged, to the logs of its destinations."""
    _run_batches(spark, log_path(data_dir, RECORD_LOG), work,
                 lambda batch, _: R.publish_routed(batch, f"{work}/out", exclusive), **options)
    return read_log(spark, f"{work}/out", verify=False).select(
        "partition", "offset", int32_from_bytes("key").alias("key"), F.col("topic").alias("destination"))


def run_branch_stream(spark: SparkSession, data_dir: str, work: str | None = None, **options) -> DataFrame:
    """The record log routed by key parity, to one destination log each."""
    return _run_routed(spark, data_dir, True, work or shared_dir(spark, "branch_stream"), **options)


def run_fan_out_stream(spark: SparkSession, data_dir: str, work: str | None = None, **options) -> DataFrame:
    """The record log sent to every matching destination log."""
    return _run_routed(spark, data_dir, False, work or shared_dir(spark, "fan_out_stream"), **options)


def run_topic_archive_stream(spark: SparkSession, data_dir: str, work: str | None = None, source: DataFrame | None = None,
                             max_files: int | None = None, **options) -> DataFrame:
    """All logs in one archive laid out by topic and day (UTC) of the record's own time."""
    work = work or shared_dir(spark, "topic_archive")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86_400).cast("int"))
    if source is None:
        source = reduce(DataFrame.unionByName, (
            read_log_stream(spark, log_path(data_dir, log), max_files_per_trigger=max_files) for log in ALL_LOGS))
    _run_batches(spark, "", work, lambda batch, _: append_new(
        batch.withColumn("day", day), f"{work}/archive", ["partition", "offset"], ["topic", "day"]), source=source, **options)
    return spark.read.schema(T.StructType([*ENVELOPE, T.StructField("day", T.DateType())])).parquet(f"{work}/archive")


# -- windows -------------------------------------------------------------------

def accepted_ticks(records: DataFrame, clock: DataFrame, grace_s: float) -> DataFrame:
    """Counts per window of a batch's ticks that are not late.

    ``clock`` has the stream time of every partition before the batch, so each
    tick is judged by all that its partition had delivered up to it.
    """
    timed = with_stream_time(distinct_records(records.where(F.col("value").isNotNull()), "timestamp"))
    timed = timed.join(clock.withColumnRenamed("time", "before"), "partition", "left").withColumn("stream_time", F.greatest("stream_time", "before"))
    return window_counts(tag_windows(timed, K.WINDOW_MS).withColumn("late", is_late(grace_ms=int(grace_s * 1000))), "late")


def _run_ticks(spark: SparkSession, data_dir: str, grace_s: float, work: str, topic: str, **options) -> DataFrame:
    """Keep window counts current; batches must bring a partition's records in order of their offsets."""
    def add(batch: DataFrame, batch_id: int) -> None:
        new = new_records(batch, f"{work}/seen", batch_id)
        clock = read_table(spark, f"{work}/clock", "partition int, time timestamp", ["partition"], batch_id)
        add_counts(accepted_ticks(new, clock, grace_s), work, batch_id, topic, F.unix_millis("window_start").cast("string"), F.col("window_start"))
        latest = new.where(F.col("value").isNotNull()).groupBy("partition").agg(F.max("timestamp").alias("time"))
        merge_batch(latest, f"{work}/clock", batch_id, ["partition"], lambda rows: rows.groupBy("partition").agg(F.max("time").alias("time")),
                    keep_changes=False)

    _run_batches(spark, log_path(data_dir, TICK_LOG), work, add, **options)
    return read_table(spark, f"{work}/table", "window_start timestamp, window_end timestamp, count bigint", ["window_start", "window_end"])


def run_tick_window_count_stream(spark: SparkSession, data_dir: str, work: str | None = None, **options) -> DataFrame:
    """Ticks per 10-second window as a stream, no grace."""
    return _run_ticks(spark, data_dir, 0, work or shared_dir(spark, "tick_window_count_stream"),
                      "ticks_counted", **options)


def run_tick_window_count_grace_stream(spark: SparkSession, data_dir: str, work: str | None = None, **options) -> DataFrame:
    """Ticks per 10-second window as a stream, 10-second grace."""
    return _run_ticks(spark, data_dir, 10, work or shared_dir(spark, "tick_window_count_grace_stream"),
                      "ticks_counted", **options)


# -- joins ---------------------------------------------------------------------

END_OF_INPUT = dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc)
MAX_LATENESS_S = 20 * 60
FEED = T.StructType([*ENVELOPE, T.StructField("arrived", T.TimestampType())])


def end_of_input_marker(spark: SparkSession, path: str, topic: str, offset_day: int = 0) -> None:
    """Write one heartbeat record far in the future to a marker folder.

    Appended after the real input of a finite stream, it moves the watermark
    past every window, so outer rows of the last records are emitted and their
    state is dropped.  The record is valid (it passes decoding) and has no
    partner, so it never appears in the output.  ``offset_day`` keeps the
    two sides' markers a day apart so they do not match each other.
    """
    when = END_OF_INPUT + dt.timedelta(days=offset_day)
    row = (int(0).to_bytes(4, "big"), b'{"key":0,"status":"end-of-input"}', topic, -1, -1, when)
    spark.createDataFrame([row], ENVELOPE).coalesce(1).write.mode("append").parquet(path)


def status_join_stream(left: DataFrame, right: DataFrame, distance_s: float, how: str,
                       max_lateness_s: float = MAX_LATENESS_S) -> DataFrame:
    """Status logs joined on record key within ``distance_s``, with bounded state.

    The rows of a full join still need ``settle_unmatched``.
    """
    delay = f"{int((max_lateness_s + 2 * distance_s) * 1000)} milliseconds"

    def side(log: DataFrame, prefix: str) -> DataFrame:
        d = with_decoded(log.withWatermark("timestamp", delay).withColumn("rkey", int32_from_bytes("key")), "value", S.STATUS)
        kept = d.where(F.col("rkey").isNotNull() & (F.col("_d.status") == DECODED)).select(
            "topic", "partition", "offset", "timestamp", "rkey", "_d.data")
        recs = distinct_stream_records(kept, with_event_time=True)
        return recs.select(F.col("rkey").alias(f"{prefix}_rkey"),
                           F.col("data.key").alias(f"{prefix}_pkey"),
                           F.col("data.status").alias(f"{prefix}_status"),
                           F.col("timestamp").alias(f"{prefix}_ts"),
                           F.col("partition").alias(f"{prefix}_partition"),
                           F.col("offset").alias(f"{prefix}_offset"))

    joined = stream_band_join(side(left, "l"), side(right, "r"), "l_rkey", "r_rkey", "l_ts", "r_ts",
                              distance_s, how, set_watermarks=False)
    return S.shape_join(joined, *(["copies"] if how == "full" else []))


def run_status_join_stream(spark: SparkSession, data_dir: str, distance_s: float, how: str,
                           labelled: bool = False, work: str | None = None,
                           left_source: str | None = None, right_source: str | None = None,
                           finish: bool | None = None, max_files: int | None = None, trigger: dict | None = None,
                           state_partitions: int | None = None, arrivals: bool = False,
                           also: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Run a status join over both logs as streams and return the joined rows.

    The join writes its rows to files.  A second stream reads them and appends
    them to the output log (``log``), whose records keep their row as
    ``source``.  ``also`` gets each of its batches of joined rows, too.

    The query reads each log plus a marker folder.  With ``finish`` an
    end-of-input marker goes to both marker folders after all input, so
    every window closes and the last outer rows are emitted; that closes the
    stream for good (later input would be late), so a job that keeps
    running or restarts with more input leaves ``finish`` off until its
    input has really ended.  By default only a run without a ``work`` folder,
    which nothing can resume, is finished.  When the input
    is read in one micro-batch (no ``max_files``) the markers
    join that batch; otherwise the input is processed first and the query
    resumes from its checkpoint to read the markers.

    With ``arrivals`` the logs say when each record arrived; those that did
    so over 20 minutes from their own time are left out.
    """
    finish = work is None if finish is None else finish
    work = work or shared_dir(spark, f"status_join_{how}_stream")
    left_src = left_source or log_path(data_dir, STATUS_LOG_A)
    right_src = right_source or log_path(data_dir, STATUS_LOG_B)
    ends = {"left": f"{work}/end_left", "right": f"{work}/end_right"}
    for path in ends.values():
        spark.createDataFrame([], ENVELOPE).coalesce(1).write.mode("append").parquet(path)

    def read(source: str, end: str) -> DataFrame:
        log = read_log_stream(spark, source, FEED if arrivals else ENVELOPE, max_files)
        log = log.where(~_too_late()).drop("arrived") if arrivals else log
        return log.unionByName(read_log_stream(spark, end))

    def start():
        # A record that is up to 20 minutes early moves the watermark ahead by as much.
        lateness = MAX_LATENESS_S * (2 if arrivals else 1)
        joined = status_join_stream(read(left_src, ends["left"]), read(right_src, ends["right"]), distance_s, how, lateness)
        return append_files(joined, f"{work}/joined", f"{work}/checkpoint", trigger)

    def publish():
        found = joined_schema(spark, how)
        stream = read_log_stream(spark, f"{work}/joined", found)
        return each_batch(stream, append, f"{work}/log_checkpoint", trigger=trigger)

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = settle_unmatched(batch, "left_offset").persist() if how == "full" else batch
        per_minute = rows.groupBy(F.floor(F.unix_seconds("timestamp") / 60)).count()
        count, most = per_minute.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
        if how == "full":
            batch.unpersist()  # its settled rows are stored now
        records = S.labelled_records(S.label_join(rows)) if labelled else S.joined_records(rows)
        append_records(records, f"{work}/log", batch_id, "status_labelled" if labelled else "status_joined",
                       tasks=tasks_for(rows, count), block_s=60 if most <= ROWS_PER_BLOCK else None)
        if also:
            also(rows, batch_id)
        rows.unpersist()

    def run_both():
        join = start()
        if trigger and "availableNow" not in trigger and "once" not in trigger:  # both run until stopped
            run(join, publish())
        else:
            run(join)
            run(publish())

    one_batch = max_files is None
    if finish and one_batch:
        end_of_input_marker(spark, ends["left"], "status_a", 0)
        end_of_input_marker(spark, ends["right"], "status_b", 1)
    with stream_conf(spark, state_partitions):
        run_both()
        if finish and not one_batch:
            end_of_input_marker(spark, ends["left"], "status_a", 0)
            end_of_input_marker(spark, ends["right"], "status_b", 1)
            run_both()
    source = T.StructType([f for f in joined_schema(spark, "inner")])
    empty = spark.createDataFrame([], source)
    source = (S.label_join(empty) if labelled else empty).schema
    if not log_exists(spark, f"{work}/log"):
        return spark.createDataFrame([], source)
    log = T.StructType([*ENVELOPE, T.StructField("source", source)])
    return read_log(spark, f"{work}/log", log, verify=False).select("source.*")


def joined_schema(spark: SparkSession, how: str) -> T.StructType:
    """Columns of the files that the streaming join writes."""
    names = {"key": "int", "key1": "int", "key2": "int", "statusA": "string", "statusB": "string", "timestamp": "timestamp",
             "left_partition": "int", "left_offset": "bigint", "right_partition": "int", "right_offset": "bigint"}
    if how == "full":
        names["copies"] = "int"
    return spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in names.items())).schema


def _too_late():
    """Whether a record arrived over 20 minutes before or after its own time."""
    return F.abs(F.unix_micros("arrived") - F.unix_micros("timestamp")) > MAX_LATENESS_S * 1_000_000


def run_status_join_stream_late_arrival(spark: SparkSession, data_dir: str, work: str | None = None,
                                        finish: bool | None = None, max_files: int | None = None,
                                        trigger: dict | None = None, state_partitions: int | None = None) -> DataFrame:
    """Streaming full outer join within 20 seconds of two feeds whose records come up to 20 minutes late.

    Records that come later still are stored under ``too_late``.
    """
    finish = work is None if finish is None else finish
    work = work or shared_dir(spark, "status_join_late_arrival")
    for feed in (STATUS_FEED_A, STATUS_FEED_B):
        late = read_log_stream(spark, log_path(data_dir, feed), FEED, max_files).where(_too_late())
        _run_batches(spark, "", f"{work}/late_{feed}", lambda batch, _: append_new(
            batch, f"{work}/too_late", ["partition", "offset"], ["topic", "partition"]), source=late)
    return run_status_join_stream(
        spark, data_dir, 20, "full", work=work, finish=finish, max_files=max_files, trigger=trigger,
        state_partitions=state_partitions, arrivals=True,
        left_source=log_path(data_dir, STATUS_FEED_A), right_source=log_path(data_dir, STATUS_FEED_B))


def run_status_join_inner_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                                 finish: bool | None = None, **options) -> DataFrame:
    """Streaming inner join of the status logs within 30 seconds."""
    return run_status_join_stream(spark, data_dir, 30, "inner", work=work, finish=finish, **options)


def run_status_join_left_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                                finish: bool | None = None, **options) -> DataFrame:
    """Streaming left join of the status logs within 30 seconds."""
    return run_status_join_stream(spark, data_dir, 30, "left", work=work, finish=finish, **options)


def run_status_join_outer_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                                 finish: bool | None = None, **options) -> DataFrame:
    """Streaming full outer join of the status logs within 20 seconds."""
    return run_status_join_stream(spark, data_dir, 20, "full", work=work, finish=finish, **options)


def run_status_join_labelled_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                                    finish: bool | None = None, **options) -> DataFrame:
    """Streaming labelled left join of the status logs within 10 seconds."""
    return run_status_join_stream(spark, data_dir, 10, "left", labelled=True, work=work, finish=finish, **options)


def run_status_pair_count_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                                 finish: bool | None = None, **options) -> DataFrame:
    """Joined records within 30 seconds per combination of statuses, counted as they are published."""
    finish = work is None if finish is None else finish
    work = work or shared_dir(spark, "status_pair_count_stream")

    def count(rows: DataFrame, batch_id: int) -> None:
        pair = encode_json(F.struct("statusA", "statusB"), pretty=False)
        add_counts(rows.groupBy("statusA", "statusB").agg(F.count(F.lit(1)).alias("count")), f"{work}/pairs", batch_id, "status_pairs", pair)

    run_status_join_stream(spark, data_dir, 30, "inner", work=work, finish=finish, also=count, **options)
    return read_table(spark, f"{work}/pairs/table", "statusA string, statusB string, count bigint", ["statusA", "statusB"])
