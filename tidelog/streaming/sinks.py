"""Streaming sinks, written one micro-batch at a time.

Each is safe to run again with the same batch after a failure, and none keeps
record ids in Spark's state store:

* ``append_new``: rows with an id, each stored once.  A batch is compared with
  the stored rows of its own range only.
* ``append_records``: derived records, which get their offsets here.

Tables with a row per key are in ``tables``.  ``append_files`` is Spark's own
file sink, for streams that need no ids.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidelog.operators.aggregates import assign_offsets
from tidelog.operators.publishing import PARTITIONS
from tidelog.sources.logs import ENVELOPE, log_exists, write_log

BATCH_OFFSETS = 1 << 32  # more than a micro-batch has records
SPREAD = 64              # tasks that may number the records of one second


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def append_files(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream's rows to Parquet files, exactly once per batch."""
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(w, trigger).start(path)


def each_batch(df: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Hand each micro-batch and its number to ``handle``."""
    def stored_once(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")  # handlers run batch jobs
        batch.persist()  # and read it more than once
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(stored_once)
    return _trigger(w, trigger).start()


def append_new(rows: DataFrame, path: str, ids: Sequence[str], folders: Sequence[str]) -> None:
    """Store the rows whose ``ids`` are not at ``path`` yet, in a folder per value of ``folders``.

    ``folders`` are columns that equal ids share.  The last ones of ``folders``
    and ``ids`` should follow the data's order (a day, an offset): only their
    range in ``rows`` is read back.
    """
    keys = list(dict.fromkeys([*folders, *ids]))
    fresh = rows.dropDuplicates(keys)
    if log_exists(rows.sparkSession, path):
        stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
        ordered = (folders[-1], ids[-1])
        ends = rows.agg(*[end(c) for c in ordered for end in (F.min, F.max)]).first()
        if ends[0] is None:
            return
        for c, low, high in zip(ordered, ends[::2], ends[1::2]):
            stored = stored.where(F.col(c).between(low, high))
        fresh = fresh.join(stored.select(*keys), keys, "left_anti")
    fresh.hint("rebalance", *folders).write.mode("append").partitionBy(*folders).parquet(path)


def append_records(records: DataFrame, path: str, batch_id: int, topic: str, partitions: int = PARTITIONS,
                   tasks: int | None = None, block_s: int | None = None) -> None:
    """Add a micro-batch's ``records`` (key, value, timestamp, ``source``) to the log at ``path``.

    A key always has the same partition.  Offsets start anew with every batch,
    above all earlier ones, so a batch that runs again gives the same records,
    of which none is stored twice.  ``tasks`` partitions number and write them.

    A task numbers all records of ``block_s`` seconds, which keeps the table of
    totals small, or a part of those of one second if that is None.
    """
    spread = F.pmod(F.xxhash64("source"), F.lit(SPREAD))
    placed = records.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")).withColumn(
        "_second", F.unix_seconds("timestamp")).withColumn("_spread", spread)
    blocks = [F.floor(F.col("_second") / block_s)] if block_s else ["_second", "_spread"]
    numbered = assign_offsets(placed, "partition", ["_second", "_spread", "timestamp", "source"], blocks, "offset", tasks)
    log = numbered.withColumns({"topic": F.lit(topic), "offset": F.col("offset") + batch_id * BATCH_OFFSETS})
    write_log(log, path, schema=StructType([*ENVELOPE, records.schema["source"]]), tasks=tasks)


def run(*queries: StreamingQuery) -> None:
    """Wait until queries have processed what is available or, with a repeating trigger, are stopped."""
    for query in queries:
        query.awaitTermination()
        err = query.exception()
        if err is not None:
            raise err
