"""Output logs of derived records.

A derived record (``key``, ``value``, ``timestamp``) keeps the row it was made
from as ``source``.  Its partition follows from its key, and its offset is the
next one there.  A job that runs again after its input has grown adds the
records of new rows only, behind those already in the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.operators.aggregates import assign_offsets
from tidelog.sources.logs import ENVELOPE, log_exists

PARTITIONS = 6


def number_records(records: DataFrame, topic: str, partitions: int = PARTITIONS,
                   blocks: Sequence[Column] | None = None, tasks: int | None = None) -> DataFrame:
    """The six log columns and ``source``; offsets follow time, then the source row.

    ``blocks`` split that order for the numbering, by the second if not given,
    and ``tasks`` partitions number them.
    """
    placed = records.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
    numbered = assign_offsets(placed, "partition", ["timestamp", "source"], blocks or [F.unix_seconds("timestamp")], "offset", tasks)
    return numbered.withColumn("topic", F.lit(topic)).select(*ENVELOPE.names, "source")


def read_derived(records: DataFrame, path: str) -> DataFrame | None:
    """The log at ``path`` that holds earlier ``records``; None before the first."""
    spark = records.sparkSession
    if not log_exists(spark, path):
        return None
    return spark.read.schema(T.StructType([*ENVELOPE, records.schema["source"]])).parquet(path)


def unpublished(records: DataFrame, path: str) -> DataFrame:
    """The records whose source row has none in the log at ``path``."""
    stored = read_derived(records, path)
    return records if stored is None else records.join(stored.select("source"), "source", "left_anti")


def append_records(records: DataFrame, path: str, topic: str, partitions: int = PARTITIONS,
                   blocks: Sequence[Column] | None = None) -> None:
    """Add the unpublished ones of ``records`` to the log at ``path``, which holds one topic."""
    stored = read_derived(records, path)
    new = number_records(unpublished(records, path), topic, partitions, blocks)
    if stored is not None:
        ends = stored.groupBy("partition").agg((F.max("offset") + 1).alias("_end"))
        new = new.join(ends, "partition", "left").withColumn("offset", F.col("offset") + F.coalesce("_end", F.lit(0)))
    new.select(*ENVELOPE.names, "source").repartition("partition").write.mode("append").partitionBy("topic", "partition").parquet(path)
