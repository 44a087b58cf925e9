"""Keyed tables that micro-batches are merged into.

A batch writes the new rows of the keys it touches, and nothing else, to a
folder of its own under ``changes``.  These folders are the table's change log:
each can be read alone, and the newest row of every key is the current table.
Now and then all rows are folded into a ``base``, from which readers go on.

Everything is safe to run again with the same batch: a batch only looks at
what earlier ones wrote, and of several attempts readers take one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidelog.operators.aggregates import latest_per_key

FOLD_AFTER = 20           # batches
BITMAP_OFFSETS = 8 * 4096  # as many bits as Spark's bitmaps have

_written: set[str] = set()  # folders of this run, which it may delete again


def merge_batch(rows: DataFrame, path: str, batch_id: int, keys: Sequence[str],
                combine: Callable[[DataFrame], DataFrame], keep_changes: bool = True) -> DataFrame:
    """Merge a micro-batch's rows into the table at ``path`` and return the rows that it changed.

    ``combine`` gets the new rows and the present ones of their keys, and
    returns one row per key with the same columns.
    """
    spark, schema = rows.sparkSession, rows.schema
    earlier = _stored(spark, path, schema, batch_id)
    if earlier is not None:
        same = reduce(and_, [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys])
        touched = earlier.alias("old").join(rows.select(*keys).distinct().alias("new"), same, "left_semi")
        rows = rows.unionByName(_newest(touched, keys).drop("batch"))
    folder = _write(combine(rows).select(*schema.names, F.lit(batch_id).cast("bigint").alias("batch")), f"{path}/changes", batch_id)
    _fold(spark, path, schema, batch_id, keys, keep_changes)
    return spark.read.schema(schema).parquet(folder)


def read_table(spark: SparkSession, path: str, schema: StructType | str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """The current rows of a table, or those it had before a batch."""
    schema = spark.createDataFrame([], schema).schema
    stored = _stored(spark, path, schema, before)
    return spark.createDataFrame([], schema) if stored is None else _newest(stored, keys).select(*schema.names)


def read_changes(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All changed rows with the ``batch`` that wrote them."""
    schema = _with_batch(spark.createDataFrame([], schema).schema)
    folders = list(_folders(spark, f"{path}/changes").values())
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def new_records(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """A batch's records without those that earlier batches brought.

    The table at ``path`` marks the offsets seen, a bit each.  Records of the
    same batch don't count, so a batch that runs again gives the same records.
    """
    block = F.floor(F.col("offset") / BITMAP_OFFSETS).alias("block")
    bit = F.pmod(F.col("offset"), F.lit(BITMAP_OFFSETS))
    seen = batch.groupBy("topic", "partition", block).agg(F.bitmap_construct_agg(bit).alias("bits"))
    keys = ["topic", "partition", "block"]
    earlier = _stored(batch.sparkSession, path, seen.schema, batch_id)
    fresh = batch
    if earlier is not None:
        low, high = seen.agg(F.min("block"), F.max("block")).first()
        if low is not None:
            known = _newest(earlier.where(F.col("block").between(low, high)), keys).drop("batch")
            byte = F.conv(F.hex(F.substring(F.col("bits"), (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
            marked = F.getbit(byte, (bit % 8).cast("int")) == 1
            fresh = batch.withColumn("block", block).join(known, keys, "left").where(
                F.col("bits").isNull() | ~marked).select(*batch.columns)
    merge_batch(seen, path, batch_id, keys, lambda rows: rows.groupBy(*keys).agg(F.bitmap_or_agg("bits").alias("bits")),
                keep_changes=False)
    return fresh


def _with_batch(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("batch", LongType())])


def _newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return latest_per_key(rows, keys, "batch", [c for c in rows.columns if c not in (*keys, "batch")])


def _write(rows: DataFrame, path: str, batch_id: int) -> str:
    folder = f"{path}/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(folder)
    _written.add(folder)
    return folder


def _folders(spark: SparkSession, path: str, before: int | None = None) -> dict[int, str]:
    """The complete folder of every batch at ``path``, in order; of several attempts, one."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    found = hadoop.Path(path).getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(hadoop.Path(f"{path}/*/_SUCCESS")) or []
    names = sorted(status.getPath().getParent().getName() for status in found)
    return {int(name[:12]): f"{path}/{name}" for name in names if before is None or int(name[:12]) < before}


def _stored(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame | None:
    """Rows of the newest base and of the changes since, from batches older than ``before``."""
    base = _folders(spark, f"{path}/base", before)
    since = max(base, default=-1)
    folders = [base[since]] if base else []
    folders += [folder for batch, folder in _folders(spark, f"{path}/changes", before).items() if batch > since]
    return spark.read.schema(_with_batch(schema)).parquet(*folders) if folders else None


def _fold(spark: SparkSession, path: str, schema: StructType, batch_id: int, keys: Sequence[str], keep_changes: bool) -> None:
    """Write a new base when enough changes have come since the last, and delete what neither of the two needs."""
    bases, changes = _folders(spark, f"{path}/base"), _folders(spark, f"{path}/changes")
    last = max(bases, default=-1)
    if sum(batch > last for batch in changes) < FOLD_AFTER:
        return
    _write(_newest(_stored(spark, path, schema), keys).select(*schema.names, "batch"), f"{path}/base", batch_id)
    # The last base stays for readers that have begun with it, and for this batch if it has to run again.
    old = [folder for batch, folder in bases.items() if batch < last]
    old += [] if keep_changes else [folder for batch, folder in changes.items() if batch <= last]
    for folder in _written.intersection(old):
        target = spark._jvm.org.apache.hadoop.fs.Path(folder)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
        _written.discard(folder)
