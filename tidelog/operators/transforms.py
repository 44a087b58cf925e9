"""Per-record operators on a keyed log, as DataFrame transformations.

Each takes a DataFrame with ``key`` and ``value`` columns (any types) and
Column-building functions, and keeps the other columns (topic, partition,
offset, timestamp) as they are, so a mapped log is still a log.  They are
narrow transformations: no shuffle, and they fuse into one generated stage.

    log.transform(map_values, upper_text)
    log.transform(flat_map_values, lambda v: java_split(lower_text(v)))
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnFn = Callable[[Column], Column]


def map_values(df: DataFrame, fn: ColumnFn) -> DataFrame:
    """Replace each value with ``fn(value)``; the key is unchanged."""
    return df.withColumn("value", fn(F.col("value")))


def map_records(df: DataFrame, key_fn: Callable[[Column, Column], Column],
                value_fn: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace key and value together; both functions see the record's old key and value."""
    k, v = F.col("key"), F.col("value")
    return df.withColumns({"key": key_fn(k, v), "value": value_fn(k, v)})


def flat_map_values(df: DataFrame, fn: ColumnFn, position: str | None = "position") -> DataFrame:
    """Zero or more records per input, one per element of ``fn(value)`` (an array).

    The element index is kept as ``position`` so that the order of records
    made from one input stays known; a null or empty array gives no record.
    """
    exploded = F.posexplode(fn(F.col("value"))).alias(position or "_pos", "value")
    out = df.select(*[c for c in df.columns if c != "value"], exploded)
    return out if position else out.drop("_pos")


def filter_records(df: DataFrame, predicate: Callable[[Column, Column], Column]) -> DataFrame:
    """Keep records whose predicate on (key, value) is true (null counts as false)."""
    return df.where(F.coalesce(predicate(F.col("key"), F.col("value")), F.lit(False)))


def select_key(df: DataFrame, key_fn: Callable[[Column, Column], Column]) -> DataFrame:
    """Re-key records by ``key_fn(key, value)``, dropping records whose new key is null.

    A later ``groupBy("key")`` then aggregates by the new key; Spark's
    exchange on that key is the repartitioning a re-key implies.
    """
    rekeyed = df.withColumn("key", key_fn(F.col("key"), F.col("value")))
    return rekeyed.where(F.col("key").isNotNull())
