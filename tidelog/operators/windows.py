"""Event-time windows and late records.

Stream time is the highest timestamp a log partition has delivered so far:
for a record, the greatest timestamp among the partition's records with an
offset at or below its own.  A record is accepted by a tumbling window while
``window_end + grace > stream_time``; after that the window is closed and the
record is late.  This is the per-record rule a stream processor applies, made
exact and repeatable over a stored log.

The running maximum in offset order is computed in two levels: per block of
offsets, then a prefix maximum over the (small) table of block maxima, so a
log partition is never processed by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.functions.time import window_end, window_start
from tidelog.operators.aggregates import DEFAULT_BLOCK_SPAN, _all_not_null, offset_block


def with_stream_time(df: DataFrame, scope: Sequence[str] = ("partition",), order: str = "offset",
                     ts: str = "timestamp", name: str = "stream_time",
                     block_span: int = DEFAULT_BLOCK_SPAN, maxima_from: DataFrame | None = None) -> DataFrame:
    """Add the running maximum of ``ts`` in ``order`` within each ``scope``.

    Input already hash-partitioned by (scope, ``_block``) -- see
    ``distinct_records_clustered`` -- is processed without moving its rows;
    only the small table of block maxima is shuffled.  ``maxima_from`` may
    give the same records before de-duplication and repartitioning (copies
    do not change a maximum), so the block maxima are folded map-side.
    """
    scope = list(scope)
    # an existing _block column (set when the input was partitioned by it) is kept
    blocked = df if "_block" in df.columns else df.withColumn("_block", offset_block(order, block_span))
    # explicit, so both branches of the self-join share one input computation
    blocked = blocked.where(_all_not_null([*scope, "_block"]))
    source = blocked if maxima_from is None else maxima_from.withColumn("_block", offset_block(order, block_span))
    maxima = source.groupBy(*scope, "_block").agg(F.max(ts).alias("_bmax"))
    earlier = Window.partitionBy(*scope).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = maxima.select(*scope, "_block", F.max("_bmax").over(earlier).alias("_carry"))
    within = (Window.partitionBy(*scope, "_block").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (blocked.join(carry, [*scope, "_block"], "inner")
            .withColumn(name, F.greatest(F.col("_carry"), F.max(ts).over(within)))
            .drop("_carry", "_block"))


def tag_windows(df: DataFrame, size_ms: int, ts: str = "timestamp") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window of ``ts``."""
    return (df.withColumn("window_start", window_start(F.col(ts), size_ms))
              .withColumn("window_end", window_end(F.col("window_start"), size_ms)))


def is_late(window_end_col: str = "window_end", stream_time: str = "stream_time",
            grace_ms: int = 0):
    """True when the window had closed at the record's stream time."""
    close = F.timestamp_millis(F.unix_millis(F.col(window_end_col)) + F.lit(grace_ms))
    return close <= F.col(stream_time)


def classify_late(df: DataFrame, size_ms: int, graces_ms: dict[str, int],
                  scope: Sequence[str] = ("partition",), order: str = "offset",
                  ts: str = "timestamp", block_span: int = DEFAULT_BLOCK_SPAN,
                  maxima_from: DataFrame | None = None) -> DataFrame:
    """Tag each record with its window, stream time and one late flag per grace."""
    timed = with_stream_time(df, scope, order, ts, block_span=block_span, maxima_from=maxima_from)
    out = tag_windows(timed, size_ms, ts)
    for name, grace in graces_ms.items():
        out = out.withColumn(name, is_late(grace_ms=grace))
    return out


def window_counts(tagged: DataFrame, late_flag: str, by: Sequence[str] = ()) -> DataFrame:
    """Accepted records per window (and per ``by`` columns)."""
    return (tagged.where(~F.col(late_flag))
            .groupBy(*by, "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("count")))
