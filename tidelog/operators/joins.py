"""Key joins of two logs within a time band.

A pair ``(l, r)`` matches when the keys are equal and the timestamps are at
most ``distance`` apart, both ends inclusive.  Every matching pair is a row,
so repeated keys multiply.  Outer joins add each unmatched record once, the
other side padded with nulls.

Batch plan.  Joining on the key alone would send all records of a hot key
(spread over days) to one task and compare every pair of them.  The join key
is therefore (key, time bucket): each left record sits in the bucket of its
timestamp, each right record is copied to every bucket its band overlaps
(two at most, with buckets twice the distance wide).  Every matching pair
meets in exactly one bucket, and a task only compares records that are close
in time.  For a full outer join the unmatched right records come from a
second join with the roles reversed, so a right record copied to two buckets is
still reported once.

Streaming plan.  A stream-stream join on the key with the band as its time
constraint and watermarks on both inputs; Spark keeps each side's records in
state until the watermark passes their band, then emits outer rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.operators.records import dealt

_US = 1_000_000


def _band(lt: Column, rt: Column, distance_s: float) -> Column:
    d = F.expr(f"INTERVAL {int(distance_s * _US)} MICROSECONDS")
    return (rt >= lt - d) & (rt <= lt + d)


def _home_bucket(ts: Column, width_us: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_us)).cast("bigint")


def _band_buckets(ts: Column, distance_us: int, width_us: int) -> Column:
    us = F.unix_micros(ts)
    lo = F.floor((us - F.lit(distance_us)) / F.lit(width_us)).cast("bigint")
    hi = F.floor((us + F.lit(distance_us)) / F.lit(width_us)).cast("bigint")
    return F.explode(F.sequence(lo, hi))


def band_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              left_time: str, right_time: str, distance_s: float, how: str = "inner",
              bucket_factor: int = 2, tasks: int | None = None) -> DataFrame:
    """Join two batch DataFrames on key equality within ``distance_s`` seconds.

    Column names of the two sides must be disjoint.  ``how`` is ``inner``,
    ``left`` or ``full``.  Rows with a null key never match; outer joins
    keep them as unmatched rows.  For a full join each side feeds two joins;
    inputs already free of null keys and times let Spark compute each side
    once for both (otherwise the inferred null filters differ per branch).
    ``tasks`` sets the number of partitions that are joined (see ``tasks_for``).
    """
    if how not in ("inner", "left", "full"):
        raise ValueError(f"unsupported join type {how!r}")
    distance_us = int(distance_s * _US)
    width_us = max(distance_us * bucket_factor, 1)
    lb, rb = "_lbucket", "_rbucket"

    def cond(l: DataFrame, r: DataFrame) -> Column:
        return ((l[left_key] == r[right_key]) & (l[lb] == r[rb])
                & _band(l[left_time], r[right_time], distance_s))

    l_home = dealt(left.withColumn(lb, _home_bucket(F.col(left_time), width_us)), tasks, left_key, lb)
    r_copies = dealt(right.withColumn(rb, _band_buckets(F.col(right_time), distance_us, width_us)), tasks, right_key, rb)
    joined = l_home.join(r_copies, cond(l_home, r_copies), "inner" if how == "inner" else "left")
    joined = joined.drop(lb, rb)
    if how != "full":
        return joined

    # Right records with no partner: home bucket on the right, copies on the left.
    r_home = dealt(right.withColumn(rb, _home_bucket(F.col(right_time), width_us)), tasks, right_key, rb)
    l_copies = dealt(left.select(F.col(left_key), F.col(left_time)).withColumn(
        lb, _band_buckets(F.col(left_time), distance_us, width_us)), tasks, left_key, lb)
    # Two narrow columns of a compressed log look small enough to broadcast, but take every task's memory.
    # Spark would move an anti-join ahead of the removal of copies, which then took partitions of any number of rows.
    alone = r_home.join(l_copies.hint("merge"), cond(l_copies, r_home), "left").where(F.col(lb).isNull())
    unmatched_right = alone.select(*right.columns)
    return joined.unionByName(unmatched_right, allowMissingColumns=True)


def stream_band_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                     left_time: str, right_time: str, distance_s: float, how: str = "inner",
                     watermark_delay_s: float | None = None,
                     max_lateness_s: float = 20 * 60, set_watermarks: bool = True,
                     bucket_factor: int = 4) -> DataFrame:
    """Streaming form of :func:`band_join` with bounded state.

    The watermark delay defaults to the lateness to tolerate plus twice the
    band, so a record arriving ``max_lateness_s`` after a later-stamped one
    still finds its partner in state.  Watermarks are set here unless
    ``set_watermarks`` is false because the inputs already carry them (for
    example, set on the raw logs ahead of a de-duplication).

    As in batch, the equi-join key is (key, time bucket), so a new record
    only probes buffered records of its key that are close in time, however
    hot the key is.  Buckets are wider than in batch: a right record is kept in
    state once per bucket that its band overlaps, which costs more than
    comparing some more records.  Unmatched rows are emitted once the watermark passes
    their band.  A full outer join emits a right record for each of its
    buckets in which it has no match, with their number in ``copies``; pass
    what it gives through :func:`settle_unmatched`.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError(f"unsupported join type {how!r}")
    delay = watermark_delay_s if watermark_delay_s is not None else max_lateness_s + 2 * distance_s
    delay_txt = f"{int(delay * 1000)} milliseconds"
    lw = left.withWatermark(left_time, delay_txt) if set_watermarks else left
    rw = right.withWatermark(right_time, delay_txt) if set_watermarks else right
    distance_us = int(distance_s * _US)
    width_us = max(distance_us * bucket_factor, 1)
    lb, rb = "_lbucket", "_rbucket"

    def cond(l: DataFrame, r: DataFrame) -> Column:
        return ((l[left_key] == r[right_key]) & (l[lb] == r[rb])
                & _band(l[left_time], r[right_time], distance_s))

    l_home = lw.withColumn(lb, _home_bucket(F.col(left_time), width_us))
    r_copies = rw.withColumn(rb, _band_buckets(F.col(right_time), distance_us, width_us))
    if how == "full":
        bounds = [F.floor((F.unix_micros(right_time) + d) / width_us) for d in (-distance_us, distance_us)]
        r_copies = r_copies.withColumn("copies", (bounds[1] - bounds[0] + 1).cast("int"))
    kind = {"inner": "inner", "left": "left_outer", "full": "full_outer"}[how]
    return l_home.join(r_copies, cond(l_home, r_copies), kind).drop(lb, rb)


def settle_unmatched(joined: DataFrame, left_id: str) -> DataFrame:
    """Rows of a streaming full outer join, with each unmatched right record once.

    A right record has no match if it has none in any of its buckets.  State
    for all its buckets ends with the same watermark, so what they emit comes
    together; ``joined`` must hold whole micro-batches.
    """
    matched = F.col(left_id).isNotNull()
    alone = joined.where(~matched)
    alone = alone.groupBy(*joined.columns).agg(F.count(F.lit(1)).alias("_found")).where(F.col("_found") == F.col("copies"))
    return joined.where(matched).unionByName(alone.drop("_found")).drop("copies")
