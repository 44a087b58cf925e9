"""Counting per key, running counts (changelogs) and compaction.

A grouped count is a partial plus final hash aggregation, so a hot key is
folded map-side before the shuffle.  Changelogs need every row's running
count in log order; a plain window over the whole group would put a hot key
(a tenth of a log) in one task, so ``running_count`` splits each group into
blocks of the log order and carries the counts of earlier blocks forward.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.operators.records import dealt

# Offsets per block when a running aggregate is cut into blocks of log order.
DEFAULT_BLOCK_SPAN = 1 << 16


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per key combination, null keys dropped (a re-keyed grouped count)."""
    kept = df
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    return kept.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def offset_block(offset: Column | str, span: int = DEFAULT_BLOCK_SPAN) -> Column:
    """Block number of an offset: contiguous runs of ``span`` offsets."""
    o = F.col(offset) if isinstance(offset, str) else offset
    return F.floor(o / F.lit(span)).cast("bigint")


def running_count(df: DataFrame, group: Sequence[str], order: Sequence[str],
                  blocks: Sequence[str | Column], name: str = "count", tasks: int | None = None) -> DataFrame:
    """Add ``name``: rows of the same group at or before each row in ``order``.

    ``order`` must be unique within a group.  ``blocks`` are columns that are a
    coarsening of ``order`` (sorting by ``order`` never decreases them), for
    example the log partition and ``offset_block(offset)``.  Work is split in
    two levels so no task holds more than one block of one group:

    1. count rows per (group, block) -- a small aggregated table;
    2. per group, the sum over earlier blocks (a window over that small table);
    3. per (group, block), the row number in ``order``, plus the carry.

    ``tasks`` sets the number of partitions of the last step (see ``tasks_for``),
    each of which holds the totals of its own blocks only.
    """
    group, order = list(group), list(order)
    named = []
    for i, b in enumerate(blocks):
        if isinstance(b, str):
            named.append(b)
        else:
            df = df.withColumn(f"_blk{i}", b)
            named.append(f"_blk{i}")
    blocks = named
    gb = group + blocks
    # Rows with a null group or block are dropped here, on the shared input,
    # so that both branches below stay identical and Spark reuses one
    # computation (and one shuffle) of the input for them.
    df = df.where(_all_not_null(gb))
    per_block = df.groupBy(*gb).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy(*blocks).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*gb, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_carry"))
    within = Window.partitionBy(*gb).orderBy(*order)
    if tasks is not None:  # many groups: a broadcast would put all their totals in every task
        carry = dealt(carry, tasks, *gb).hint("shuffle_hash")
    # Every row has a total.  A left join says so: Spark leaves it out where only rows are wanted, not their counts.
    return (df.join(carry, gb, "left")
            .withColumn(name, (F.col("_carry") + F.row_number().over(within)).cast("bigint"))
            .drop("_carry", *[b for b in blocks if b.startswith("_blk")]))


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def assign_offsets(df: DataFrame, partition: str, order: Sequence[str],
                   blocks: Sequence[str | Column], name: str = "_log_offset", tasks: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... within each destination ``partition`` in ``order``.

    This is what a broker does when records are appended to a partition; for
    a file sink the offsets are assigned here, distributed like
    ``running_count``.
    """
    out = running_count(df, [partition], order, blocks, name=name, tasks=tasks)
    return out.withColumn(name, F.col(name) - F.lit(1))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str, payload: Sequence[str]) -> DataFrame:
    """For each key combination, the payload of the row with the highest ``order``.

    ``order`` must be unique within a key (an offset, a batch id), up to
    identical copies.  The winner is taken with one ``max`` over a struct led
    by ``order``: a partial aggregation map-side, then a final one, with no
    window over the whole key.
    """
    best = F.max(F.struct(F.col(order).alias(order), *[F.col(c) for c in payload])).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [order, *payload]]))
