"""Record identity: one row per (topic, partition, offset).

A dump may hold the same record more than once (a segment exported twice);
such copies are identical in every column.  Every job counts each record
once, so the first step of nearly every plan is ``distinct_records``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.sources.logs import RECORD_ID

ROWS_PER_TASK = 1 << 18


def distinct_records(df: DataFrame, *columns: str | Column) -> DataFrame:
    """One row per record, keeping the id columns plus ``columns``.

    Because copies are identical, a distinct over the id columns and any
    projection of the other columns gives exactly one row per record.
    Projecting first keeps the shuffle narrow: only the columns a job needs
    cross the network, and partial aggregation drops copies map-side.
    """
    cols = [F.col(c) for c in RECORD_ID] + [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(*cols).distinct()


def tasks_for(df: DataFrame, rows: int) -> int | None:
    """Partitions for a shuffle of about ``rows`` rows that are sorted after it; None (Spark's choice) for few.

    Spark merges partitions by their compressed size.  Log records take some
    twenty times as much in memory, so a task's share is set by rows here.
    """
    if rows <= ROWS_PER_TASK:
        return None
    return max(-(-rows // ROWS_PER_TASK), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def dealt(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Rows hash-partitioned by ``keys`` into ``tasks`` partitions; as they are if that is None."""
    return df if tasks is None else df.repartition(tasks, *keys)


def by_record(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Hash-partition rows by record id, so all copies of a record meet.

    A following ``distinct_records`` then needs no exchange of its own, and
    per-record work placed between the two (JSON parsing, tokenising) runs
    after the shuffle on every core rather than in the scan tasks, however
    few and large the input files are.  Use it in front of CPU-heavy
    per-record work; plain aggregations do better with map-side partial
    aggregation and no explicit partitioning.  ``tasks``: see ``tasks_for``.
    """
    return df.repartition(*RECORD_ID) if tasks is None else dealt(df, tasks, *RECORD_ID)


def distinct_records_clustered(df: DataFrame, by: list[str], derived: dict[str, Column],
                               *columns: str | Column) -> DataFrame:
    """``distinct_records``, hash-partitioned by record columns ``by`` plus ``derived``.

    ``derived`` names expressions of a record's own columns (for example an
    offset block), so copies share them.  One shuffle by those columns then
    serves the de-duplication and any later window or aggregation
    partitioned by them, which run without another exchange.
    """
    named = df.withColumns(derived) if derived else df
    keys = [*by, *derived]
    extra = [c for c in keys if c not in RECORD_ID]
    return distinct_records(named.repartition(*keys), *columns, *extra)


def distinct_stream_records(df: DataFrame, with_event_time: bool = False) -> DataFrame:
    """Streaming form of the copy rule: drop a record already seen.

    With ``with_event_time`` the timestamp joins the dedup key, so state is
    evicted once the watermark passes a record (copies share their
    timestamp); otherwise one id per record is kept in the state store.
    """
    keys = list(RECORD_ID) + (["timestamp"] if with_event_time else [])
    return df.dropDuplicates(keys)


def conflicting_copies(df: DataFrame) -> DataFrame:
    """Ids whose copies differ in some column, with the number of variants.

    One shuffle by record id; the distinct and the per-id count run inside it.
    """
    variants = by_record(df).select(*RECORD_ID, "key", "value", "timestamp").distinct()
    return (variants.groupBy(*RECORD_ID).count()
            .where(F.col("count") > 1)
            .withColumnRenamed("count", "variants"))


def checked_distinct_records(df: DataFrame) -> DataFrame:
    """All six columns once per record; fails on copies that disagree.

    One shuffle on the record id: the distinct over all columns runs inside
    that partitioning, and a per-id variant count then needs no second
    exchange.  A conflicting id raises an error naming it instead of one copy
    being chosen silently.
    """
    by_id = by_record(df).distinct()
    variants = F.count(F.lit(1)).over(Window.partitionBy(*RECORD_ID))
    checked = by_id.withColumn("_variants", variants)
    failure = F.raise_error(F.concat(
        F.lit("conflicting copies of record "), F.col("topic"), F.lit("/"),
        F.col("partition").cast("string"), F.lit("/"), F.col("offset").cast("string")))
    return (checked
            .withColumn("_check", F.when(F.col("_variants") > 1, failure))
            .where(F.col("_check").isNull())
            .select("key", "value", "topic", "partition", "offset", "timestamp"))

