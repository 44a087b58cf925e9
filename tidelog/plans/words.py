"""Word counting over a text log.

Each record's value is UTF-8 text, lower-cased and split on single spaces
(``String.split(" ")`` rules: leading and doubled spaces give empty words,
trailing ones are dropped).  Copies of a record count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.codec import utf8_text
from tidelog.functions.text import java_split, lower_text
from tidelog.functions.time import instant
from tidelog.operators.aggregates import latest_per_key, offset_block, running_count
from tidelog.operators.publishing import append_records, number_records, read_derived, unpublished
from tidelog.operators.records import by_record, distinct_records, tasks_for
from tidelog.operators.transforms import flat_map_values, map_values
from tidelog.operators.replay import offsets_for_time, replay_from
from tidelog.plans.common import TEXT_LOG, load_log

REPLAY_AT = "2026-03-05T00:00:00Z"
TOP_WORDS = 20
LINES_PER_BLOCK = 1 << 14  # whose words are numbered together in the changelog's log
WORD_BYTES = 8  # of text per word, about, with its space


def tokens(log: DataFrame, *columns: str, tasks: int | None = None) -> DataFrame:
    """One row per token occurrence: partition, offset, position, word, and any other record ``columns``.

    Only id columns and the value cross the one shuffle by record id; the
    de-duplication, split and explode run after it, in the same stage as the
    partial count.
    """
    text = distinct_records(by_record(log.where(F.col("value").isNotNull()), tasks), "value", *columns)
    lowered = text.transform(map_values, lambda v: lower_text(utf8_text(v)))  # once per line
    split = lowered.transform(flat_map_values, java_split)
    return split.select("partition", "offset", "position", F.col("value").alias("word"), *columns)


def count_words(tok: DataFrame) -> DataFrame:
    """Occurrences per word of a token table."""
    return tok.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over the whole text log."""
    return count_words(tokens(load_log(spark, data_dir, TEXT_LOG)))


def word_tasks(log: DataFrame) -> int | None:
    """Partitions for sorting the log's words."""
    return tasks_for(log, (log.agg(F.sum(F.octet_length("value"))).first()[0] or 0) // WORD_BYTES)


def changelog(tok: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per token occurrence, the word's running count in log order.

    Counts grow with (partition, offset, position); blocks of offsets keep a
    frequent word from landing in one task (see ``running_count``).
    """
    blocked = tok.withColumn("_block", offset_block("offset"))
    out = running_count(blocked, ["word"], ["partition", "offset", "position"], ["partition", "_block"], tasks=tasks)
    return out.select("partition", "offset", "position", "word", "count")


def word_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One update per token occurrence carrying that word's new count."""
    log = load_log(spark, data_dir, TEXT_LOG)
    tasks = word_tasks(log)
    return changelog(tokens(log, tasks=tasks), tasks)


def word_count_from_time(spark: SparkSession, data_dir: str, at: str = REPLAY_AT) -> DataFrame:
    """Word count over the records replayed from ``at`` (per partition seek)."""
    log = load_log(spark, data_dir, TEXT_LOG)
    starts = offsets_for_time(log.select("partition", "offset", "timestamp"), instant(at))
    return count_words(tokens(replay_from(log, starts)))


def top_words_per_day(spark: SparkSession, data_dir: str, top: int = TOP_WORDS) -> DataFrame:
    """Each day's (UTC) ``top`` most frequent words, ties included, with their counts on the day before."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86_400).cast("int"))
    said = tokens(load_log(spark, data_dir, TEXT_LOG), "timestamp").select(day.alias("day"), "word")
    counts = said.groupBy("day", "word").agg(F.count(F.lit(1)).alias("count"))
    before = F.lag(F.struct("day", "count")).over(Window.partitionBy("word").orderBy("day"))
    known = counts.withColumn("_before", before)
    previous = F.when(F.col("_before.day") == F.date_sub("day", 1), F.col("_before.count"))
    # Spark keeps only rows that can still make the top before it brings a day together.
    ranked = known.withColumn("rank", F.rank().over(Window.partitionBy("day").orderBy(F.desc("count"))))
    return ranked.where(F.col("rank") <= top).select(
        "day", "word", "rank", "count", F.coalesce(previous, F.lit(0)).alias("previous_count"))


def changelog_table(log: DataFrame) -> DataFrame:
    """Current count per word from a count changelog log.

    Per key, the value of the record with the highest offset wins; a null
    value deletes the key.  Values are decimal text.  This is how a consumer
    of the word-count output topic reads the latest counts.

    Copies of a record don't change which one is the highest, so tasks fold
    their records to one per key before any are moved or told apart.
    """
    newest = latest_per_key(log.where(F.col("key").isNotNull()), ["key"], "offset", ["value", "topic", "partition"])
    latest = distinct_records(newest, "key", "value")
    return (latest.where(F.col("value").isNotNull())
            .select(utf8_text("key").alias("word"),
                    utf8_text("value").cast("bigint").alias("count")))


def changelog_records(updates: DataFrame) -> DataFrame:
    """Changelog updates as records: the word as key, its count as decimal text."""
    return updates.select(
        F.encode("word", "UTF-8").alias("key"), F.encode(F.col("count").cast("string"), "UTF-8").alias("value"),
        F.timestamp_millis(F.lit(0)).alias("timestamp"), F.struct("partition", "offset", "position").alias("source"))


def changelog_blocks() -> list[Column]:
    """How the numbering of changelog records is split: by the source's partitions and offsets."""
    return [F.col("source.partition"), offset_block(F.col("source.offset"), LINES_PER_BLOCK)]


def changelog_log(updates: DataFrame, partitions: int = 3, topic: str = "words_counted",
                  tasks: int | None = None) -> DataFrame:
    """The changelog as a log.

    All updates of a word share a partition, and their offsets grow with the
    count -- the layout of a compacted count topic.
    """
    return number_records(changelog_records(updates), topic, partitions, changelog_blocks(), tasks)


def changelog_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts read back from the word-count changelog topic."""
    log = load_log(spark, data_dir, TEXT_LOG)
    tasks = word_tasks(log)
    return changelog_table(changelog_log(changelog(tokens(log, tasks=tasks), tasks), tasks=tasks))


def publish_changelog(updates: DataFrame, path: str, partitions: int = 3, topic: str = "words_counted") -> None:
    """Add the changelog's new updates to a log; a word's count goes on from the one it has there."""
    records = changelog_records(updates)
    stored = read_derived(records, path)
    if stored is not None:
        known = stored.groupBy(utf8_text("key").alias("word")).agg(F.count(F.lit(1)).alias("_known"))
        place = F.struct("partition", "offset", "position").alias("source")
        new = unpublished(updates.select(place, "word"), path).select("source.*", "word")
        counted = changelog(new).join(known, "word", "left")
        records = changelog_records(counted.withColumn("count", F.col("count") + F.coalesce("_known", F.lit(0))))
    append_records(records, path, topic, partitions, changelog_blocks())


def publish_word_counts(counts: DataFrame, path: str) -> None:
    """Write the final (word, count) table."""
    counts.write.mode("errorifexists").parquet(path)
