"""Reading and writing record logs.

A raw log has the six columns of Spark's Kafka source, so a Parquet dump of a
topic and the topic itself are interchangeable inputs:

    key binary, value binary, topic string, partition int, offset bigint,
    timestamp timestamp

``(topic, partition, offset)`` names one record.  Row order in a dump means
nothing; arrival order is ``offset`` within one partition.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])

RECORD_ID = ("topic", "partition", "offset")

# Offsets of a log partition that a sink puts in one file at most.
ROWS_PER_FILE = 1 << 22


class LogSchemaError(ValueError):
    """The stored log does not have the declared envelope types."""


def check_log_schema(spark: SparkSession, path: str, schema: T.StructType = ENVELOPE) -> None:
    """Fail when the files at ``path`` store a column with another type.

    Only Parquet footers are read, so the check costs one metadata lookup.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in schema.fields:
        found = stored.get(field.name)
        if found is None:
            problems.append(f"{field.name}: missing")
        elif found != field.dataType:
            problems.append(f"{field.name}: stored {found.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise LogSchemaError(f"log at {path} does not match its schema: " + "; ".join(problems))


def read_log(spark: SparkSession, path: str, schema: T.StructType = ENVELOPE,
             verify: bool = True) -> DataFrame:
    """Read a log dump (a Parquet file or a folder laid out by partition)."""
    if verify:
        check_log_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = getattr(spark, "_jvm", None)
    if jvm is None:
        import os
        return os.path.isfile(path)
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_log_stream(spark: SparkSession, path: str, schema: T.StructType = ENVELOPE,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read log files as a stream; new files are taken in arrival order.

    ``path`` is a folder that receives files, or a single file (read as a
    one-file stream, through a glob that names it).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path) and not any(ch in path for ch in "*?[{"):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               partitions: Iterable[int] | None = None, stream: bool = False,
               starting: str = "earliest", starting_timestamp_ms: int | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """Read a topic with Spark's Kafka source, returning the envelope columns.

    ``partitions`` assigns the reader to those partitions only, as a replay
    tool assigns itself a subset.  ``starting_timestamp_ms`` starts every
    partition at its first offset stamped at or after that instant (the
    broker's time index does the seek), which is replay-from-time on a live
    topic.  Requires the spark-sql-kafka package on the classpath.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}
    if partitions is not None:
        parts = ",".join(str(p) for p in sorted(set(partitions)))
        opts["assign"] = f'{{"{topic}":[{parts}]}}'
    else:
        opts["subscribe"] = topic
    if starting_timestamp_ms is not None:
        opts["startingTimestamp"] = str(int(starting_timestamp_ms))
    else:
        opts["startingOffsets"] = starting
    reader = (spark.readStream if stream else spark.read).format("kafka").options(**opts)
    return reader.load().select(*[F.col(f.name) for f in ENVELOPE.fields])


def log_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``."""
    jvm = getattr(spark, "_jvm", None)
    if jvm is None:
        import os
        return os.path.exists(path)
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


class LogConflictError(ValueError):
    """A record to be written has the id of a stored one but other contents."""


def write_log(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("topic", "partition"),
              schema: T.StructType = ENVELOPE, tasks: int | None = None) -> None:
    """Append records to a folder sink laid out by topic and partition.

    Writing is idempotent per record: a record that is already in the sink is
    skipped, so re-running a job with the same input adds nothing and no
    existing file is touched.  A record whose ``(topic, partition, offset)``
    is taken by one with another key, value or timestamp fails the write
    before anything is added.  Only the offset ranges being written are read
    from the sink.  ``tasks`` sets the number of partitions that write, with
    smaller files, for logs too large for Spark's choice.
    """
    spark = df.sparkSession
    out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    if log_exists(spark, path):
        payload = [f.name for f in schema.fields if f.name not in RECORD_ID]
        ranges = out.groupBy("topic", "partition").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
        stored = (spark.read.schema(schema).parquet(path).join(ranges, ["topic", "partition"])
                  .where(F.col("offset").between(F.col("_lo"), F.col("_hi")))
                  .select(*RECORD_ID, F.struct(*payload).alias("_stored")))
        taken = out.join(stored, list(RECORD_ID)).where(~F.struct(*payload).eqNullSafe(F.col("_stored")))
        conflict = taken.select(*RECORD_ID).first()
        if conflict:
            raise LogConflictError(f"{path} holds another record with the id {tuple(conflict)}")
        out = out.join(stored.select(*RECORD_ID), list(RECORD_ID), "left_anti")
    # Rows of a log partition come together, so files don't multiply with tasks.
    places = [*partition_by, F.floor(F.col("offset") / (ROWS_PER_FILE if tasks is None else ROWS_PER_FILE // 16))]
    placed = out.repartition(*places) if tasks is None else out.repartition(tasks, *places)
    placed.write.mode("append").partitionBy(*partition_by).parquet(path)


def write_log_kafka(df: DataFrame, bootstrap_servers: str, topic: str | None = None,
                    options: dict[str, str] | None = None) -> None:
    """Publish records (key, value and optionally topic/partition) to Kafka."""
    cols = [c for c in ("key", "value", "topic", "partition") if c in df.columns]
    opts = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}
    if topic:
        opts["topic"] = topic
    df.select(*cols).write.format("kafka").options(**opts).save()


def log_records(key: Column, value: Column, timestamp: Column, topic: str | Column,
                partition: Column, offset: Column) -> list[Column]:
    """Columns that turn typed rows into envelope records for a file sink."""
    topic_col = F.lit(topic) if isinstance(topic, str) else topic
    return [key.cast("binary").alias("key"), value.cast("binary").alias("value"),
            topic_col.alias("topic"), partition.cast("int").alias("partition"),
            offset.cast("bigint").alias("offset"), timestamp.alias("timestamp")]
