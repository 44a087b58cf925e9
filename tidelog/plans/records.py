"""Mapping and routing jobs over the integer-keyed record log.

Record keys are 4-byte big-endian ints (null when absent or another length);
values are JSON ``{key, data}``.  Routing tests key parity: ``key % 2 != 0``
is odd (negative odd keys too), ``key % 2 == 0`` even; a null key matches
neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.codec import int32_from_bytes, utf8_text
from tidelog.functions.json import DECODED, MALFORMED, with_decoded
from tidelog.functions.text import upper_text
from tidelog.operators.records import by_record, distinct_records
from tidelog.operators.transforms import map_values
from tidelog.operators.routing import branch, fan_out, parity_branches
from tidelog.plans.common import RECORD_LOG, load_log

PAYLOAD = T.StructType([
    T.StructField("key", T.IntegerType(), True),
    T.StructField("data", T.StringType(), True),
])

BRANCH_ODD, BRANCH_EVEN, BRANCH_DEFAULT = "split_1", "split_2", "split_def"
FAN_ODD, FAN_EVEN, FAN_ALL = "onetomany_1", "onetomany_2", "onetomany_def"


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record log of a data folder, read with the envelope schema."""
    return load_log(spark, data_dir, RECORD_LOG)


def upper_values(log: DataFrame) -> DataFrame:
    """Every value's text upper-cased, field names and literals included."""
    recs = distinct_records(by_record(log), "key", "value", "timestamp")
    mapped = recs.transform(map_values, lambda v: upper_text(utf8_text(v)))
    return mapped.select("partition", "offset", "key", "value", "timestamp")


def map_upper_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its value text upper-cased, key and time kept."""
    return upper_values(records(spark, data_dir))


def publish_mapped(mapped: DataFrame, path: str, topic: str = "records_upper") -> None:
    """Write mapped records as UTF-8 to an output log, same keys, offsets, times."""
    from tidelog.sources.logs import write_log
    write_log(mapped.select("key", F.encode("value", "UTF-8").alias("value"),
                            F.lit(topic).alias("topic"), "partition", "offset", "timestamp"), path)


def decoded_payloads(log: DataFrame) -> DataFrame:
    """Distinct records with decoded payloads (parsed once, map-side)."""
    d = with_decoded(by_record(log), "value", PAYLOAD)
    return distinct_records(d, "key", "_d")


def upper_decoded(log: DataFrame) -> DataFrame:
    """Decoded payloads with only the data field upper-cased."""
    d = decoded_payloads(log)
    return (d.where(F.col("_d.status") == DECODED)
            .select("partition", "offset", int32_from_bytes("key").alias("record_key"),
                    F.col("_d.data.key").alias("payload_key"),
                    upper_text(F.col("_d.data.data")).alias("data")))


def payload_quarantine(log: DataFrame) -> DataFrame:
    """Record-log values that do not decode, with their raw text."""
    bad = with_decoded(log, "value", PAYLOAD).where(F.col("_d.status") == MALFORMED)
    return distinct_records(bad, "key", utf8_text("value").alias("raw")).select("partition", "offset", "key", "raw")


def map_upper_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded payloads with the data field upper-cased."""
    return upper_decoded(records(spark, data_dir))


def record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record-log values that do not decode as ``{key, data}``, with the raw text."""
    return payload_quarantine(records(spark, data_dir))


def keyed(log: DataFrame, *extra: str) -> DataFrame:
    """Distinct records with the record key decoded as an int."""
    recs = distinct_records(log, "key", *extra)
    return recs.withColumn("key", int32_from_bytes("key"))


def branched(log: DataFrame, *extra: str) -> DataFrame:
    """Distinct records with an exclusive parity destination."""
    k = keyed(log, *extra)
    return branch(k, parity_branches(F.col("key"), BRANCH_ODD, BRANCH_EVEN), BRANCH_DEFAULT)


def fanned(log: DataFrame, *extra: str) -> DataFrame:
    """Distinct records, one row per matching fan-out destination."""
    k = keyed(log, *extra)
    return fan_out(k, parity_branches(F.col("key"), FAN_ODD, FAN_EVEN) + [(FAN_ALL, None)])


def branch_by_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record to exactly one destination: odd, even, or default."""
    return branched(records(spark, data_dir)).select("partition", "offset", "key", "destination")


def fan_out_by_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record to every matching destination; the catch-all gets all."""
    return fanned(records(spark, data_dir)).select("partition", "offset", "key", "destination")


def publish_routed(log: DataFrame, path: str, exclusive: bool = True) -> None:
    """Write each destination's records, unchanged, to its own log folder.

    One scan of the input feeds all destinations.
    """
    from tidelog.sources.logs import write_log
    recs = distinct_records(log, "key", "value", "timestamp")
    k = recs.withColumn("_k", int32_from_bytes("key"))
    routes = parity_branches(F.col("_k"), *( (BRANCH_ODD, BRANCH_EVEN) if exclusive else (FAN_ODD, FAN_EVEN)))
    routed = (branch(k, routes, BRANCH_DEFAULT, name="_dest") if exclusive
              else fan_out(k, routes + [(FAN_ALL, None)], name="_dest"))
    write_log(routed.select("key", "value", F.col("_dest").alias("topic"), "partition", "offset", "timestamp"),
              path)


def binary_key_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary keys and values as typed columns."""
    recs = distinct_records(records(spark, data_dir), "key", "value")
    return recs.select("partition", "offset", int32_from_bytes("key").alias("key"),
                       utf8_text("value").alias("value_text"),
                       F.octet_length("key").alias("key_length"))


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per destination for the exclusive branch and the fan-out.

    Both routings are computed from one de-duplicated scan, counted with a
    single grouped aggregation.
    """
    k = keyed(records(spark, data_dir))
    key = F.col("key")
    routes = F.array(
        F.struct(F.lit("branch").alias("routing"),
                 F.when(key % 2 != 0, F.lit(BRANCH_ODD)).when(key % 2 == 0, F.lit(BRANCH_EVEN))
                 .otherwise(F.lit(BRANCH_DEFAULT)).alias("destination")),
        F.struct(F.lit("fan_out").alias("routing"), F.when(key % 2 != 0, F.lit(FAN_ODD)).alias("destination")),
        F.struct(F.lit("fan_out").alias("routing"), F.when(key % 2 == 0, F.lit(FAN_EVEN)).alias("destination")),
        F.struct(F.lit("fan_out").alias("routing"), F.lit(FAN_ALL).alias("destination")),
    )
    r = k.select(F.explode(routes).alias("r")).where(F.col("r.destination").isNotNull())
    return r.groupBy("r.routing", "r.destination").agg(F.count(F.lit(1)).alias("records"))


# -- the routing results stated in SQL (DuckDB), used as test oracles ---------

_KEYED_SQL = """
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", key FROM record_log),
keyed AS (
  SELECT "partition", "offset",
         CASE WHEN octet_length(key) = 4 THEN
           CAST(CASE WHEN CAST(('0x' || hex(key)) AS BIGINT) >= 2147483648
                     THEN CAST(('0x' || hex(key)) AS BIGINT) - 4294967296
                     ELSE CAST(('0x' || hex(key)) AS BIGINT) END AS INTEGER)
         END AS key
  FROM recs)
"""

BRANCH_BY_PARITY_SQL = _KEYED_SQL + """
SELECT "partition", "offset", key,
       CASE WHEN key % 2 <> 0 THEN 'split_1' WHEN key % 2 = 0 THEN 'split_2' ELSE 'split_def' END
         AS destination
FROM keyed
"""

FAN_OUT_BY_PARITY_SQL = _KEYED_SQL + """
SELECT "partition", "offset", key, 'onetomany_1' AS destination FROM keyed WHERE key % 2 <> 0
UNION ALL
SELECT "partition", "offset", key, 'onetomany_2' FROM keyed WHERE key % 2 = 0
UNION ALL
SELECT "partition", "offset", key, 'onetomany_def' FROM keyed
"""

ROUTE_COUNTS_SQL = _KEYED_SQL + """,
routed AS (
  SELECT 'branch' AS routing,
         CASE WHEN key % 2 <> 0 THEN 'split_1' WHEN key % 2 = 0 THEN 'split_2' ELSE 'split_def' END
           AS destination FROM keyed
  UNION ALL SELECT 'fan_out', 'onetomany_1' FROM keyed WHERE key % 2 <> 0
  UNION ALL SELECT 'fan_out', 'onetomany_2' FROM keyed WHERE key % 2 = 0
  UNION ALL SELECT 'fan_out', 'onetomany_def' FROM keyed)
SELECT routing, destination, count(*) AS records FROM routed GROUP BY routing, destination
"""
