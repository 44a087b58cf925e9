"""Per-record operators keep the log's other columns and follow null rules."""

from pyspark.sql import functions as F

from tidelog.functions.text import java_split
from tidelog.operators.transforms import filter_records, flat_map_values, map_records, map_values, select_key


def small_log(spark):
    return spark.createDataFrame(
        [(None, "A b", 0, 1), ("k", None, 0, 2), ("j", " x", 1, 3)],
        "key string, value string, partition int, offset bigint")


def test_map_values_keeps_key_and_ids(spark):
    rows = small_log(spark).transform(map_values, F.upper).orderBy("offset").collect()
    assert [(r.key, r.value, r.offset) for r in rows] == [(None, "A B", 1), ("k", None, 2), ("j", " X", 3)]


def test_map_records_sees_old_values(spark):
    out = small_log(spark).transform(map_records, lambda k, v: v, lambda k, v: k).orderBy("offset").collect()
    assert [(r.key, r.value) for r in out] == [("A b", None), (None, "k"), (" x", "j")]


def test_flat_map_values_positions(spark):
    out = small_log(spark).transform(flat_map_values, lambda v: java_split(F.lower(v)))
    got = sorted((r.offset, r.position, r.value) for r in out.collect())
    assert got == [(1, 0, "a"), (1, 1, "b"), (3, 0, ""), (3, 1, "x")]


def test_filter_and_rekey(spark):
    log = small_log(spark)
    kept = log.transform(filter_records, lambda k, v: v.startswith("A"))
    assert [r.offset for r in kept.collect()] == [1]
    rekeyed = log.transform(select_key, lambda k, v: F.lower(v))
    assert sorted(r.key for r in rekeyed.collect()) == [" x", "a b"]
