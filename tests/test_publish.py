"""Publishing derived logs again after their source has grown, and what counts as one JSON value."""

import pytest
from pyspark.sql import functions as F

from tidelog.functions.json import decode_json, with_decoded
from tidelog.plans import entities, status, words
from tidelog.plans.common import TEXT_LOG, load_log
from tidelog.operators.publishing import append_records
from tidelog.sources.logs import LogConflictError, read_log, write_log


def test_publishing_more_of_a_log_keeps_every_record_once(spark, root, scratch):
    records = entities.table_to_log(spark, f"{root}/sf0.001")
    out = f"{scratch}/log"
    entities.publish_records(records.where("source_offset % 2 = 0"), out)
    entities.publish_records(records, out)
    entities.publish_records(records, out)
    stored = read_log(spark, out, verify=False)
    assert stored.count() == records.count()
    columns = ["key", "value", "timestamp"]
    assert stored.select(*columns).exceptAll(records.select(*columns)).isEmpty()


def test_another_record_under_a_taken_id_fails(spark, root, scratch):
    log = entities.log_scan_dedup(spark, f"{root}/sf0.001").limit(20).cache()
    write_log(log, f"{scratch}/log")
    with pytest.raises(LogConflictError):
        write_log(log.withColumn("value", F.lit(b"other")), f"{scratch}/log")
    assert read_log(spark, f"{scratch}/log", verify=False).count() == 20


def test_a_changelog_published_again_goes_on_counting(spark, root, scratch):
    log, out = load_log(spark, f"{root}/sf0.001", TEXT_LOG), f"{scratch}/log"
    for part in (log.where("offset % 2 = 0"), log, log):
        words.publish_changelog(words.changelog(words.tokens(part)), out)
    stored = read_log(spark, out, verify=False)
    expected = {r["word"]: r["count"] for r in words.word_count(spark, f"{root}/sf0.001").collect()}
    assert {r["word"]: r["count"] for r in words.changelog_table(stored).collect()} == expected
    assert stored.count() == sum(expected.values())
    assert stored.select("key", "value").distinct().count() == stored.select("partition", "offset").distinct().count() == stored.count()


def test_a_changelog_is_read_back_by_its_last_records(spark):
    """A made-up log: records that come twice, without a key, with an empty one, and deletes."""
    rows = [("a", "1", 0), ("a", "2", 3), ("a", "2", 3), ("b", "1", 1), ("b", None, 4), ("b", None, 4), ("c", None, 2), ("c", "1", 5),
            (None, "9", 6), ("", "7", 7)]
    log = spark.createDataFrame(rows, "k string, v string, offset bigint").selectExpr(
        "CAST(k AS binary) AS key", "CAST(v AS binary) AS value", "'t' AS topic", "0 AS partition", "offset", "timestamp_seconds(0) AS timestamp")
    assert sorted(map(tuple, words.changelog_table(log.repartition(3)).collect())) == [("", 7), ("a", 2), ("c", 1)]


def test_a_join_published_again_adds_new_pairs_only(spark, root, scratch):
    joined, out = status.status_join_outer(spark, f"{root}/sf0.001"), f"{scratch}/log"
    for part in (joined.where("key % 2 = 0"), joined, joined):
        append_records(status.joined_records(part), out, "joined")
    stored, expected = read_log(spark, out, verify=False), status.joined_records(joined)
    assert stored.select("partition", "offset").distinct().count() == expected.count() == stored.count()
    columns = ["key", "value", "timestamp"]
    assert stored.select(*columns).exceptAll(expected.select(*columns)).isEmpty()


@pytest.mark.parametrize("text, status", [
    ('{"id":1}', "decoded"), (' {"id":1} ', "decoded"), ('{"id":1} xyz', "malformed"),
    ('{"id":1}{"id":2}', "malformed"), ('{"id":1}]', "malformed"), ('{"id":1},{"id":2}', "malformed")])
def test_only_a_single_json_value_decodes(spark, text, status):
    row = spark.createDataFrame([(text,)], "v string")
    assert row.select(decode_json("v", entities.IMPRESSION, binary=False)["status"]).first()[0] == status


@pytest.mark.parametrize("text, found", [
    ('{"key":1,"status":"a"}', (1, "a")), (' {"status":"}","key":2}\n', (2, "}")), ('{"key":3,"other":{"key":4}}', (3, None)), ("{}", (None, None)),
    ('{"key":1,"status":"}', None), ('{"key":"1"}', None), ('{"key":1,"status":[2]}', None), ('null{"key":1}', None), ('{"key":1}}', None)])
def test_flat_and_other_objects_decode_alike(spark, text, found):
    decoded = spark.createDataFrame([(text,)], "v string").select(decode_json("v", status.STATUS, binary=False).alias("d")).select("d.*").first()
    assert (decoded["status"], decoded["data"] and tuple(decoded["data"])) == ("malformed" if found is None else "decoded", found)


def test_flat_objects_are_parsed_without_marks(spark):
    """A value that can't be followed by anything is parsed as it is, not within an array."""
    plan = with_decoded(spark.createDataFrame([(b"{}",)], "v binary"), "v", status.STATUS)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 2 or plan.count("JsonToStructsEvaluator(") == 2
