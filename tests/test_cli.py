"""The command line writes each job's outputs in their promised forms."""

from pyspark.sql import functions as F

from tidelog import cli
from tidelog.plans import entities, records, status, ticks, words
from tidelog.sources.logs import ENVELOPE
from tidelog.streaming.tables import read_table


def run(spark, job, data, out, *params):
    cli.publish(job, spark, data, out, cli._params(list(params)))


def read_log(spark, path):
    return spark.read.schema(ENVELOPE).parquet(path)


def test_changelog_log_orders_counts_by_offset(spark, root, scratch):
    data = f"{root}/sf0.001"
    run(spark, "word_count_changelog", data, f"{scratch}/cl")
    log = read_log(spark, f"{scratch}/cl")
    assert log.count() == words.word_count_changelog(spark, data).count()
    assert log.select("topic", "partition", "offset").distinct().count() == log.count()
    parts_per_word = log.groupBy("key").agg(F.countDistinct("partition").alias("n"))
    assert parts_per_word.where("n > 1").count() == 0
    back = words.changelog_table(log)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, words.word_count(spark, data).collect()))


def test_join_and_label_logs(spark, root, scratch):
    data = f"{root}/sf0.001"
    run(spark, "status_join_labelled", data, f"{scratch}/lab")
    log = read_log(spark, f"{scratch}/lab/log")
    assert log.count() == status.status_join_labelled(spark, data).count()
    assert {r.v for r in log.select(F.decode("value", "UTF-8").alias("v")).distinct().collect()} <= {
        "joined", "not-joined"}
    q = spark.read.parquet(f"{scratch}/lab/quarantine/status_log_a")
    assert q.count() == status.status_quarantine(spark.read.schema(ENVELOPE).parquet(
        f"{data}/status_log_a.parquet")).count()


def test_routed_and_keyed_outputs(spark, root, scratch):
    data = f"{root}/sf0.001"
    run(spark, "branch_by_parity", data, f"{scratch}/br")
    routed = read_log(spark, f"{scratch}/br")
    assert routed.count() == records.branch_by_parity(spark, data).count()
    run(spark, "table_to_log", data, f"{scratch}/tl")
    tl = read_log(spark, f"{scratch}/tl")
    assert tl.count() == entities.table_to_log(spark, data).count()
    assert tl.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.countDistinct("partition").alias("n")).where("n > 1").count() == 0
    run(spark, "tick_window_count", data, f"{scratch}/tw")
    tw = read_log(spark, f"{scratch}/tw").select(F.decode("key", "UTF-8"), F.decode("value", "UTF-8"))
    assert sorted(map(tuple, tw.collect())) == sorted(map(tuple, ticks.window_key_projection(spark, data).collect()))


def test_main_runs_and_resumes_a_stream(spark, root, scratch):
    data = f"{root}/sf0.001"
    work = f"{scratch}/wc"
    assert cli.main(["word_count_stream", "--data", data, "--work", work]) == 0
    assert cli.main(["word_count_stream", "--data", data, "--work", work]) == 0  # resumes, adds nothing
    table = read_table(spark, f"{work}/table", "word string, count bigint", ["word"])
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, words.word_count(spark, data).collect()))
