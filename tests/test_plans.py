"""Physical plans: no Python in the hot path, no pair explosions, pruned scans."""

import pytest

from tidelog.plans import entities, records, status, ticks, words

BATCH_JOBS = [
    entities.count_by_key, entities.count_by_value_field, entities.count_changelog, entities.latest_by_key,
    entities.snapshot_as_of, entities.json_decode, entities.json_encode, entities.table_to_log,
    entities.offsets_for_time, entities.partition_scan, entities.record_time_render,
    records.map_upper_values, records.branch_by_parity, records.fan_out_by_parity, records.route_counts,
    status.status_join_inner, status.status_join_left, status.status_join_outer, status.status_join_labelled,
    status.join_pairs_per_window, ticks.tick_late_records, ticks.tick_window_count, ticks.tick_window_changelog,
    words.word_count, words.word_count_changelog, words.word_count_from_time,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda f: f.__name__)
def test_no_python_or_pair_explosion(spark, root, job):
    text = plan_text(job(spark, f"{root}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in text, op


def test_partition_scan_pushes_filter(spark, root):
    text = plan_text(entities.partition_scan(spark, f"{root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(partition), In(partition, [0,20,5])]" in text or \
        "In(partition" in text


def test_word_count_reads_only_needed_columns(spark, root):
    text = plan_text(words.word_count(spark, f"{root}/sf0.001"))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in text


def test_band_join_uses_time_buckets(spark, root):
    text = plan_text(status.status_join_inner(spark, f"{root}/sf0.001"))
    assert "_lbucket" in text and "_rbucket" in text


def _nodes(plan):
    if plan.nodeName() == "AdaptiveSparkPlan":  # the adaptive wrapper hides its plan's children
        yield from _nodes(plan.inputPlan())
        return
    yield plan
    children = plan.children().iterator()
    while children.hasNext():
        yield from _nodes(children.next())


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda f: f.__name__)
def test_no_single_task_stage(spark, root, job):
    plan = job(spark, f"{root}/sf0.001")._jdf.queryExecution().executedPlan()
    assert "SinglePartition" not in plan.toString()
    for node in _nodes(plan):
        if node.nodeName() == "Window":
            assert node.partitionSpec().size() > 0, "window without a partition key"


def test_single_task_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    windows = [n for n in _nodes(df._jdf.queryExecution().executedPlan()) if n.nodeName() == "Window"]
    assert windows and windows[0].partitionSpec().size() == 0


def test_window_jobs_are_inspected(spark, root):
    from tidelog.plans import ticks
    plan = ticks.tick_late_records(spark, f"{root}/sf0.001")._jdf.queryExecution().executedPlan()
    assert sum(n.nodeName() == "Window" for n in _nodes(plan)) == 2
