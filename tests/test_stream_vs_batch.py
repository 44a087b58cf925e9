"""Every streaming job, run over a log table, ends with its batch job's rows."""

import pytest

from tests.rows import diff, spark_bag
from tidelog.plans import entities, records, status, ticks, words
from tidelog.streaming import jobs as J

PAIRS = [
    (J.run_word_count_stream, words.word_count),
    (J.run_word_count_upsert_stream, words.word_count),
    (J.run_count_by_key_stream, entities.count_by_key),
    (J.run_latest_by_key_upsert_stream, entities.latest_by_key),
    (J.run_json_decode_stream, entities.json_decode),
    (J.run_tombstone_audit_stream, entities.tombstone_audit),
    (J.run_replay_stream, entities.replay_from_time),
    (J.run_map_upper_stream, records.map_upper_values),
    (J.run_branch_stream, records.branch_by_parity),
    (J.run_fan_out_stream, records.fan_out_by_parity),
    (J.run_tick_window_count_stream, ticks.tick_window_count),
    (J.run_tick_window_count_grace_stream, ticks.tick_window_count_grace),
    (J.run_status_join_inner_stream, status.status_join_inner),
    (J.run_status_join_left_stream, status.status_join_left),
    (J.run_status_join_outer_stream, status.status_join_outer),
    (J.run_status_join_labelled_stream, status.status_join_labelled),
]


@pytest.mark.parametrize("stream_job,batch_job", PAIRS, ids=lambda f: f.__name__)
def test_stream_equals_batch(spark, root, stream_job, batch_job):
    data = f"{root}/odd"
    streamed = stream_job(spark, data)
    got = spark_bag(streamed)
    want = spark_bag(batch_job(spark, data).select(*streamed.columns))
    assert got == want, diff(got, want)


def test_quarantine_stream_equals_batch(spark, root):
    data = f"{root}/odd"
    got = spark_bag(J.run_json_decode_stream(spark, data, part="quarantine"))
    assert got == spark_bag(entities.json_quarantine(spark, data))
