"""Command line: run one job over a folder of logs and write its outputs.

    python -m tidelog word_count --data /logs --out /results/word_count
    python -m tidelog replay_from_time --data /logs --out /r --param at=2026-03-05T12:00:00Z \\
        --param zone=Europe/Berlin --param partitions=0,5,20
    python -m tidelog word_count_stream --data /logs --work /shared/wc   # restartable
    python -m tidelog status_join_outer_stream --data /logs --work /shared/j --param finish=true
    python -m tidelog topic_archive_stream --data /logs --work /shared/a --param every="1 minute" --param max_files=100

Batch jobs write their result table (Parquet) under ``--out``; jobs whose
output is a log write it in the envelope layout (``topic=/partition=``
folders), with side outputs (quarantine, reports) next to it.  Streaming jobs
keep their checkpoint and sinks under ``--work`` and resume from it.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.publishing import append_records
from tidelog.plans import entities, profile, records, sessions, status, ticks, versions, words
from tidelog.session import build_session
from tidelog.sources.logs import write_log
from tidelog.streaming import jobs

BATCH: dict[str, Callable[..., DataFrame]] = {
    f.__name__: f for f in (
        words.word_count, words.word_count_changelog, words.word_count_from_time, words.changelog_to_table,
        entities.count_by_key, entities.count_by_value_field, entities.count_changelog, entities.latest_by_key,
        entities.snapshot_as_of, entities.log_scan_dedup, entities.table_to_log, entities.json_decode,
        entities.json_quarantine, entities.json_encode, entities.offsets_for_time,
        entities.offsets_for_local_time, entities.replay_from_time, entities.partition_scan,
        entities.tombstone_audit, entities.record_time_render, entities.replay_then_decode,
        records.map_upper_values, records.map_upper_decoded, records.branch_by_parity,
        records.fan_out_by_parity, records.binary_key_decode, records.route_counts,
        status.status_join_inner, status.status_join_left, status.status_join_outer,
        status.status_join_outer_cross_layout, status.status_join_labelled, status.status_log_decode,
        status.join_pairs_per_window, ticks.tick_window_count, ticks.tick_window_count_grace,
        ticks.tick_window_changelog, ticks.tick_late_records, ticks.window_drop_report,
        ticks.window_key_projection, ticks.tick_window_count_by_key, words.top_words_per_day,
        entities.log_roundtrip, entities.log_conflicts, records.record_quarantine, status.status_quarantine_report,
        versions.entity_history, versions.entity_table_publish, versions.latest_by_key_compaction_stats,
        profile.log_partition_profile, status.join_distance_report, sessions.device_sessions,
        profile.log_time_index, status.status_current_table, status.log_repartition, versions.entity_changes_between)
}

STREAMING: dict[str, Callable[..., DataFrame]] = {
    "word_count_stream": jobs.run_word_count_stream,
    "word_count_upsert_stream": jobs.run_word_count_upsert_stream,
    "count_by_key_stream": jobs.run_count_by_key_stream,
    "latest_by_key_upsert_stream": jobs.run_latest_by_key_upsert_stream,
    "json_decode_stream": jobs.run_json_decode_stream,
    "tombstone_audit_stream": jobs.run_tombstone_audit_stream,
    "replay_stream": jobs.run_replay_stream,
    "map_upper_stream": jobs.run_map_upper_stream,
    "branch_stream": jobs.run_branch_stream,
    "fan_out_stream": jobs.run_fan_out_stream,
    "tick_window_count_stream": jobs.run_tick_window_count_stream,
    "tick_window_count_grace_stream": jobs.run_tick_window_count_grace_stream,
    "topic_archive_stream": jobs.run_topic_archive_stream,
    "status_join_stream_late_arrival": jobs.run_status_join_stream_late_arrival,
    "status_join_inner_stream": jobs.run_status_join_inner_stream,
    "status_join_left_stream": jobs.run_status_join_left_stream,
    "status_join_outer_stream": jobs.run_status_join_outer_stream,
    "status_join_labelled_stream": jobs.run_status_join_labelled_stream,
    "status_pair_count_stream": jobs.run_status_pair_count_stream,
}


def publish(name: str, spark: SparkSession, data: str, out: str, params: dict) -> None:
    """Write a job's outputs in the form the job promises."""
    from tidelog.plans.common import ENTITY_LOG, RECORD_LOG, STATUS_LOG_A, STATUS_LOG_B, load_log
    result = BATCH[name](spark, data, **params)
    if name == "word_count_changelog":
        words.publish_changelog(result, out)
    elif name in ("json_decode", "replay_then_decode"):
        result.write.parquet(f"{out}/rows")
        log = load_log(spark, data, ENTITY_LOG)
        if name == "replay_then_decode":
            replayed = entities.replay_from_time(spark, data, **params).select("partition", "offset")
            log = log.join(replayed, ["partition", "offset"], "left_semi")
        entities.quarantine(log).write.parquet(f"{out}/quarantine")
    elif name == "map_upper_decoded":
        result.write.parquet(f"{out}/rows")
        records.payload_quarantine(load_log(spark, data, RECORD_LOG)).write.parquet(f"{out}/quarantine")
    elif name == "entity_table_publish":
        versions.publish_entity_table(load_log(spark, data, ENTITY_LOG), f"{out}/log", f"{out}/quarantine")
    elif name == "table_to_log":
        entities.publish_records(result, out)
    elif name == "tombstone_audit":
        entities.publish_audit(result, f"{out}/tombstones", f"{out}/values")
    elif name == "map_upper_values":
        records.publish_mapped(result, out)
    elif name in ("branch_by_parity", "fan_out_by_parity"):
        records.publish_routed(load_log(spark, data, RECORD_LOG), out, exclusive=name == "branch_by_parity")
    elif name.startswith("status_join"):
        as_records = status.labelled_records if name == "status_join_labelled" else status.joined_records
        append_records(as_records(result), f"{out}/log", name)
        for side in (STATUS_LOG_A, STATUS_LOG_B):
            write_log(status.status_quarantine(load_log(spark, data, side)), f"{out}/quarantine/{side}")
    elif name == "log_repartition":
        write_log(result.withColumn("topic", F.lit(name)), out)
    elif name in ("status_log_decode", "status_current_table"):
        result.write.parquet(f"{out}/rows")
        for side in (STATUS_LOG_A, STATUS_LOG_B):
            status.status_quarantine(load_log(spark, data, side)).write.parquet(f"{out}/quarantine/{side}")
    elif name in ("tick_window_count", "tick_window_count_grace"):
        ticks.publish_windows(result, out, name)
    else:
        result.write.parquet(out)


def _params(pairs: list[str]) -> dict:
    out = {}
    for p in pairs:
        k, _, v = p.partition("=")
        if k == "partitions":
            out[k] = [int(x) for x in v.split(",")]
        elif k in ("max_files", "state_partitions"):
            out[k] = int(v)
        elif k == "every":  # keep running, one micro-batch per interval
            out["trigger"] = {"processingTime": v}
        elif k == "finish":
            out[k] = v.lower() in ("1", "true", "yes")
        else:
            out[k] = v
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidelog", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted({**BATCH, **STREAMING}))
    parser.add_argument("--data", required=True, help="folder holding the log tables (<name>.parquet)")
    parser.add_argument("--out", help="output location of a batch job")
    parser.add_argument("--work", help="checkpoint and sink folder of a streaming job")
    parser.add_argument("--param", action="append", default=[], help="job parameter as key=value")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(f"tidelog-{args.job}", master=args.master)
    params = _params(args.param)
    if args.job in STREAMING:
        if not args.work:
            parser.error("streaming jobs need --work")
        if args.job.startswith("status_"):
            params.setdefault("finish", False)  # a running join stays open unless told its input ended
        STREAMING[args.job](spark, args.data, work=args.work, **params)
    else:
        if not args.out:
            parser.error("batch jobs need --out")
        publish(args.job, spark, args.data, args.out, params)
    return 0


if __name__ == "__main__":
    sys.exit(main())
