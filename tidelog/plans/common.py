"""Locating the log tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelog.sources.logs import read_log

ENTITY_LOG = "entity_log"
TEXT_LOG = "text_lines"
STATUS_LOG_A = "status_log_a"
STATUS_LOG_B = "status_log_b"
TICK_LOG = "tick_log"
# The status logs with the time at which each record arrived.
STATUS_FEED_A = "status_feed_a"
STATUS_FEED_B = "status_feed_b"
RECORD_LOG = "record_log"
ALL_LOGS = (ENTITY_LOG, TEXT_LOG, STATUS_LOG_A, STATUS_LOG_B, TICK_LOG, RECORD_LOG)
ALL_FEEDS = (STATUS_FEED_A, STATUS_FEED_B)


def log_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one log table of ``data_dir`` with the declared envelope schema."""
    return read_log(spark, log_path(data_dir, name))
