"""Log sources and sinks: Parquet dumps, folders laid out by partition, Kafka."""

from tidelog.sources.logs import (
    ENVELOPE,
    RECORD_ID,
    LogSchemaError,
    check_log_schema,
    read_kafka,
    read_log,
    read_log_stream,
    write_log,
    write_log_kafka,
)

__all__ = [
    "ENVELOPE", "RECORD_ID", "LogSchemaError", "check_log_schema", "read_kafka",
    "read_log", "read_log_stream", "write_log", "write_log_kafka",
]
