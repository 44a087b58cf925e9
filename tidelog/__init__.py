"""tidelog: DataFrame operators for keyed, timestamped record logs on Spark.

A record log is a table with the columns of a partitioned, append-only log
(key, value, topic, partition, offset, timestamp), read from Parquet dumps or
a Kafka topic, as a batch table or as a Structured Streaming source.  The
package decodes and encodes record payloads, maps and routes records, counts
them per key and per event-time window, joins two logs within a time band,
classifies late records, and replays a log from a point in time.  Every
operator is built from Spark's own expressions so that Catalyst plans the work
and it scales out across a cluster.
"""

from tidelog.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
