"""Jobs over the project's logs.  Each takes a session and the folder holding
the log tables (``<name>.parquet``) and returns the result DataFrame; the
``publish_*`` helpers write results in the project's output record forms."""
