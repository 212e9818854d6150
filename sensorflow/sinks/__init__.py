"""Sinks: console, topics, JDBC tables, chat webhooks and Parquet folders,
usable from batch jobs and from ``foreachBatch`` of a stream."""
