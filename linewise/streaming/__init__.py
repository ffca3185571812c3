"""Structured Streaming versions of the jobs.

Sources are folders of parquet files that deliveries land in; every query
keeps its progress in a checkpoint folder, so it can be stopped and started
again without losing or double-counting rows, and files added later are
picked up on the next run.  Aggregates run as stateful streaming
aggregations whose changed rows are upserted into a result table; feeds of
single rows (quarantines, alerts, first deliveries) are appended through
Spark's exactly-once file sink.
"""
