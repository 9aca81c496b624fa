"""Structured Streaming jobs that process incoming feed records.

Each job has a `start_*` function, which takes streams from `read_feed_stream` and a directory for its
checkpoint and tables, and a `read_*` function for the stored result. When restarted with the same directory,
a job resumes with exactly-once semantics. Without an `interval`, it processes all available data and
stops, which suits scheduled runs.

Late-arriving records must always be processed, so no job sets a watermark and state is never evicted. At
scale, use the RocksDB state store, as `build_session` does.
"""
