"""Structured Streaming jobs that process incoming trace and report files.

Records can arrive days late and more than once, and must not be lost or double-counted, so jobs
drop late data with a watermark only when configured to. State that would grow with every event is
kept in date-partitioned Parquet tables instead of Spark's state store.
"""
