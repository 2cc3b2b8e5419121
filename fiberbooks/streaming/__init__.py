"""Streaming jobs that update tables from incoming files between monthly runs.

Aggregations, deduplication and stream-stream joins all use Spark's built-in stateful operators. Late rows are never
dropped, so there is no watermark and state never expires; `build_session` therefore stores it off-heap in RocksDB.
"""
