"""Structured Streaming jobs.

The query functions take streaming DataFrames from any source and start queries that incrementally
update workspace tables. The `stream_*` jobs replay a stored table through them in several micro-batches.

Duplicates and corrections can arrive arbitrarily late, so no watermark is used to drop them. State therefore
grows with the number of keys, and is kept in RocksDB unless the session configures another state store.
"""
