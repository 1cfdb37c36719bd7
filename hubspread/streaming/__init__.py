"""Structured Streaming jobs that incrementally update stored tables.

Market feeds send corrections up to a year late, so a watermark could never evict keys from a state store.
State is kept in partitioned tables instead. Each micro-batch appends partial results, which are merged on read,
and commits them atomically with its batch ID, which makes replays after a restart idempotent.

Spike episodes are the exception. They use only on-time prices, so they can stay in Spark's state store until closed.
"""
