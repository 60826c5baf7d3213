"""Structured Streaming jobs. Each resumes from its checkpoint without losing or duplicating rows.

All state is kept in Spark's state store, using RocksDB where it grows with the data, so a batch's
cost depends only on its own keys. Each job pre-aggregates records by key before the shuffle to avoid
skew from a hot author or id. There are no watermarks: late data is accepted and state never expires.
"""
