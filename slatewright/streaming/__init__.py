"""Streaming jobs that incrementally update tables as files arrive.

Rows are accepted no matter how late they arrive, so a watermark cannot bound per-row state. That
state is instead stored in date-partitioned tables, and each micro-batch reads only the partitions
it affects. Every update is idempotent under batch replay, which together with the stream's
checkpoint provides exactly-once semantics.
"""
