"""Structured Streaming jobs that incrementally update stored tables as Parquet files arrive.

Finance accepts arbitrarily late corrections, so state can never be evicted by a watermark. State
is kept in Spark's state store, which ``session`` configures to be disk-backed, and each micro-batch
writes only the rows that it changes.

Each ``follow_*`` function starts a streaming query that watches a directory. Each ``stream_*``
function backfills the same job from a stored table and returns its final state.
"""
