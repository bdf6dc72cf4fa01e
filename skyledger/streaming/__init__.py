"""Structured Streaming jobs that update tables incrementally as rows arrive.

Any hour may be revised at any time, so no job uses a watermark. Per-row state is stored in tables
partitioned by day to avoid unbounded streaming state; the state store holds only per-snapshot and
per-city aggregates. Every micro-batch handler is idempotent, which together with Spark's
checkpointing gives exactly-once semantics.
"""
