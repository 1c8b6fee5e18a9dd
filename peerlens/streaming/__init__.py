"""Streaming jobs that incrementally update warehouse tables.

Revisions may arrive arbitrarily late, so no watermarks are used. State never expires and is kept
in warehouse tables rather than in executor memory. Spark's checkpoint records the input of each
micro-batch. Batch processing is idempotent, so a stream can be stopped at any point and restarted
on the same warehouse. Each batch reads and rewrites only the state buckets that its rows map to.
"""
