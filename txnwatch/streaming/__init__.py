"""Structured Streaming jobs: scoring, quarantine, feeds and live metrics.

Micro-batches reuse the batch operators unchanged.  Writes are idempotent by
batch id, so a replayed batch after a restart adds nothing, and checkpoints
carry the read position across restarts.
"""
