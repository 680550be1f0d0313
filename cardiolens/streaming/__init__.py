"""Structured Streaming jobs: scoring, CSV intake, curated upserts and running audits.

Every job reads a file stream, keeps its progress in a checkpoint folder and writes
with exactly-once effect: either a file sink (whose commit log skips replayed batches)
or a ``foreachBatch`` writer whose writes are idempotent, so a batch retried after a
failure changes nothing.
"""
