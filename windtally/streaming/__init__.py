"""Structured Streaming jobs: ingest, decode, window totals, revisions and result upserts.

Each stage is its own streaming query with its own checkpoint, reading the
previous stage's exactly-once file output, so every stage restarts from its
checkpoint on its own and a stage's watermark only governs its own state.
"""
