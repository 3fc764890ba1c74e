"""Structured Streaming jobs that incrementally update tables as files land in a directory.

The jobs use no watermarks, so late data is never dropped. Batches are applied idempotently, so a
job can be restarted after stopping or failing at any point.
"""
