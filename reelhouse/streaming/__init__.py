"""Structured Streaming jobs: feed upserts, request answering and incremental vectors.

Each job reads a table folder as a file stream and applies every micro-batch
with ``foreachBatch``.  Batch outputs go to versioned folders named by batch
id and written in overwrite mode, so a batch replayed after a failure
rewrites the same folder instead of adding rows twice, and readers always
see the last complete version.
"""
