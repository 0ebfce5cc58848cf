"""Structured Streaming jobs: pages and landed records processed as they arrive.

Each job reads a Parquet folder as a file stream, keeps its progress (and
any aggregation state) in a checkpoint folder, and writes idempotently, so
a restart from the checkpoint neither loses nor repeats rows.
"""
