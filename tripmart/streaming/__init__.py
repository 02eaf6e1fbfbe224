"""Structured Streaming jobs over landed feed files.

The feed lands as Parquet files in a folder, in arrival order. Each job
reads that folder as a file stream with the feed's declared schema and keeps
its progress in a checkpoint folder, so a stopped job restarts after the
last committed micro-batch without losing or repeating files.
"""
