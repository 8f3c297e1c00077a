"""Structured Streaming jobs over feeds that land as Parquet files.

Every job checkpoints its progress, and every micro-batch is written as a
committed batch keyed by its epoch id (see ``tidemark.sinks.batches``), so a
stop and restart replays at most the last epoch and that replay writes
nothing twice.
"""
