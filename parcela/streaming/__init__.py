"""Structured Streaming jobs over listing files as they land.

Every job keeps its progress in a checkpoint folder and writes through sinks
that are exactly-once across restarts: Spark's file sink for appends, and
``foreachBatch`` into one partition per batch id for upserts, so a
replayed batch replaces its own output instead of adding to it.
"""
