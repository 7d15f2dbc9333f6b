"""Structured Streaming jobs over landed reviews as they arrive.

Each job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off without losing or repeating rows. Sinks are
either Spark's file sink (exactly-once through its metadata log) or
``foreachBatch`` writers that write one folder per batch id, so a replayed
batch overwrites its own output instead of adding to it.
"""
