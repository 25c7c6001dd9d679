"""Streaming jobs that incrementally update stored tables.

The jobs use no watermarks, because late data must never be dropped. Writes are keyed by batch ID,
so a micro-batch that Spark replays after a restart is stored exactly once.
"""
