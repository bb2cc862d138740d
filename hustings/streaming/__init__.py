"""Structured Streaming jobs that update tables incrementally as rows arrive.

Poll waves can arrive months late, so the jobs use no watermarks and never drop late data. A table's
contents depend only on the input rows, not on batch sizes, arrival order or restarts.
"""
