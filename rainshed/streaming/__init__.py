"""Structured Streaming entry points.

The streams use no watermarks: late rows are always processed, and duplicates are never counted twice.
They do not use Spark's state store either. State is kept in tables partitioned by event time, and each
micro-batch reads only the partitions it touches.
"""
