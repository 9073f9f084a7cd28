"""Structured Streaming queries that update tables incrementally.

Each stream is a configured ``DataStreamWriter``: start it with any trigger, or use ``jobs`` to process the available
data. No watermarks are set, because URLs are retained indefinitely and late articles are never dropped.
"""
