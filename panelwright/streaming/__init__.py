"""Structured Streaming jobs that incrementally update stores, panels, forecasts and models.

Each job stores its checkpoint and output in a ``workspace`` directory. ``start`` takes the input
directory and returns the ``StreamingQuery``, and ``read(spark)`` returns the output so far. The
checkpoint and output must stay in sync, so use a new workspace to reprocess from scratch.
"""
