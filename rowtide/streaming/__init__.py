"""Continuous loads with Structured Streaming.

Each function returns a configured writer; choose a trigger and call ``start()``. Spark tracks
progress in the ``checkpoint`` folder and replays the last micro-batch after a crash. All writers
in this package are idempotent, so a batch can safely be replayed any number of times.
"""
