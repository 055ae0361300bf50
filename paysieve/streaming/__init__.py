"""Streaming jobs that read a table as a file stream and incrementally update stored tables.

Each call processes the files added since the last call with the same ``output``, then returns the result.
With a trigger ``interval`` such as ``"15 minutes"``, it runs until it is stopped.

These jobs must not drop late data, so they use no Spark watermark and never evict state. A batch's cost still depends
only on the data it affects: state keyed by ID lives in Spark's state store, and state keyed by time lives in tables
partitioned by day. Each micro-batch updates those tables exactly once.
"""
