"""Operators that prepare a text corpus for training language models.

Spark handles partitioning, joins and grouping; NumPy and Arrow process bounded batches within each
task. Nothing else in the library depends on this package.
"""
