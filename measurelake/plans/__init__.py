"""Batch jobs.

Each job has a ``(spark, data_dir)`` entry point that runs it on the tables in a directory. The same
module provides the underlying DataFrame transformation, for callers who store their tables elsewhere.
"""
