"""Operators that prepare text corpora for training language models.

``README.md`` in this directory describes each one. Nothing else in the library depends on them.
"""
