"""Spark jobs that turn raw air pollution messages into clean history, a keyed table and reports."""

__version__ = "0.1.0"
