"""Data sinks for readings."""
