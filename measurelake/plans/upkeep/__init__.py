"""Maintenance of the bronze history and the curated table."""
