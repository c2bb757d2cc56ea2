"""Models fitted on the curated table."""
