"""Station metadata and locations."""
