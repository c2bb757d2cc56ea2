"""Batch decoding, cleaning and loading, using the same rules as the streaming job."""
