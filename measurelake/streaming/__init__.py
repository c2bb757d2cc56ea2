"""The live ingest job and the other Structured Streaming jobs."""
