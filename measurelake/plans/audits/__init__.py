"""Audits of the data that producers send and of what ingestion drops or masks."""
